"""Languages of made-up texts, and the distance worked out sequence by sequence."""

import os
import random
import zlib
from collections import Counter

import pytest

from cabmeter.llm import language_profiles as lp
from cabmeter.llm.queries import language_predictions

SCHEMA = "doc_id bigint, text string, lang string, sequence string, n string, nth int"
WORDS = {"de": ["der", "und", "straße", "nicht", "schön", "ich"], "en": ["the", "and", "thing", "with", "why", "of"], "el": ["και", "το", "είναι", "Αυτό", "σε"]}


def text_of(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, text_of(rng, lang, rng.randint(3, 50)), lang, "clash", "clash", 1) for i, lang in enumerate(["de", "en", "el"] * 30)]
    odd = [(1, None, "en"), (2, "", "en"), (3, "12 - 34 ½", "de"), (None, "12", None), (5, "the thing " * 9000, "en"), (5, "the thing", None), (6, None, "mute")]
    return spark.createDataFrame([*rows, *[(*row, "clash", "clash", 1) for row in odd]], SCHEMA).repartition(3)


def sequences(text):
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    return Counter(f" {w} "[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) + 3 - n) if f" {w} "[i : i + n] != " ")


def spelled(number):
    codes = [number >> 42 & 0x1FFFFF, number >> 21 & 0x1FFFFF, number & 0x1FFFFF]
    return "".join(chr(c) for c in codes if c).replace("\1", " ")


def test_sequences_match_plain_ones():
    for text in ["The thing, 12 why", "a", " É½x\n", "", "漢字 and\tIch"]:
        found = {spelled(s): n for s, n in zip(*(x.tolist() for x in lp.letter_sequences(text)))}
        assert found == sequences(text)


def test_distance_matches_plain_one(docs):
    profiles = lp.learn_profiles(docs, size=40)
    ranks = {lang: {spelled(s): r for s, r in zip(profiles.sequences.tolist(), profiles.ranks[:, i])} for i, lang in enumerate(profiles.languages)}
    text = "the the why"
    own = sequences(text)
    mean_rank = {s: sum(n > own[s] for n in own.values()) + (sum(n == own[s] for n in own.values()) - 1) / 2 for s in own}
    away = {lang: sum(abs(known.get(s, 40) - r) for s, r in mean_rank.items()) for lang, known in ranks.items() if lang}
    first, second = sorted(away, key=away.get)[:2]
    assert profiles.nearest(text) == (first, pytest.approx(1 - away[first] / away[second]))


def test_languages_of_texts(spark, docs):
    profiles = lp.learn_profiles(docs)
    assert profiles.languages == ["de", "el", "en"]
    got = lp.identify_languages(docs, profiles)
    assert got.columns == ["doc_id", "lang_pred", "score"] and got.count() == docs.count()
    rng = random.Random(9)
    new = [(i, text_of(rng, lang, 8)) for i, lang in enumerate(["de", "en", "el"] * 20)]
    found = {r.doc_id: r for r in lp.identify_languages(spark.createDataFrame(new, "doc_id bigint, text string"), profiles).collect()}
    assert all(found[i].lang_pred == lang and 0 < found[i].score <= 1 for i, lang in enumerate(["de", "en", "el"] * 20))
    mute = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½ ?")], "doc_id bigint, text string")
    assert {(r.lang_pred, r.score) for r in lp.identify_languages(mute, profiles).collect()} == {("und", 0.0)}


def test_nothing_learned_predicts_nothing(spark, docs):
    profiles = lp.learn_profiles(docs.limit(0))
    assert {r.lang_pred for r in lp.identify_languages(docs, profiles).collect()} == {"und"}
    assert lp.identify_languages(docs.limit(0), profiles).count() == 0


def test_held_out_accuracy(spark, sf01):
    got = language_predictions(spark, sf01)
    known = spark.read.parquet(os.path.join(sf01, "documents.parquet")).select("doc_id", "lang", "text")
    rows = got.join(known, "doc_id").where("held_out and lang is not null and text rlike '[a-zA-Z]'").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) >= 0.98
