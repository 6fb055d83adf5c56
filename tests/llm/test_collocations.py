"""Collocations against counting every phrase of small made-up texts in memory."""

import random
import re
from collections import Counter

import pytest

from cabmeter.llm import collocations

SCHEMA = "doc_id bigint, text string, lang string, phrase string, n string, part string, words int"


def counted_directly(rows, least, longest, covered, top):
    counts, total = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * f >= covered * a and inside(q) for q, f in frequent.items()):
                continue
            score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["Der", "tree", "of", "a", "Größe", "漢字", "x\x1cy", "stone", "RIVER", "in"]
    one = lambda n: "".join(rng.choices(words, [9, 7, 7, 5, 3, 3, 1, 2, 2, 6])[0] + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ",", " - "]) for _ in range(n))
    texts = [one(rng.randint(1, 60)) for _ in range(150)]
    texts += ["new york city hall " * 20, "new york city hall, " * 20, "a a a a a", texts[0], texts[0], None, "", " .. ,", one(8000)]
    return [(text, rng.choice(["de", "en", "en", None, "und"])) for text in texts]


@pytest.mark.parametrize("least,longest,covered,top", [(30, 4, 80, 2000), (3, 4, 60, 50), (5, 3, 80, 2000), (5, 2, 80, 7)])
def test_same_phrases_as_direct_counting(spark, rows, least, longest, covered, top):
    docs = spark.createDataFrame([(i % 7, text, lang, "clash", "clash", "clash", 0) for i, (text, lang) in enumerate(rows)], SCHEMA).repartition(3)
    got = collocations.collocations(docs, least, longest, covered, top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == counted_directly(rows, least, longest, covered, top)


def test_phrases_survive_small_counts_and_a_full_bitmap(spark, rows, monkeypatch):
    """With hardly any memory the same phrases come out."""
    monkeypatch.setattr(collocations, "AT_ONCE", 20)
    monkeypatch.setattr(collocations, "MOST_BITS", 64)
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(2)
    assert sorted(map(tuple, collocations.collocations(docs, 5).collect())) == counted_directly(rows, 5, 4, 80, 2000)


def test_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
