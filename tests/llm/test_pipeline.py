"""Stages of the corpus pipeline keep what they should, also where ids repeat or are missing."""

import collections
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, s string, copies string, good string"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    return [" ".join(rng.choice("abcdefghij") * rng.randint(1, 9) for _ in range(60)) for _ in range(12)]


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", source, len(text or ""), "other", "columns", "with such", "names") for i, text, source in rows], SCHEMA)


def kept(df):
    return collections.Counter((r.doc_id, r.text) for r in df.collect())


def test_one_document_of_each_group_stays(spark, texts):
    a, b, c, d = texts[:4]
    rows = [(3, a, "x"), (1, a + " end", "x"), (2, b, "y"), (2, b, "y"), (4, c, "x"), (4, d, "x"), (None, texts[5], "x"), (None, texts[5], "x"), (5, None, None), (6, "", "x")]
    got = kept(corpus_pipeline.keep_different(spark, table(spark, rows), ""))
    assert got == collections.Counter([(1, a + " end"), (2, b), (4, c), (4, d), (None, texts[5]), (5, None), (6, "")])


def test_documents_alike_only_in_shorter_runs_stay(spark):
    """Two changed words leave 79.6 % of the runs of five words alike, but 83.5 % of those of four."""
    first = [f"w{i}" for i in range(92)]
    other = [f"new{i}" if i in (30, 60) else w for i, w in enumerate(first)]
    runs = lambda words, width: {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}
    alike = [len(runs(first, n) & runs(other, n)) / len(runs(first, n) | runs(other, n)) for n in (4, 5)]
    assert alike[0] > 0.8 > alike[1]
    rows = [(1, " ".join(first), "x"), (2, " ".join(other), "x")]
    assert kept(corpus_pipeline.keep_different(spark, table(spark, rows), "")) == collections.Counter([r[:2] for r in rows])


def test_mix_repeats_rows_within_bounds(spark, texts):
    rows = [(i, text, "ab"[i % 2]) for i, text in enumerate(texts)] + [(0, texts[3], "a"), (None, texts[4], "a"), (None, texts[5], None)]
    docs = table(spark, rows)
    got = kept(corpus_pipeline.mix_to_weights(spark, docs, ""))
    assert set(got) <= {(i, text) for i, text, _ in rows} and max(got.values()) <= 2
    assert sum(got.values()) == pytest.approx(1.5 * len(rows), abs=3)
    assert corpus_pipeline.mix_to_weights(spark, docs.where("false"), "").isEmpty()


def test_rejected_documents_go(spark, texts, scratch):
    # Invented junk against invented prose.
    junk = ["$$$ !!! 123 ### " * (20 + i) for i in range(12)]
    rows = [(i, text, "x") for i, text in enumerate(texts + junk)]
    labels = spark.createDataFrame([(i, int(i < 12)) for i in range(24)], "doc_id bigint, quality int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    docs = table(spark, rows + [(None, texts[0], "x"), (None, junk[0], "x"), (30, junk[1], None)])
    got = kept(corpus_pipeline.keep_good(spark, docs, scratch))
    assert got == collections.Counter([(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (None, junk[0])])
