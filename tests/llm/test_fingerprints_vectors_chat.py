"""Fingerprints, vector search and conversation rendering on small made-up tables."""

import random

import numpy as np
import pandas as pd

from cabmeter.llm import graph_search, lexicon_fingerprints, perspectives
from pyspark.sql import functions as F


def test_fingerprints_are_equal_for_equal_texts_and_near_for_edited_ones(spark):
    rng = random.Random(6)
    vocabulary = [f"word{i}" for i in range(400)]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(200)]
    half = " ".join(texts[0].split()[:45] + texts[1].split()[:15])
    rows = [*enumerate(texts), (900, texts[0]), (901, half), (902, None), (903, ""), (904, "unheard")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    known = lexicon_fingerprints.lexicon(docs, least=0.01, most=0.5)
    got = lexicon_fingerprints.with_fingerprint(docs, known)
    prints = {r.doc_id: r.fingerprint for r in got.collect()}
    assert prints[0] == prints[900] and prints[902] == prints[903]
    pairs = spark.createDataFrame([(prints[a], prints[b]) for a, b in ((0, 900), (0, 901), (0, 2), (902, 903), (0, 902))], "a string, b string")
    same, edited, other, nothing, one = [r[0] for r in pairs.select(lexicon_fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert same == nothing == 1 and one == 0 and 1 > edited > other >= 0
    assert not any(lexicon_fingerprints.lexicon(docs.limit(0)))


def test_nearest_neighbours_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    rows = [(i, (centres[i % 20] + 0.6 * rng.normal(size=16)).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[50][1]) for i in range(30)]  # one vector many times
    odd = [(3000, None), (3050, []), (3100, [0.0] * 16), (3150, [float("nan")] * 16), (3200, [None] * 16), (3250, [1.0, 2.0]), (3300, [float("inf")] * 16)]
    table = spark.createDataFrame([*rows, *odd], "vec_id bigint, embedding array<double>").repartition(3)
    got = graph_search.nearest_neighbours(table, table.where("vec_id % 50 = 0"), shard=600).toPandas()
    vectors = pd.DataFrame(rows, columns=["vec_id", "embedding"])
    found = got.sort_values("rank").groupby("query_id")["vec_id"].apply(list)
    want = dict(graph_search.exact_neighbours(vectors, vectors[vectors.vec_id % 50 == 0]))
    assert np.mean([len({*found[i]} & {*near}) / 5 for i, near in want.items()]) >= 0.9
    assert found[50] == [2000, 2001, 2002, 2003, 2004] and found[2000] == [50, 2001, 2002, 2003, 2004]
    assert set(found.index) == set(want)
    few = table.where("vec_id in (0, 1, 50)")
    assert graph_search.nearest_neighbours(few, few).groupBy("query_id").count().where("count = 2").count() == 3
    assert graph_search.nearest_neighbours(table.limit(0), table).count() == 0


def test_each_participant_speaks_as_the_assistant(spark):
    # Made-up turns.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bo", None), (1, 3, "ann", "Bye <|im_end|>"), (1, 4, None, "?"), (2, 0, "system", "alone"), (3, None, "cy", "x"), (3, 300, "cy", "y")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").withColumns({"lines": F.lit(1), "own": F.lit(2)})
    got = {(r.conv_id, r.perspective, r.part): r for r in perspectives.rotate_perspectives(turns).collect()}
    assert set(got) == {(1, "ann", 0), (1, "bo", 0), (3, "cy", 0), (3, "cy", 1)}
    ann = got[1, "ann", 0]
    assert ann.text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bo\n<|im_end|>\n"
        "<|im_start|>assistant\nBye <im_end><|im_end|>\n<|im_start|>user name=unknown\n?<|im_end|>\n"
    )
    assert [ann.text[s.start : s.end] for s in ann.trained] == ["Hi<|im_end|>", "Bye <im_end><|im_end|>"]
    bo = got[1, "bo", 0]
    assert "user name=ann" in bo.text and [bo.text[s.start : s.end] for s in bo.trained] == ["<|im_end|>"]
    assert perspectives.rotate_perspectives(turns.limit(0)).count() == 0
    plan = perspectives.rotate_perspectives(turns)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Pandas" not in plan


def test_vectors_of_equal_direction_rank_by_id(spark):
    rng = np.random.default_rng(3)
    one = rng.normal(size=16)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(300)] + [(2000 + i, (one * (1 + i * 37 % 40)).tolist()) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = graph_search.nearest_neighbours(table, table.where("vec_id in (2000, 2039)"), shard=100).collect()
    near = {(r.query_id, r["rank"]): r.vec_id for r in got}
    assert [near[2000, k] for k in range(1, 6)] == [2001, 2002, 2003, 2004, 2005]
    assert [near[2039, k] for k in range(1, 6)] == [2000, 2001, 2002, 2003, 2004]


def test_speakers_and_long_conversations_stay_whole(spark):
    # Made-up turns.
    rows = [(1, i, ["a b", "a_b", "a|b"][i % 3], f"turn {i}") for i in range(600)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {(r.perspective, r.part): r for r in perspectives.rotate_perspectives(turns).collect()}
    assert len(got) == 9
    whole = "".join(got["a b", part].text for part in range(3))
    names = {"a b": "assistant", "a_b": "user name=a_b", "a|b": "user name=a%7Cb"}
    assert whole == "".join(f"<|im_start|>{names[role]}\n{text}<|im_end|>\n" for _, _, role, text in rows)


def test_queries_in_many_blocks_find_the_same(spark):
    rng = np.random.default_rng(4)
    table = spark.createDataFrame([(i, rng.normal(size=8).tolist()) for i in range(500)], "vec_id bigint, embedding array<double>")
    search = lambda together: sorted(map(tuple, graph_search.nearest_neighbours(table, table.where("vec_id % 5 = 0"), shard=200, together=together).collect()))
    assert search(7) == search(4096)


def _plain_fingerprint_words(texts, least, most):
    """Words of each text whose share of texts lies in the band."""
    sets = [set((t or "").lower().split()) for t in texts]
    share = {w: sum(w in s for s in sets) / len(texts) for w in set().union(*sets)}
    return [{w for w in s if least <= share[w] <= most} for s in sets]


def test_every_word_of_the_lexicon_enters_a_fingerprint(spark):
    rng = random.Random(8)
    vocabulary = [f"term{i}" for i in range(900)]
    long = [" ".join(rng.sample(vocabulary, 300)) for _ in range(30)]
    # Each differs from the first text in one word only.
    first = long[0].split()
    spare = next(w for w in vocabulary if w not in first)
    changed = [" ".join([*first[:i], spare, *first[i + 1 :]]) for i in range(0, 300, 10)]
    texts = [*long, *changed, " ".join(reversed(first)), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    known = lexicon_fingerprints.lexicon(docs, least=0.01, most=1.0)
    prints = [r.fingerprint for r in lexicon_fingerprints.with_fingerprint(docs, known).orderBy("doc_id").collect()]
    words = _plain_fingerprint_words(texts, 0.01, 1.0)
    for i, own in enumerate(words):
        for j, other in enumerate(words[:i]):
            assert (prints[i] == prints[j]) == (own == other)
    near = spark.createDataFrame([(prints[0], prints[30]), (prints[0], prints[1])], "a string, b string")
    edited, other = [r[0] for r in near.select(lexicon_fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert edited >= 0.9 and other < 0.5


def test_turns_without_numbers_are_cut_into_pieces(spark):
    # Made-up turns.
    rows = [(1, None, "ann", f"turn {i:03}") for i in range(700)] + [(1, 1, "bo", "end")]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = sorted(perspectives.rotate_perspectives(turns).where("perspective = 'ann'").collect(), key=lambda r: (r.part, r.piece))
    assert [r.n_turns for r in got] == [256, 256, 189]
    lines = [f"<|im_start|>assistant\n{text}<|im_end|>\n" for _, _, _, text in rows[:-1]]
    assert "".join(r.text for r in got) == "".join(lines) + "<|im_start|>user name=bo\nend<|im_end|>\n"
