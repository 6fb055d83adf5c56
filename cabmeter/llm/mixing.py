"""Mix sources to target weights by repeating or leaving out whole documents.

A document of a source that should shrink or grow by a factor f is taken f
times on average: floor(f) times, and once more with the rest as probability.
Pivotal rounding settles these probabilities in pairs.  It moves probability
from one document to the other, as much as keeps the words they are expected
to give together, until one of the two is settled.  Pairs are formed within
groups of bounded size; the one document that a group leaves open goes on to a
group of such documents, and so up a tree until each source has one left.  So
the words taken from a source miss its target by half a document at most.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabmeter.llm.storage import stored

GROUP = 512
# Ids travel as text: pandas would round them to doubles beside a null.
_STATE = "doc_id string, source string, size bigint, draw bigint, lane bigint, copies bigint, share double"


def n_words(text) -> F.Column:
    """Words of a text column; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, most: float) -> DataFrame:
    """Per source: source_size, n_docs and its target in words.

    Sources in code point order, null last, get ``weights`` in turn and share
    ``total_share`` of all words.  No target exceeds ``most`` times its
    source's size; what is over is shared again by weight among the others.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    # One row for each source.
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")).withColumn("weight", weight), "sources")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * total_share
    per_weight, limit = 0.0, F.col("source_size") * float(most)
    while total:
        full = F.col("weight") * per_weight >= limit
        taken, weight_left = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight_left or (now := (total - (taken or 0)) / weight_left) <= per_weight:
            break
        per_weight = now
    return sources.withColumn("target", F.least(F.col("weight") * per_weight, limit))


def _settled(group: pd.DataFrame) -> pd.DataFrame:
    """Pair up the open documents of one group; all but one at most come out settled.

    Largest first: documents are paired with others of about their size, and
    the one left open is small.
    """
    group = group.sort_values(["size", "draw"], ascending=False, kind="stable")
    share, size, copies = group["share"].tolist(), group["size"].tolist(), group["copies"].tolist()
    seed = [int(group["lane"].iloc[0]), len(group), int(group["draw"].sum())]
    draws = np.random.default_rng([abs(x) for x in seed]).random(len(group)).tolist()
    open_at = None
    for j in range(len(share)):
        if not 0 < share[j] < 1:
            continue
        if size[j] == 0:
            share[j] = float(draws[j] < share[j])
            continue
        if open_at is None:
            open_at = j
            continue
        i = open_at
        # Words that can move from i to j, and from j to i.
        to_j = min(share[i] * size[i], (1 - share[j]) * size[j])
        to_i = min((1 - share[i]) * size[i], share[j] * size[j])
        moved = to_j if draws[j] * (to_i + to_j) < to_i else -to_i
        a, b = share[i] - moved / size[i], share[j] + moved / size[j]
        share[i], share[j] = [round(x) if abs(x - round(x)) < 1e-9 else x for x in (a, b)]
        open_at = next((k for k in (i, j) if 0 < share[k] < 1), None)
    group["copies"] = [c + int(s == 1) for c, s in zip(copies, share)]
    group["share"] = [s if 0 < s < 1 else 0.0 for s in share]
    return group


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), total_share: float = 1.5, most: float = 2.0, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, source, size (words; null text: 0), source_size, target
    (of the source, in words) and copies.  The draw depends on the rows alone,
    not on their partitions.  Documents without words count nothing.  Repeated
    rows are drawn each; an empty table gives no rows; other columns are
    ignored.
    """
    named = docs.select(F.col(id_col).cast("bigint"), F.col(source_col).cast("string"), F.col(text_col)).toDF("doc_id", "source", "text")
    sizes = stored(named.select("doc_id", "source", n_words(F.col("text")).alias("size"), F.xxhash64("doc_id", "text").alias("draw")), "sizes")
    targets = stored(source_targets(sizes, weights, total_share, most), "targets")
    largest = targets.agg(F.max("n_docs")).first()[0] or 0

    factor = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    lanes = F.ceil(F.col("n_docs") / GROUP)
    state = sizes.join(targets.select(F.col("source").alias("s"), "source_size", "target", "n_docs"), F.col("source").eqNullSafe(F.col("s")))
    state = state.select(F.col("doc_id").cast("string"), "source", "size", "draw", F.pmod("draw", lanes).alias("lane"), F.floor(factor).alias("copies"), (factor - F.floor(factor)).alias("share"))
    done, groups = None, -(-largest // GROUP)
    while True:
        state = stored(state.groupBy("source", "lane").applyInPandas(_settled, _STATE), "rounded")
        left = F.col("share") > 0
        done = state.where(~left) if done is None else done.unionByName(state.where(~left))
        state = state.where(left)
        if groups <= 1:
            break
        groups = -(-groups // GROUP)
        state = state.withColumn("lane", F.floor(F.col("lane") / GROUP))
    # The last open document of each source goes where it misses the target least.
    done = done.unionByName(state.withColumn("copies", F.col("copies") + F.round("share").cast("bigint")))
    shares = targets.select(F.col("source").alias("s"), "source_size", "target")
    return done.join(shares, F.col("source").eqNullSafe(F.col("s"))).select(F.col("doc_id").cast("bigint").alias("doc_id"), "source", "size", "source_size", "target", "copies")
