"""Pack documents into token sequences of a fixed length.

Sum-of-squares packing: a piece goes where the sum of the squared numbers of
open sequences per remaining gap becomes smallest, which keeps all gap sizes in
supply.  Pieces of one length are interchangeable, so only the number of pieces
of each length has to be known to plan.  A plan packs a bounded number of
pieces and is repeated as often as the counts allow; what the repeats leave
over is planned again.  Every piece then looks up its place by its length and
its rank among the pieces of that length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cabmeter.llm.storage import stored
from cabmeter.llm.tokens import encoder

PLANNED_PIECES = 100_000
NO_BIN = np.iinfo(np.int64).max

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())])


def _cut(data: str, end_id: int, capacity: int):
    """Pieces of each document; ``nth`` counts the task's pieces of that length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(data).encode, np.array([end_id], "<u4").tobytes()
        task, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode(x.as_py() for x in batch.column(1))):
                ids += end
                n, at, piece = len(ids) // 4, 0, 0
                while at < n:
                    length = (n - at) % capacity or capacity
                    rows.append((doc_id, piece, at, length, zlib.crc32(ids[4 * at : 4 * (at + length)]), task, seen[length]))
                    seen[length] += 1
                    at, piece = at + length, piece + 1
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)] if rows else [pa.array([], f.type) for f in _PIECES], schema=_PIECES)

    return run


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Bin and offset of each length, placed in the given order, and the number of bins."""
    open_at = np.zeros(capacity + 1, np.int64)  # bins by how full they are
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    of, offset, n_bins = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, s in enumerate(lengths.tolist()):
        # Moving a bin from level h to h + s changes the sum by 2 * (N[h+s] - N[h]) + 2;
        # a full bin is no longer counted.  A bin is opened when no open one has room.
        change = 2 * (open_at[s:] - open_at[: capacity + 1 - s]) + 2
        change[-1] -= 1
        change[open_at[: capacity + 1 - s] == 0] = NO_BIN
        h = len(change) - 1 - int(np.argmin(change[::-1]))  # ties: the fullest
        if change[h] == NO_BIN:
            h = 0
        if h:
            b = bins[h].pop()
            open_at[h] -= 1
        else:
            b, n_bins = n_bins, n_bins + 1
        of[i], offset[i] = b, h
        if h + s < capacity:
            bins[h + s].append(b)
            open_at[h + s] += 1
    return of, offset, n_bins


def plan(counts: np.ndarray, capacity: int, most: int = PLANNED_PIECES) -> pd.DataFrame:
    """Places for ``counts[s]`` pieces of every length s.

    Row: the pieces of ``length`` ranked ``first_rank + slot + k * per_repeat``, for each repeat
    k from 0, go to sequence ``first_bin + k * bins + bin`` at ``offset``.
    """
    left, first_rank, first_bin, tables = counts.copy(), np.zeros_like(counts), 0, []
    while left.sum():
        repeats = max(1, -(-int(left.sum()) // most))
        while not (one := left // repeats).sum():
            repeats = max(1, repeats // 2)
        lengths = np.repeat(np.arange(len(one)), one)[::-1]
        bins, offset, n = sum_of_squares(lengths, capacity)
        slot = np.concatenate([np.arange(k) for k in one[::-1]])
        tables.append(pd.DataFrame({"round": len(tables), "length": lengths, "slot": slot, "bin": bins, "offset": offset, "per_repeat": one[lengths], "first_rank": first_rank[lengths], "first_bin": first_bin, "bins": n, "repeats": repeats}))
        first_bin += n * repeats
        first_rank, left = first_rank + one * repeats, left - one * repeats
    return pd.concat(tables, ignore_index=True) if tables else pd.DataFrame()


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Place all ids of all documents in sequences of at most ``capacity`` ids.

    A document's ids are those of its whole text (null: none) and ``end_id``.
    Only longer ones are cut: into full pieces after a first one that holds
    the rest.  Returns doc_id, piece, start (ids of the document before the
    piece), length, ids_crc32, sequence_id and offset.  Repeated rows are
    packed each; an empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("bigint"), F.col(text_col))
    pieces = stored(source.mapInArrow(_cut(tokenizer, end_id, capacity), "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, nth bigint"), "pieces")
    made = stored(pieces.groupBy("length", "task").agg((F.max("nth") + 1).alias("n")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    # One row for each length.
    for length, n in made.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    full, counts[capacity] = int(counts[capacity]), 0
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    ranked = pieces.join(made.select("length", "task", before.alias("before")), ["length", "task"]).withColumn("rank", F.col("before") + F.col("nth")).drop("before", "task", "nth")
    out = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    whole = ranked.where(F.col("length") == capacity).withColumns({"sequence_id": F.col("rank"), "offset": F.lit(0).cast("bigint")}).select(out)
    places = plan(counts, capacity)
    if places.empty:
        return whole
    # The rounds of a length follow one another in rank; at most log2(documents) of them.
    table = spark.createDataFrame(places)
    rounds = table.groupBy("length", "round").agg(F.first("first_rank").alias("first_rank"), F.first("per_repeat").alias("per_repeat"), F.first("repeats").alias("repeats"))
    rounds = rounds.groupBy("length").agg(F.collect_list(F.struct("round", "first_rank", "per_repeat", "repeats")).alias("rounds"))
    inside = lambda r: (F.col("rank") >= r.first_rank) & (F.col("rank") < r.first_rank + r.per_repeat * r.repeats)
    own = ranked.where(F.col("length") < capacity).join(F.broadcast(rounds), "length").withColumn("r", F.filter("rounds", inside)[0]).drop("rounds")
    nth = F.col("rank") - F.col("r.first_rank")
    own = own.select("*", F.col("r.round").alias("round"), (nth % F.col("r.per_repeat")).alias("slot"), F.floor(nth / F.col("r.per_repeat")).alias("repeat"))
    placed = own.join(table.select("length", "round", "slot", "bin", "offset", "first_bin", "bins"), ["length", "round", "slot"])
    return placed.withColumn("sequence_id", F.col("first_bin") + F.col("repeat") * F.col("bins") + F.col("bin") + full).select(out).unionByName(whole)
