"""Token ids of a corpus in compressed files, and back.

Ids are coded with one canonical Huffman code of at most 16 bits a code, built
from their counts over all documents.  A file row is a block of whole
consecutive documents that decodes on its own: its bits, and the bit offset of
every 128th id.  A table of all 16-bit prefixes gives the id and the length of
the code that a prefix starts with, so a block is decoded by following all its
offsets side by side.

Layout of a written corpus: ``codebook`` (id, length of its code) and
``blocks`` in one folder for each part.  Parts ascend with the documents, and so
do a part's blocks by ``start``, the number of ids before them in their part.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored
from cabmeter.llm.tokens import encoder

LONGEST_CODE = 16
EVERY = 128
BLOCK_IDS = 1 << 18

_IDS = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("n_tokens", pa.list_(pa.int32())), ("ids", pa.binary())])
_IDS_DDL = "part int, start bigint, doc_ids array<bigint>, n_tokens array<int>, ids binary"
_BITS = pa.schema([*[_IDS.field(i) for i in range(4)], ("offsets", pa.binary()), ("bits", pa.binary())])
_BITS_DDL = "part int, start bigint, doc_ids array<bigint>, n_tokens array<int>, offsets binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of optimal prefix codes of at most ``longest`` bits (package-merge).

    ``counts`` are positive.  A single symbol gets one bit.
    """
    n = len(counts)
    if n > 1 << longest:
        raise ValueError(f"{n} symbols do not fit codes of {longest} bits")
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.float64)
    level, is_leaf = leaves, [np.ones(n, bool)]
    for _ in range(longest - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        both = np.concatenate([leaves, packages])
        by_weight = np.argsort(both, kind="stable")
        level = both[by_weight]
        is_leaf.append(by_weight < n)
    lengths, take = np.zeros(n, np.int64), 2 * n - 2
    for flags in reversed(is_leaf):
        leaves_taken = int(flags[:take].sum())
        lengths[:leaves_taken] += 1
        take = 2 * (take - leaves_taken)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """The canonical code that a codebook's ids and lengths define."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        order = np.lexsort((ids, lengths))
        ids, lengths = ids[order], lengths[order]
        steps = np.left_shift(1, LONGEST_CODE - lengths)
        starts = np.cumsum(steps) - steps
        size = int(ids.max(initial=0)) + 1
        self.length, self.code = np.zeros(size, np.int64), np.zeros(size, np.uint64)
        self.length[ids] = lengths
        self.code[ids] = starts >> (LONGEST_CODE - lengths)
        self.id_at, self.length_at = np.zeros(1 << LONGEST_CODE, np.uint32), np.ones(1 << LONGEST_CODE, np.int64)
        self.id_at[: steps.sum()] = np.repeat(ids, steps)
        self.length_at[: steps.sum()] = np.repeat(lengths, steps)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, bytes]:
        """Bit offsets of every 128th id, and the bits, first bit highest."""
        if not len(ids):
            return np.zeros(0, np.uint32), b""
        length = self.length[ids]
        end = np.cumsum(length)
        at = end - length
        word, room = at >> 6, 64 - (at & 63) - length
        code = self.code[ids]
        fits = np.where(room >= 0, code << np.maximum(room, 0).astype(np.uint64), code >> np.maximum(-room, 0).astype(np.uint64))
        out = np.zeros(int(end[-1] + 63 >> 6) + 1, np.uint64)
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out[word[first]] = np.bitwise_or.reduceat(fits, first)
        over = np.flatnonzero(room < 0)
        out[word[over] + 1] |= code[over] << (64 + room[over]).astype(np.uint64)
        return at[::EVERY].astype(np.uint32), out.astype(">u8").tobytes()[: int(end[-1] + 7 >> 3)]

    def decode(self, n: int, offsets: np.ndarray, bits: bytes) -> np.ndarray:
        """The ``n`` ids of a block."""
        b = np.frombuffer(bits + b"\0\0\0", np.uint8).astype(np.uint32)
        window = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        at, last = offsets.astype(np.int64), len(window) - 1
        out = np.empty((EVERY, len(at)), np.uint32)
        for row in out:
            prefix = window[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
            row[:] = self.id_at[prefix]
            at += self.length_at[prefix]
        return out.T.reshape(-1)[:n]


def _tokenized(data: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(data).encode, np.array([end_id], "<u4").tobytes()
        part, start, size = TaskContext.get().partitionId(), 0, 0
        docs, counts, ids = [], [], []

        def row():
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((part, start, docs, counts, b"".join(ids)), _IDS)], schema=_IDS)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), encode(x.as_py() for x in batch.column(1))):
                own = np.frombuffer(text + end, "<u4")
                if docs and size + len(own) > BLOCK_IDS:
                    yield row()
                    start, size, docs, counts, ids = start + size, 0, [], [], []
                docs.append(doc_id)
                counts.append(len(own))
                ids.append(own.astype("<u2").tobytes())
                size += len(own)
        if docs:
            yield row()

    return run


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for ids in batch.column(0):
            total += np.bincount(np.frombuffer(ids.as_py(), "<u2"), minlength=1 << 16)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(total[seen], pa.int64())], ["id", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the ids of all ``docs`` under ``path``, in ascending id order.

    Every document's ids are those of its whole text (null: none) followed by
    ``end_id``.  ``tokenizer`` is a tokenizer file's content with ids below
    65,536.  Documents with a null id come first, repeated rows are all
    written, other columns are ignored, and an empty table gives empty files.
    """
    spark = docs.sparkSession
    ordered = docs.select(F.col(id_col).cast("bigint"), F.col(text_col)).toDF("id", "text").repartitionByRange("id").sortWithinPartitions("id")
    ids = stored(ordered.mapInArrow(_tokenized(tokenizer, end_id), _IDS_DDL), "token-ids")
    # One row for each id of the vocabulary at most.
    counts = np.array(ids.select("ids").mapInArrow(_counted, "id int, n bigint").groupBy("id").agg(F.sum("n")).collect(), np.int64).reshape(-1, 2)
    lengths = code_lengths(counts[:, 1])
    book = [(int(i), int(n)) for i, n in zip(counts[:, 0], lengths)]
    spark.createDataFrame(book, "id int, length int").coalesce(1).write.parquet(f"{path}/codebook")
    code = Code(counts[:, 0], lengths)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                offsets, bits = code.encode(np.frombuffer(batch.column(4)[i].as_py(), "<u2"))
                yield pa.RecordBatch.from_arrays([*[batch.column(k).slice(i, 1) for k in range(4)], pa.array([offsets.tobytes()], pa.binary()), pa.array([bits], pa.binary())], schema=_BITS)

    ids.mapInArrow(packed, _BITS_DDL).write.partitionBy("part").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, checksums: bool = False) -> DataFrame:
    """Decode a written corpus: doc_id, start, n_tokens, ids (32-bit, little-endian).

    ``start`` is the number of ids of all documents before it.  With
    ``checksums``, ids_crc32 takes the place of ids.
    """
    book = np.array(spark.read.schema("id int, length int").parquet(f"{path}/codebook").collect(), np.int64).reshape(-1, 2)
    code = Code(book[:, 0], book[:, 1])
    blocks = spark.read.schema(_BITS_DDL).parquet(f"{path}/blocks").select(*_BITS.names)
    ends = F.col("start") + F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, x: a + x)
    # One row for each part, that is for each task that wrote.
    parts = sorted(blocks.select("part", ends.alias("n")).groupBy("part").agg(F.max("n")).collect())
    before = dict(zip([p for p, _ in parts], np.cumsum([0, *[n for _, n in parts]]).tolist()))
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64()) if checksums else ("ids", pa.binary())])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                part, start, docs, counts, offsets, bits = [x.as_py() for x in row]
                n = np.array(counts, np.int64)
                end = np.cumsum(n)
                data = code.decode(int(end[-1]), np.frombuffer(offsets, np.uint32), bits).astype("<u4").tobytes()
                ids = [data[4 * (e - k) : 4 * e] for e, k in zip(end.tolist(), counts)]
                last = list(map(zlib.crc32, ids)) if checksums else ids
                yield pa.RecordBatch.from_arrays([pa.array(docs, pa.int64()), pa.array(end - n + before[part] + start), pa.array(n), pa.array(last, schema.types[3])], schema=schema)

    return blocks.mapInArrow(unpacked, f"doc_id bigint, start bigint, n_tokens bigint, {'ids_crc32 bigint' if checksums else 'ids binary'}")
