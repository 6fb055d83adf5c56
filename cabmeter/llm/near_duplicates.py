"""Group documents whose word shingles largely agree.

Fast similarity sketching: in each round every shingle is hashed into one of
the sketch's coordinates, which keeps the smallest hash of the first round that
reached it; later rounds go through the coordinates in turn, so none stays
empty.  Two sketches agree in a coordinate as often as the sets overlap.

1. Equal sets are one class from the start; its smallest document stands for it.
2. Documents that agree in a whole band of coordinates meet.  There, each is
   compared with the few leaders so far, by its sketch, and joins those that
   might be similar or leads itself.  Large bands are cut into parts, whose
   leaders meet once more; where these are very many, those meet that share a
   second band, as similar documents do.  What is joined forms a neighbourhood.
3. Within a neighbourhood the full sets are compared, all with all, through an
   index of their shingles.  Large neighbourhoods are cut into blocks with a few
   documents in common, which join what is similar across blocks.
4. What is then still outside the largest component of its neighbourhood is
   compared with every block.  So a large group of near copies takes work in
   proportion to its size, and no link between components is missed.
5. Confirmed links are joined to components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.components import connected_components
from cabmeter.llm.storage import stored
from cabmeter.llm.words import mix, shingles, words_of

ROWS, BANDS = 4, 24  # misses a pair of similarity 0.8 with probability 3e-6
SIZE = ROWS * BANDS
MAYBE = 0.4  # share of equal coordinates from which two documents may be neighbours
NEARER = 0.7  # the same within a part of a large band, so that leaders of parts still agree
BLOCK = 1000  # documents
COMMON = 16  # documents, about, that all blocks of a neighbourhood share

_ROUNDS = mix(np.arange(1, 2 * SIZE + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BAND = mix(np.arange(1, SIZE + 1, dtype=np.uint64)).reshape(BANDS, ROWS) | np.uint64(1)


def sketch(items: np.ndarray) -> np.ndarray:
    """``SIZE`` coordinates of a non-empty set of 64-bit hashes."""
    out, empty = np.zeros(SIZE, np.uint64), np.ones(SIZE, bool)
    most = np.uint64(2**64 - 1)
    for i, seed in enumerate(_ROUNDS):
        h = mix(items ^ seed)
        least = np.full(SIZE, most)
        if i < SIZE:
            np.minimum.at(least, ((h >> np.uint64(32)) * np.uint64(SIZE) >> np.uint64(32)).astype(np.int64), mix(h))
        else:
            least[i - SIZE] = h.min()
        new = empty & (least != most)
        out[new] = least[new]
        empty &= ~new
        if not empty.any():
            break
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    return mix((coordinates.reshape(BANDS, ROWS) * _BAND).sum(axis=1) + _BAND[:, 0])


_SKETCHES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("sketch", pa.binary()), ("bands", pa.list_(pa.int64()))])


def _sketched(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                items = shingles(words_of(text.as_py()), width)
                if not len(items):
                    rows.append((doc_id, 0, None, None, None, None))
                    continue
                s = sketch(items)
                digest = [int(x.view(np.int64)) for x in (mix(items).sum(), mix(items + np.uint64(1)).sum())]
                rows.append((doc_id, len(items), *digest, s.astype(np.uint8).tobytes(), band_keys(s).view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SKETCHES)] if rows else [pa.array([], f.type) for f in _SKETCHES], schema=_SKETCHES)

    return run


def by_key(df: DataFrame, key: str, function: Callable[[list[tuple]], Iterator[tuple]]) -> DataFrame:
    """Links (a, b) that ``function`` finds among the rows of each key, as they stream by."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[c.to_pylist() for c in batch.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = [], []
        for _, same in groupby(rows(batches), key=lambda r: r[0]):
            for x, y in function(same):
                a.append(x)
                b.append(y)
                if len(a) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
                    a, b = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(run, "a bigint, b bigint")


def _neighbours(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Join each document of a bucket to the leaders it may be similar to.

    Of leaders that earlier documents joined, one link is enough, so there are
    no more links than documents and leaders.
    """
    leaders, ids, group = np.empty((4, SIZE), np.uint8), [], np.arange(4)
    for _, doc_id, own, is_part in rows:
        own = np.frombuffer(own, np.uint8)
        near = np.flatnonzero((leaders[: len(ids)] == own).mean(axis=1) >= (NEARER if is_part else MAYBE)) if ids else ()
        if len(near):
            groups, first = np.unique(group[near], return_index=True)
            for i in near[first]:
                yield doc_id, ids[i]
            if len(groups) > 1:
                group[np.isin(group, groups)] = groups[0]
            continue
        if len(ids) == len(leaders):
            leaders = np.concatenate([leaders, np.empty_like(leaders)])
            group = np.concatenate([group, np.arange(len(group), len(leaders))])
        leaders[len(ids)] = own
        ids.append(doc_id)
        if is_part:
            yield doc_id, doc_id


def similar_links(ids: list[int], sets: list[np.ndarray], percent: int, known: list[int] | None = None) -> Iterator[tuple[int, int]]:
    """Links that join what is similar among ``sets``, comparing full sets.

    ``known`` holds the component that each set already belongs to.

    A set is compared with all others at once, by counting through an index of
    shingles.  Sets that already belong to the largest component can wait: a
    link to them shows when the other set is compared.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    _, item = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(n), size)
    order = np.argsort(item, kind="stable")
    holders, first = holder[order], np.concatenate([[0], np.cumsum(np.bincount(item))])
    items = np.split(item, np.cumsum(size)[:-1])
    group = np.arange(n) if known is None else np.unique(known, return_inverse=True)[1]
    done = np.zeros(n, bool)
    while True:
        largest = np.bincount(group).argmax()
        rest = np.flatnonzero(~done & (group != largest)) if done.any() else np.array([int(size.argmax())])
        if not len(rest):
            return
        for x in rest[: max(1, len(rest) // 8)]:
            done[x] = True
            common = np.bincount(np.concatenate([holders[first[i] : first[i + 1]] for i in items[x]]), minlength=n)
            similar = 100 * common >= percent * (size + size[x] - common)
            for y in np.unique(group[similar]):
                if y != group[x]:
                    other = int(np.flatnonzero(similar & (group == y))[0])
                    yield ids[x], ids[other]
                    group[group == y] = group[x]


def _confirmed_links(areas: DataFrame, source: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that join all similar documents of each area (doc_id, area)."""

    def similar(rows: Iterator[tuple]) -> Iterator[tuple]:
        # An id may stand for several texts, each of which is compared.
        known, sets = {}, {}
        for _, doc_id, component, text in rows:
            row = doc_id, hash(text)
            if row not in sets and len(own := shingles(words_of(text), width)):
                known[row], sets[row] = component, own
        return similar_links([i for i, _ in sets], list(sets.values()), percent, list(known.values()))

    # Few documents have neighbours, so only their texts move from here on.
    texts = stored(source.join(areas.select("doc_id"), "doc_id", "left_semi"), "texts")

    def compare(rows: DataFrame) -> DataFrame:
        return by_key(rows.join(texts, "doc_id").select("key", "doc_id", "known", "text"), "key", similar)

    n = F.count("*")
    sizes = stored(areas.groupBy("area").agg(n.alias("n"), F.ceil(n / BLOCK).cast("int").alias("blocks")), "area-sizes")
    areas = areas.join(sizes, "area").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    up_to = lambda column: F.sequence(F.lit(0), F.col(column) - 1)
    common = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n")) < COMMON
    blocks = F.explode(F.when(common, up_to("blocks")).otherwise(F.array("block")))
    within = areas.select("area", "doc_id", F.col("doc_id").alias("known"), blocks.alias("block"))
    joined = connected_components(compare(within.withColumn("key", F.xxhash64("area", "block"))))

    # Documents outside their area's largest component meet every block.
    large = areas.where("blocks > 1").join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    large = stored(large.select("area", "doc_id", "blocks", "block", F.coalesce("component", "doc_id").alias("known")), "large-areas")
    largest = large.groupBy("area", "known").count().groupBy("area").agg(F.max_by("known", F.struct("count", "known")).alias("largest"))
    large = stored(large.join(largest, "area").withColumn("apart", F.col("known") != F.col("largest")), "apart")
    parts = large.where("apart").groupBy("area").agg(F.ceil(n / BLOCK).cast("int").alias("parts"))
    large = large.join(parts, "area").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("parts")).cast("int"))
    key = lambda part, block: F.xxhash64("area", part, block)
    asked = F.transform(up_to("parts"), lambda part: key(part, F.col("block")))
    asking = F.transform(up_to("blocks"), lambda block: key(F.col("part"), block))
    keys = F.explode(F.when(F.col("apart"), F.array_union(asked, asking)).otherwise(asked))
    across = compare(large.select("doc_id", "known", keys.alias("key")))
    return across.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b")))


def near_duplicates(docs: DataFrame, width: int = 4, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of every document under links of at least ``percent`` % similarity.

    Similarity is that of the sets of distinct ``width``-word shingles of the
    whole texts; fewer words count as one shingle.  Returns doc_id, n_shingles
    and component_id, the smallest document reachable.  Documents without
    words are linked with nothing.  Rows that repeat an id are kept, and
    each of their texts is compared.  An empty table gives no rows; other
    columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = stored(source.mapInArrow(_sketched(width), "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch binary, bands array<bigint>"), "sketches")
    some = sketches.where("n_shingles > 0")
    classes = stored(some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first")), "classes")
    firsts = some.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")

    keys = firsts.select(F.explode("bands").alias("key"), "doc_id")
    n_blocks = F.ceil(F.count("*") / BLOCK).cast("int")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), n_blocks.alias("parts")).where("low < high")
    members = stored(keys.join(shared.select("key", "parts"), "key"), "members")

    def meet(rows: DataFrame, key: Column, is_part: Column) -> DataFrame:
        rows = rows.join(firsts.select("doc_id", "sketch"), "doc_id")
        return by_key(rows.select(key.alias("key"), "doc_id", "sketch", is_part.alias("is_part")), "key", _neighbours)

    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    near = stored(meet(members, F.xxhash64("key", part), F.col("parts") > 1), "near")
    leaders = near.where("a = b").select(F.col("a").alias("doc_id")).distinct()
    leaders = stored(members.where("parts > 1").join(leaders, "doc_id", "left_semi"), "leaders")
    # Where very many unlike documents share a band, those meet that share another one too.
    crowded = leaders.groupBy("key").agg((F.count("*") > BLOCK).alias("crowded"))
    shared_too = F.transform(F.array_remove("bands", F.col("key")), lambda other: F.xxhash64(F.least("key", other), F.greatest("key", other)))
    keys = F.explode(F.when(F.col("crowded"), shared_too).otherwise(F.array("key")))
    leaders = leaders.join(crowded, "key").join(firsts.select("doc_id", "bands"), "doc_id").select("doc_id", keys.alias("key")).distinct()
    again = meet(leaders, F.col("key"), F.lit(False))
    near = connected_components(near.unionByName(again))

    areas = stored(near.select(F.col("node").alias("doc_id"), F.col("component").alias("area")).unionByName(near.select(F.col("component").alias("doc_id"), F.col("component").alias("area")).distinct()), "areas")
    joined = connected_components(_confirmed_links(areas, source, width, percent))

    classes = classes.join(joined.withColumnRenamed("node", "first"), "first", "left")
    classes = stored(classes.select("set_a", "set_b", F.coalesce("component", "first").alias("component_id")), "classes")
    out = some.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"])
    empty = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return out.select("doc_id", "n_shingles", "component_id").unionByName(empty)
