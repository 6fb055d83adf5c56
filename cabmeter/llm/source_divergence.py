"""How the words of each source differ from those of its language and of other sources.

Every language has a vocabulary: the terms that enough of its documents use.  A
source gives each of them a probability, in billionths, from its count there
plus one.  Two sources are compared by the sum of (p - q)^2 / q over the whole
vocabulary, terms that neither uses included.

A probability follows from a count alone, and most terms are rare.  So the
vocabulary is put in an order in which terms of equal counts lie together, and
each source's column of counts is kept as runs: a value and how many terms in a
row have it.  Two columns are compared run by run.  Where runs of both
intersect, the value is worked out once and multiplied by the length.

All arithmetic is in whole numbers and exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored

SCALE = 10**9
PART = 50_000  # different combinations of counts that one task puts in order
AT_ONCE = 500_000  # different terms that a task holds before it hands on their counts

# Terms are runs of ASCII letters and characters above ASCII; A-Z count as a-z.
_TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """The terms of ``text`` as UTF-8; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(_TERMS).split() if text else []


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n, docs, held = defaultdict(Counter), defaultdict(Counter), 0

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in n.items():
            times = docs[lang, source]
            columns = [lang] * len(own), [source] * len(own), list(own), list(own.values()), [times[t] for t in own]
            types = pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()
            made = [pa.array(c, t) for c, t in zip(columns, types)]
            made[2] = made[2].cast(pa.string())
            yield pa.RecordBatch.from_arrays(made, ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
            terms, own = terms_of(text.as_py()), n[lang, source]
            held -= len(own)
            own.update(terms)
            held += len(own)
            docs[lang, source].update(set(terms))
            if held > AT_ONCE:
                yield from rows()
                n, docs, held = defaultdict(Counter), defaultdict(Counter), 0
    yield from rows()


def probability(count: Column, total: Column, size: Column) -> Column:
    """1 + floor(SCALE * (count + 1) / (total + size)), exactly."""
    return (F.lit(1) + F.call_function("div", (count + 1).cast("decimal(28,0)") * F.lit(SCALE), (total + size).cast("decimal(28,0)"))).cast("bigint")


def excess(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / q), exactly; squares stay below 2^63."""
    return F.call_function("div", (p - q) * (p - q), q)


def column_runs(counts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of a column start and the value of each; ``lengths`` is how many terms each entry stands for."""
    first = np.flatnonzero(np.append(True, counts[1:] != counts[:-1]))
    return (np.cumsum(lengths) - lengths)[first], counts[first]


def run_sum(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], n_terms: int) -> tuple[int, int]:
    """Sums of (p - q)^2 / q and (q - p)^2 / p, floored term by term, over two columns of runs (start, probability)."""
    starts = np.union1d(a[0], b[0])
    length = np.diff(starts, append=n_terms)
    p, q = (values[np.searchsorted(first, starts, side="right") - 1] for first, values in (a, b))
    square = (p - q) ** 2
    return int((square // q * length).sum()), int((square // p * length).sum())


def _part_sums(clusters: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
    """Sums over one part of a language's vocabulary for all its pairs of sources.

    ``clusters`` has the counts (of sources that have any) that ``n_terms``
    terms share; ``columns`` has the sources with total and vocabulary size.
    """
    found, schema = [], ["lang", "source", "item", "value"]
    if clusters.empty:
        return pd.DataFrame(found, columns=schema)
    columns = columns.sort_values("total", ascending=False, kind="stable")
    names = columns["source"].tolist()
    nth = {name: i for i, name in enumerate(names)}
    counts = np.zeros((len(names), len(clusters)), np.int64)
    for at, cluster in enumerate(clusters["counts"]):
        for x in cluster:
            counts[nth[x["source"]], at] = x["n"]
    # Sources with fewest words vary least, so by them terms are ordered first.
    order = np.lexsort(counts)
    lengths = clusters["n_terms"].to_numpy()[order]
    runs = []
    for own, total, size in zip(counts, columns["total"].tolist(), columns["size"].tolist()):
        start, value = column_runs(own[order], lengths)
        different, at = np.unique(value, return_inverse=True)
        p = np.array([1 + SCALE * (c + 1) // (total + size) for c in different.tolist()], np.int64)
        runs.append((start, p[at]))
    lang = clusters["lang"].iloc[0]
    for i, a in enumerate(runs):
        for j in range(i):
            ab, ba = run_sum(a, runs[j], int(lengths.sum()))
            found += [(lang, names[i], names[j], ab), (lang, names[j], names[i], ba)]
    return pd.DataFrame(found, columns=schema, dtype=object)


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Compare each source of each language with the others and with the language.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has one
    row for each other source of the language (item), by how far the source's
    words are from it.  Part ``term`` has the ``top`` terms that the source
    uses more than its language does.  Ranks run from 1 by value, largest
    first, then by item.  A language's vocabulary is the terms that at least
    ``least_docs`` of its documents have.

    Null texts, languages and sources count as empty strings.  A source without
    terms takes part in pairs; in a language without a vocabulary all pairs
    have value 0.  Repeated rows count each, an empty table gives no rows, and
    other columns are ignored.
    """
    text_of = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    source = docs.select(text_of(lang_col).alias("lang"), text_of(source_col).alias("source"), text_of(text_col).alias("text"))
    # All rows of a term share a partition from here on, so it is dealt out once.
    counted = source.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint").repartition("lang", "term")
    terms = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = terms.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("counts"))
    terms = stored(terms.where(F.col("docs") >= least_docs).drop("docs"), "vocabulary")

    # One row for each source of a language, and one for each language.
    sizes = terms.groupBy("lang").agg(F.count("*").alias("size"), F.sum("n").alias("lang_total"))
    totals = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("total"))
    groups = source.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = stored(groups.na.fill(0), "groups")

    # Terms with equal counts in all sources are one cluster.
    clusters = stored(terms.groupBy("lang", "counts").agg(F.count("*").alias("n_terms")), "clusters")
    parts = stored(clusters.groupBy("lang").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")), "parts")
    dealt = clusters.join(parts, "lang").select("lang", "counts", "n_terms", F.pmod(F.xxhash64("counts"), "parts").cast("int").alias("part"))
    columns = groups.join(parts.toDF("lang", "n_parts"), "lang").select(*groups.columns, F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"))
    sums = dealt.groupBy("lang", "part").cogroup(columns.groupBy("lang", "part")).applyInPandas(_part_sums, "lang string, source string, item string, value bigint").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    none = groups.where("size = 0").select("lang", "source")
    none = none.join(none.withColumnRenamed("source", "item"), "lang").where("source <> item").select("lang", "source", "item", F.lit(0).cast("bigint").alias("value"))
    pairs = sums.unionByName(none).withColumn("part", F.lit("pair"))

    used = terms.select("lang", "term", F.col("n").alias("lang_n"), F.explode("counts").alias("c")).select("lang", "term", "lang_n", "c.*").join(groups, ["lang", "source"])
    used = used.withColumn("p", probability(F.col("n"), F.col("total"), F.col("size"))).withColumn("q", probability(F.col("lang_n"), F.col("lang_total"), F.col("size")))
    more = used.where("p > q").select("lang", "source", F.col("term").alias("item"), excess(F.col("p"), F.col("q")).alias("value"), F.lit("term").alias("part"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = lambda rows: rows.withColumn("rank", F.row_number().over(by_value))
    return rank(pairs).unionByName(rank(more).where(F.col("rank") <= top)).select("lang", "source", "part", "item", "value", "rank")
