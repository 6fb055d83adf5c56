"""Phrases whose words occur together far more often than apart.

1. Phrases are counted from short to long.  A phrase can only be frequent if all
   shorter ones in it are, so words in frequent neighbouring pairs are all that
   longer phrases are looked for in.  A bitmap of bounded size says which pairs
   may be frequent; where it errs, a phrase is counted and dropped later.
2. The frequent phrases are kept as a stream of counts in prefix order and one in
   suffix order.  Sorted streams are merged in lockstep: cutting a phrase in two
   meets the count of its left part in the first and that of its right part in
   the second, and a phrase meets its extensions by one word on either side.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored

UNKNOWN = "und"
AT_ONCE = 500_000  # different phrases that a task holds before it hands on their counts
MOST_BITS = 1 << 27  # 16 MB
BITS_EACH = 16

# A-Z count as a-z; a mark that ends a piece becomes a word of its own, which no other word can be.
_END = b"."
_LOWER = bytes(46 if b in b".,;:!?\n\v\f\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def marked_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8, with a single full stop where a piece ends."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).replace(_END, b" . ").split() if text else []


def _hashes(lang: str, phrases: Iterable[bytes]) -> np.ndarray:
    """As Spark's xxhash64(lang, phrase)."""
    seed = xxhash.xxh64_intdigest(lang.encode("utf-8", "surrogatepass"), 42)
    return np.fromiter((xxhash.xxh64_intdigest(p, seed) for p in phrases), np.uint64)


class Bitmap:
    """Bits for a set of hashed phrases: all of the set are found, and few others."""

    def __init__(self, phrases: DataFrame):
        n = phrases.count()
        self.size = min(MOST_BITS, max(64, 1 << (BITS_EACH * n).bit_length()))
        h = F.xxhash64("lang", "phrase")
        place = F.explode(F.array(*[F.shiftrightunsigned(h, k).bitwiseAND(F.lit(self.size - 1)) for k in (0, 32)]))
        bits = phrases.select(place.alias("at")).groupBy(F.shiftright("at", 6).alias("word"))
        # MOST_BITS / 64 rows at most.
        rows = bits.agg(F.expr("bit_or(shiftleft(1L, cast(at & 63 AS int)))").alias("bits")).toPandas()
        self.words = np.zeros(self.size // 64, np.int64)
        self.words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for k in (0, 32):
            at = (hashes >> np.uint64(k)).astype(np.int64) & (self.size - 1)
            found &= self.words[at >> 6] >> (at & 63) & 1 == 1
        return found


def _inside(words: list[bytes]) -> np.ndarray:
    return np.fromiter((w != _END for w in words), bool, len(words))


def _words(lang: str, text: str | None) -> Iterator[bytes]:
    return (w for w in marked_words(text) if w != _END)


def _pairs(known: Bitmap) -> Callable[[str, str | None], Iterator[bytes]]:
    """Neighbouring words of one piece that are both frequent."""

    def phrases(lang: str, text: str | None) -> Iterator[bytes]:
        words = marked_words(text)
        frequent = known.has(_hashes(lang, words)) & _inside(words)
        return (b"%b %b" % (words[i], words[i + 1]) for i in np.flatnonzero(frequent[:-1] & frequent[1:]).tolist())

    return phrases


def _longer(known: Bitmap, longest: int) -> Callable[[str, str | None], Iterator[bytes]]:
    """Phrases of three to ``longest`` words in which all neighbours are frequent pairs."""

    def phrases(lang: str, text: str | None) -> Iterator[bytes]:
        words = marked_words(text)
        inside = _inside(words)
        frequent = known.has(_hashes(lang, map(b"%b %b".__mod__, zip(words, words[1:])))) & inside[1:] & inside[:-1]
        run = frequent
        for n in range(3, longest + 1):
            run = run[:-1] & frequent[n - 2 :]
            yield from (b" ".join(words[i : i + n]) for i in np.flatnonzero(run).tolist())

    return phrases


def _counts(docs: DataFrame, phrases: Callable[[str, str | None], Iterable[bytes]]) -> DataFrame:
    """How often each phrase occurs in the texts of each language: lang, phrase, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = defaultdict(Counter), 0

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, own in counts.items():
                made = pa.array([lang] * len(own), pa.string()), pa.array(list(own), pa.binary()).cast(pa.string()), pa.array(own.values(), pa.int64())
                yield pa.RecordBatch.from_arrays(list(made), ["lang", "phrase", "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = counts[lang]
                held -= len(own)
                own.update(phrases(lang, text.as_py()))
                held += len(own)
                if held > AT_ONCE:
                    yield from rows()
                    counts, held = defaultdict(Counter), 0
        yield from rows()

    return docs.mapInArrow(run, "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences, and all words of each language.

    ``docs`` has lang and text.  Returns (lang, phrase, n) and (lang, n).
    """
    words = stored(_counts(docs, _words), "word-counts")
    found = words.where(F.col("n") >= least)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    if longest > 1:
        pairs = stored(_counts(docs, _pairs(Bitmap(found))).where(F.col("n") >= least), "pair-counts")
        found = found.unionByName(pairs)
        if longest > 2:
            found = found.unionByName(_counts(docs, _longer(Bitmap(pairs), longest)).where(F.col("n") >= least))
    return found, totals


def _whole(x: Column) -> Column:
    return x.cast("decimal(28,0)")


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, by how firmly their words belong together.

    Returns lang, rank, phrase, a, l, r, n and score.  ``a`` is how often the
    phrase occurs, ``n`` the words of the language.  A phrase is cut where its
    parts hold together least: ``l`` and ``r`` are how often the left and right
    part occur, and score = floor(2,000,000 * a / (l + r)).  Phrases with fewer
    than ``least`` occurrences are left out, and so are those that lie within a
    longer one with at least ``covered`` % as many.

    Words are runs of characters other than spaces and tabs; A-Z count as a-z,
    and no phrase crosses a punctuation mark or line end.  Texts without a
    language are ``und``, null texts are empty, repeated rows count each, an
    empty table gives no rows, and other columns are ignored.
    """
    source = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    found, totals = frequent_phrases(source, least, longest)
    found = stored(found.withColumn("words", F.split("phrase", " ")), "phrases")

    n_words, joined = F.size("words"), lambda start, length: F.array_join(F.slice("words", start, length), " ")
    many = found.where(n_words > 1)
    # Each stream is sorted by its phrases when it is merged.
    parts = found.select("lang", F.col("phrase").alias("part"), F.col("n").alias("part_n")).hint("merge")

    cuts = many.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), n_words - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, n_words).alias("right"))
    by_prefix = cuts.withColumnRenamed("left", "part").join(parts, ["lang", "part"]).withColumnRenamed("part_n", "l").drop("part")
    by_suffix = by_prefix.withColumnRenamed("right", "part").join(parts, ["lang", "part"]).withColumnRenamed("part_n", "r").drop("part")
    score = F.call_function("div", _whole(F.col("a")) * F.lit(2_000_000), _whole(F.col("l") + F.col("r")))
    weakest = F.min(F.struct(score.cast("bigint").alias("score"), "k", "l", "r")).alias("cut")
    scored = by_suffix.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    # A longer phrase is never more frequent than the extension by one word within it.
    within = lambda start: many.where(n_words > 2).select("lang", joined(F.lit(start), n_words - 1).alias("phrase"), "n")
    extended = within(1).unionByName(within(2)).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    kept = scored.join(extended.hint("merge"), ["lang", "phrase"], "left").where(F.coalesce(_whole(F.col("longer")) * 100 < _whole(F.col("a")) * covered, F.lit(True)))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    # One row for each language.
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
