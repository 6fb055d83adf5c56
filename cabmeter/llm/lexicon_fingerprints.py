"""Fingerprints of documents from their telling words (I-Match).

Words that occur in very few documents are often typing errors, and words that
occur in very many say little.  What lies between, by inverse document
frequency, is the lexicon.  It is split at random into subsets; a document's
words in each subset, distinct and sorted, are hashed together.  A change of
some words alters the hashes of their subsets only, so the share of equal
hashes tells how alike two documents are.

Every word of the lexicon enters a hash of the whole lexicon's subsets.  A long
document that is edited heavily changes in all of them, so its fingerprint also
holds hashes of a lexicon thinned to a half, a quarter and so on until about one
word falls into each subset, and of the next thinner one: documents of similar
length have one of the two in common.

Document frequencies are counted for 262,144 groups of words by hash, so the
lexicon has a fixed size for any corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 1 << 18
SUBSETS = 32
LEAST, MOST = 0.001, 0.15  # share of documents that have a word of the lexicon


def _terms(text: Column) -> Column:
    """Distinct hashed words; none for null and empty texts."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+")
    return F.transform(F.array_remove(F.array_distinct(words), ""), lambda w: F.xxhash64(w))


def _group(term: Column) -> Column:
    return term.bitwiseAND(F.lit(GROUPS - 1)).cast("int")


def lexicon(docs: DataFrame, text_col: str = "text", least: float = LEAST, most: float = MOST) -> bytes:
    """A byte for each group of words: 1 if its document frequency lies in the band."""
    groups = F.array_distinct(F.transform(_terms(F.col(text_col)), _group))
    counts = docs.select(F.explode(groups).alias("group")).groupBy("group").agg(F.count("*").alias("n"))
    n, found = docs.count(), bytearray(GROUPS)
    # GROUPS rows at most.
    for row in counts.where(F.col("n").between(least * n, most * n)).select("group").collect():
        found[row[0]] = 1
    return bytes(found)


def with_fingerprint(docs: DataFrame, known: bytes, text_col: str = "text", out_col: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text added.

    A fingerprint is two or three lines ``level:hash,hash,...`` with a hash for
    each subset, empty where the text has no word.  Line 0 covers all words of
    the lexicon, so texts that differ in one of them differ in it.  Equal texts
    have equal fingerprints.  Texts without a word of the lexicon, null and empty ones
    among them, have only empty hashes.
    """
    inside = lambda t: F.substring(F.lit(known), _group(t) + 1, F.lit(1)) == F.lit(b"\x01")

    def line(x: Column, level: Column) -> Column:
        # Other bits than the group's thin the lexicon and choose the subset.
        thin = lambda t: F.pmod(F.shiftright(t, 32), F.pow(F.lit(2), level).cast("bigint")) == 0
        subset = lambda t: F.shiftright(t, 20).bitwiseAND(F.lit(SUBSETS - 1))
        own = lambda terms, k: F.filter(terms, lambda t: subset(t) == k)
        hashed = lambda terms: F.when(F.size(terms) == 0, "").otherwise(F.substring(F.hex(F.xxhash64(terms)), -6, 6))
        each = lambda terms: F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda k: F.transform(F.array(own(terms, k)), hashed)[0])
        # An array of one element keeps its value from being computed for every subset.
        hashes = F.transform(F.array(F.filter(x, thin)), each)[0]
        return F.concat(level.cast("string"), F.lit(":"), F.array_join(hashes, ","))

    level = F.ceil(F.log2(F.greatest(F.size("__terms") / SUBSETS, F.lit(1.0)))).cast("int")
    found = docs.withColumn("__terms", F.array_sort(F.filter(_terms(F.col(text_col)), inside))).withColumn("__level", level)
    levels = F.array_distinct(F.array(F.lit(0), F.col("__level"), F.col("__level") + 1))
    lines = F.transform(levels, lambda level: line(F.col("__terms"), level))
    return found.withColumn(out_col, F.array_join(lines, "\n")).drop("__terms", "__level")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that either text has words in, 0 to 1.

    The largest share of the levels that both fingerprints hold.  Two equal
    fingerprints have likeness 1.
    """
    lines = lambda x: F.transform(F.split(x, "\n"), lambda line: F.split(line, ":"))

    def share(x: Column, y: Column) -> Column:
        pairs = F.filter(F.arrays_zip(F.split(x[1], ",").alias("x"), F.split(y[1], ",").alias("y")), lambda p: (p["x"] != "") | (p["y"] != ""))
        return F.transform(F.array(pairs), lambda p: F.when(F.size(p) == 0, 0.0).otherwise(F.size(F.filter(p, lambda q: q["x"] == q["y"])) / F.size(p)))[0]

    shares = F.flatten(F.transform(lines(a), lambda x: F.transform(F.filter(lines(b), lambda y: x[0] == y[0]), lambda y: share(x, y))))
    return F.when(a == b, 1.0).otherwise(F.coalesce(F.array_max(shares), F.lit(0.0)))
