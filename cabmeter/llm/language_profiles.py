"""Language of texts by rank-order profiles of their letter sequences.

A profile lists the most frequent sequences of one to three letters, word
borders included, from the most frequent down.  Languages have theirs from all
labelled texts.  A text belongs to the language whose profile is nearest by
out-of-place distance: how many ranks each of the text's sequences lies from
its place in the language's profile, summed up.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
_BORDER = 1  # stands for what is no letter
SIZE = 500  # sequences in a profile
AT_ONCE = 1 << 21  # sequences that a task holds before it hands on their counts


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def letter_sequences(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sequences of one to three letters, as numbers, and their counts.

    Upper and lower case count alike.  Whatever is no letter is a word border;
    sequences may begin or end at a border, but do not cross it.
    """
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _is_letter()[codes]
    kept = np.flatnonzero(letter | np.append(True, letter[:-1]))
    codes = np.where(letter, codes, _BORDER)[kept].astype(np.int64)
    two = codes[:-1] << 21 | codes[1:]
    three = two[:-1] << 21 | codes[2:]
    return np.unique(np.concatenate([codes[codes > _BORDER], two, three[codes[1:-1] > _BORDER]]), return_counts=True)


def ranked(sequences: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``size`` most frequent sequences and their ranks from 0; equal counts share their mean rank."""
    order = np.argsort(-counts, kind="stable")[:size]
    _, first, n = np.unique(-counts[order], return_index=True, return_counts=True)
    return sequences[order], np.repeat(first + (n - 1) / 2, n)


@dataclass(frozen=True)
class Profiles:
    """Ranks of all listed sequences in each language; ``size`` where a language lacks one."""

    languages: list[str]
    sequences: np.ndarray
    ranks: np.ndarray  # one column for each language
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and how clearly it is nearest, from 0 to 1.

        That is the share by which its distance is below the next language's,
        or below the largest possible one if there is no other language.
        """
        found, counts = letter_sequences(text)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        found, own = ranked(found, counts, self.size)
        at = np.minimum(np.searchsorted(self.sequences, found), len(self.sequences) - 1)
        ranks = np.where((self.sequences[at] == found)[:, None], self.ranks[at], self.size)
        away = np.abs(ranks - own[:, None]).sum(axis=0)
        first = int(away.argmin())
        others = np.delete(away, first)
        limit = float(others.min()) if len(others) else float(np.maximum(own, self.size - own).sum())
        return self.languages[first], 1 - float(away[first]) / limit if limit else 0.0


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, n_held = defaultdict(list), 0

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, parts in held.items():
            sequences, at = np.unique(np.concatenate([s for s, _ in parts]), return_inverse=True)
            n = np.bincount(at, np.concatenate([c for _, c in parts])).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(sequences), pa.array(n)], ["lang", "sequence", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            own = letter_sequences(text.as_py())
            held[lang].append(own)
            n_held += len(own[0])
            if n_held > AT_ONCE:
                yield from rows()
                held, n_held = defaultdict(list), 0
    yield from rows()


def learn_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", size: int = SIZE) -> Profiles:
    """Profiles of all languages that occur in ``docs``, from whole texts.

    Rows without a language or text teach nothing, nor do texts without a letter.
    """
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = known.mapInArrow(_counted, "lang string, sequence bigint, n bigint").groupBy("lang", "sequence").agg(F.sum("n").alias("n"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "sequence"))
    # ``size`` rows for each language.
    top = counts.withColumn("nth", nth).where(F.col("nth") <= size).toPandas()
    languages, sequences = sorted(top["lang"].unique()), np.unique(top["sequence"].to_numpy(np.int64))
    ranks = np.full((len(sequences), len(languages)), float(size))
    for column, lang in enumerate(languages):
        own = top[top["lang"] == lang].sort_values("nth")
        listed, rank = ranked(own["sequence"].to_numpy(), own["n"].to_numpy(), size)
        ranks[np.searchsorted(sequences, listed), column] = rank
    return Profiles(languages, sequences, ranks, size)


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every document, from its whole text: doc_id, lang_pred, score (0 to 1).

    Texts that are null or have no letter, and all texts if no language is
    known, are ``und`` with score 0.  If two languages are equally near, the
    first by name is taken, with score 0.  Repeated rows are kept, an empty
    table gives no rows, and other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.nearest(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, "doc_id bigint, lang_pred string, score double")
