"""Score documents for quality with a kernel model of their statistics.

Each text becomes a few numbers: shares of kinds of characters, of repeated
words and lines, lengths of words and lines.  Random Fourier features turn
distances between such vectors into inner products, so a linear model of them
acts like one with a Gaussian kernel.  Every task adds up its part of the
normal equations; their sum is of fixed size and gives the ridge weights.
Isotonic regression of the labels on the raw scores, summed in narrow bins,
turns a raw score into the share of good documents among those that score
alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored

N_STATISTICS = 20
N_FEATURES = 160
WIDTH = 5.0  # of the kernel, in standard deviations of the statistics
RIDGE = 1.0
BINS = 2000

_UPPER, _LOWER, _DIGIT, _SPACE = [np.array([chr(b) in c for b in range(256)]) for c in ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t\n\r\f\v")]
_HIGH = np.arange(256) >= 128
_MARKS = [np.array([chr(b) in c for b in range(256)]) for c in (".,;:", "!?", "|", "#$%&*@^~=+<>{}[]\\/_", "\"'()-")]


def text_statistics(text: str | None) -> list[float]:
    """Statistics of a whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n = max(1, len(data))
    kinds = [float(counts[k].sum()) / n for k in (_UPPER, _LOWER, _DIGIT, _SPACE, _HIGH, *_MARKS)]
    words, lines = data.split(), data.split(b"\n")
    n_words, n_lines = max(1, len(words)), max(1, len(lines))
    different = set(words)
    p = counts[counts > 0] / n
    return [
        *kinds,
        np.log1p(len(words)),
        len(data) / n_words / 10,
        len(different) / n_words,
        sum(map(len, different)) / max(1, len(different)) / 10,
        len(set(lines)) / n_lines,
        np.log1p(len(data) / n_lines),
        sum(map(bytes.isupper, words)) / n_words,
        sum(map(bytes.isalpha, words)) / n_words,
        float(-(p * np.log2(p)).sum()) / 8 if len(p) else 0.0,
        float(max((len(w) for w in different), default=0) > 40),
    ]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(text.as_py()) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float32()))], ["doc_id", "statistics"])


def statistics_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the statistics of each document's whole text."""
    source = docs.select(F.col(id_col).cast("bigint"), F.col(text_col))
    return source.mapInArrow(_measured, "doc_id bigint, statistics array<float>")


@dataclass(frozen=True)
class QualityModel:
    """A fitted scorer: standardised statistics, Fourier features, ridge weights, isotonic steps."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    calibrated: np.ndarray  # by bin of the raw score

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = np.clip((statistics - self.mean) / self.scale, -6, 6)
        waves = np.cos(x @ self.frequencies + self.phases) * np.sqrt(2 / N_FEATURES)
        return np.hstack([waves, np.ones((len(x), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Estimated probability of label 1."""
        return self.calibrated[_bin(self.raw(statistics))]


def _bin(raw: np.ndarray) -> np.ndarray:
    return np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(np.int64)


def isotonic(sums: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to the bins' means, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for s, w in zip(sums.tolist(), weights.tolist()):
        pools.append([s, w, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(k), s / w) for s, w, k in pools])


def _matrix(df: DataFrame, function) -> np.ndarray:
    """Sum over all tasks of an array that ``function`` makes of a task's statistics and labels."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                x = np.array(batch.column(0).to_pylist(), np.float64)
                total = total + function(x, batch.column(1).to_numpy(zero_copy_only=False).astype(np.float64))
        values = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values, pa.float64())], ["cell", "value"])

    sums = df.select("statistics", "label").mapInArrow(partial, "cell bigint, value double")
    return np.array([v for _, v in sorted(sums.groupBy("cell").agg(F.sum("value")).collect())])


def fit_quality(labelled: DataFrame, seed: int = 7) -> QualityModel:
    """Fit on all rows of (statistics, label 0 or 1); rows without a label are left out.

    What reaches the driver is of fixed size.  Without any row, or with one
    label only, every score is that label's share (0.5 if there is none).
    """
    labelled = labelled.where(F.col("label").isNotNull())
    d, n_features = N_STATISTICS, N_FEATURES + 1
    sums = _matrix(labelled, lambda x, y: np.concatenate([[len(x), y.sum()], x.sum(axis=0), (x * x).sum(axis=0)]))
    n, good = (sums[0], sums[1]) if len(sums) else (0, 0)
    rng = np.random.default_rng(seed)
    frequencies, phases = rng.normal(size=(d, N_FEATURES)) / WIDTH, rng.uniform(0, 2 * np.pi, N_FEATURES)
    if not n or good in (0, n):
        return QualityModel(np.zeros(d), np.ones(d), frequencies, phases, np.zeros(n_features), np.full(BINS, good / n if n else 0.5))
    mean = sums[2 : 2 + d] / n
    scale = np.sqrt(np.maximum(sums[2 + d :] / n - mean**2, 0)) + 1e-3
    model = QualityModel(mean, scale, frequencies, phases, np.zeros(n_features), np.zeros(BINS))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = model.features(x)
        return np.vstack([z.T @ z, z.T @ y])

    both = _matrix(labelled, equations).reshape(n_features + 1, n_features)
    weights = np.linalg.solve(both[:-1] + RIDGE * np.eye(n_features), both[-1])
    model = QualityModel(mean, scale, frequencies, phases, weights, np.zeros(BINS))

    def binned(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        at = _bin(model.raw(x))
        return np.vstack([np.bincount(at, y, BINS), np.bincount(at, minlength=BINS)])

    good_in, all_in = _matrix(labelled, binned).reshape(2, BINS)
    # A trace of the overall share keeps empty bins defined.
    calibrated = isotonic(good_in + 1e-6 * good / n, all_in + 1e-6)
    return QualityModel(mean, scale, frequencies, phases, weights, np.clip(calibrated, 0, 1))


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", least: float = 0.3) -> DataFrame:
    """Score every document, learning from those that ``labels`` holds.

    Returns doc_id, score (0 to 1, higher: label 1 likelier) and predicted (1
    from ``least`` on).  Only the text enters a score.  Null and empty texts
    are scored alike; repeated rows get one score; an empty table gives no
    rows; labels without a document and null labels are ignored.
    """
    measured = stored(statistics_of(docs, id_col, text_col), "text-statistics")
    known = labels.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(label_col).alias("label"))
    model = fit_quality(stored(measured.join(known, "doc_id").select("statistics", "label"), "labelled"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column(1).to_pylist(), np.float64).reshape(-1, N_STATISTICS)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x), pa.float64())], ["doc_id", "score"])

    scores = measured.mapInArrow(scored, "doc_id bigint, score double")
    return scores.withColumn("predicted", (F.col("score") >= least).cast("int"))
