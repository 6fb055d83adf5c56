"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Fixed patterns give the base spans.  A skip-chain conditional random field adds
what they miss.  Its nodes are the words with a digit or an at sign; all other
words are outside by definition.  A word's shape speaks for its label, touching
words influence each other, and so do words that repeat or share their last
digits anywhere in the document.  Loopy belief propagation settles all labels
of a document together, so a number that is a phone number in one place is
likely one where it is written differently.

The factors are trained one by one (piecewise) from counts over all documents,
with the base spans as labels.  A word outside them that is linked to one of them
may be the same number in another spelling: its label is unknown.  A first model
estimates it by message passing, and a second one counts these estimates too.  The
base spans of a document are given, and messages along the links settle the rest.
The counts are of fixed size.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = len(KINDS)
N_LABELS = OUTSIDE + 1
# Counts of label pairs of alike words, as if seen before all others: such words mean the same.
ALIKE = np.full((N_LABELS, N_LABELS), 0.001) + 20 * np.eye(N_LABELS)
PARTS = 1000  # a count of one word, so that shares of it are whole numbers
SHAPES = 4096
SURE = 0.95
STRONGEST = 10.0  # log potential of a pair of labels
GIVEN = 30.0  # the same of a label that a base span gives
ROUNDS = 8

_MAYBE = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A run of digits that fails does so from each of its digits, so only its first is tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]")
_TAIL = re.compile(r"[0-9@][^ \t-\r]*")
_RUNS = re.compile(r"([0-9]+)|([^\W\d_]+)")
_EDGE = " \t\r\n\v\f.,;:!?\"'()[]{}<>|"

Span = tuple[int, int, int]  # kind, start, end


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, low = text.find("@"), 0
    while at >= 0:
        start = at
        while start > low and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield start, m.end()
            low = m.end()
        at = text.find("@", max(at + 1, low))


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by kind and start, in code points."""
    found = [(0, a, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            found.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
            found.append((3, *m.span()))
    return found


@dataclass
class Graph:
    """Words of one document that may be personal data, and the links between them."""

    spans: list[tuple[int, int]]
    shapes: np.ndarray
    touching: np.ndarray  # pairs of nodes
    alike: np.ndarray


def _shape(word: str) -> int:
    runs = _RUNS.sub(lambda m: f"9{min(len(m[0]), 20)}" if m[1] else "a", word)
    return zlib.crc32(runs.encode("utf-8", "surrogatepass")) % SHAPES


def graph_of(text: str) -> Graph:
    spans, low = [], 0
    for m in _TAIL.finditer(text):
        start = m.start()
        while start > low and text[start - 1] not in " \t\n\v\f\r":
            start -= 1
        low = m.end()
        spans.append((start, low))
    words = [text[a:b] for a, b in spans]
    touching = [(i, i + 1) for i in range(len(spans) - 1) if spans[i + 1][0] == spans[i][1] + 1]
    # Each word is linked to the next one of the same text or the same last digits; short ones say too little.
    alike, seen = set(), {}
    for i, word in enumerate(words):
        digits = _NO_DIGIT.sub("", word)
        for key in {word.strip(_EDGE).lower(), digits[-7:]}:
            if len(key) < 7:
                continue
            if key in seen:
                alike.add((seen[key], i))
            seen[key] = i
    pairs = lambda x: np.array(sorted(x), np.int64).reshape(-1, 2)
    return Graph(spans, np.array([_shape(w.strip(_EDGE)) for w in words], np.int64), pairs(touching), pairs(alike))


def _labels(graph: Graph, base: list[Span]) -> np.ndarray:
    """Label of each word by the base span that it meets."""
    labels = np.full(len(graph.spans), OUTSIDE)
    ends = np.array([b for _, b in graph.spans])
    for kind, start, end in reversed(base):
        i = int(np.searchsorted(ends, start, side="right"))
        while i < len(labels) and graph.spans[i][0] < end:
            labels[i] = kind
            i += 1
    return labels


def _is_known(graph: Graph, labels: np.ndarray) -> np.ndarray:
    """Whether each word's label is certain: all but words outside base spans that are linked to one."""
    linked = labels != OUTSIDE
    a, b = graph.alike.T
    while (new := linked[a] ^ linked[b]).any():
        linked[a[new]] = linked[b[new]] = True
    return ~linked | (labels != OUTSIDE)


_NODE, _PAIR = SHAPES * N_LABELS, N_LABELS * N_LABELS


@dataclass(frozen=True)
class LabelModel:
    """Log potentials: of a label by shape, and of two labels of linked words."""

    node: np.ndarray
    touching: np.ndarray
    alike: np.ndarray

    @staticmethod
    def from_counts(counts: np.ndarray) -> LabelModel:
        node = counts[:_NODE].reshape(SHAPES, N_LABELS)
        prior = (node.sum(axis=0) + 1) / (node.sum() + N_LABELS)
        by_shape = np.log((node + prior) / (node.sum(axis=1, keepdims=True) + 1))

        def pair(k: int, before: np.ndarray | float) -> np.ndarray:
            both = counts[_NODE + k * _PAIR : _NODE + (k + 1) * _PAIR].reshape(N_LABELS, N_LABELS)
            both = (both + both.T) / 2 + before
            alone = both.sum(axis=1) / both.sum()
            return np.clip(np.log(both / both.sum() / np.outer(alone, alone)), -STRONGEST, STRONGEST)

        return LabelModel(by_shape, pair(0, 0.1), pair(1, ALIKE))

    def marginals(self, graph: Graph, given: np.ndarray | None = None) -> np.ndarray:
        """Probability of each label for each word, by loopy belief propagation.

        ``given`` holds labels that are certain, and ``OUTSIDE`` for the others.
        """
        local = self.node[graph.shapes]
        if given is not None:
            certain = np.flatnonzero(given != OUTSIDE)
            local[certain, given[certain]] += GIVEN
        edges = np.concatenate([graph.touching, graph.alike])
        if not len(edges):
            return np.exp(local) / np.exp(local).sum(axis=1, keepdims=True)
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        factor = np.concatenate([np.repeat(x[None], len(e), axis=0) for x, e in ((self.touching, graph.touching), (self.alike, graph.alike))])
        factor = np.concatenate([factor, factor])
        back = np.roll(np.arange(len(source)), len(edges))  # the message the other way
        message = np.zeros((len(source), N_LABELS))
        for _ in range(ROUNDS):
            belief = local.copy()
            np.add.at(belief, target, message)
            out = (belief[source] - message[back])[:, :, None] + factor
            top = out.max(axis=1)
            new = top + np.log(np.exp(out - top[:, None]).sum(axis=1))
            message = (message + new - new.max(axis=1, keepdims=True)) / 2
        belief = local.copy()
        np.add.at(belief, target, message)
        belief = np.exp(belief - belief.max(axis=1, keepdims=True))
        return belief / belief.sum(axis=1, keepdims=True)

    def spans(self, text: str | None) -> tuple[list[Span], list[Span]]:
        """Base spans, and these with the added ones, by kind and start."""
        if not text or not _MAYBE.search(text):
            return [], []
        base, graph = base_spans(text), graph_of(text)
        p = self.marginals(graph, _labels(graph, base))
        best = np.where(p.max(axis=1) >= SURE, p.argmax(axis=1), OUTSIDE)
        added: list[Span] = []
        for kind, (start, end) in ((k, s) for k, s in zip(best.tolist(), graph.spans) if k != OUTSIDE):
            while start < end and text[start] in _EDGE:
                start += 1
            while start < end and text[end - 1] in _EDGE:
                end -= 1
            if added and added[-1][0] == kind and added[-1][2] + 1 == start:
                start = added.pop()[1]
            added.append((kind, start, end))
        # What meets a base span of any kind is known already.
        taken = sorted((a, b) for _, a, b in base)
        starts = np.array([a for a, _ in taken] or [len(text)])
        ends = np.maximum.accumulate([b for _, b in taken] or [0])
        before = lambda end: int(np.searchsorted(starts, end))
        added = [s for s in added if s[1] < s[2] and not (before(s[2]) and ends[before(s[2]) - 1] > s[1])]
        return base, sorted(base + added)


def _counts(docs: DataFrame, text_col: str, model: LabelModel | None) -> np.ndarray:
    """Shapes, links and their labels in all documents; unknown labels as ``model`` estimates them."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_NODE + 2 * _PAIR, np.int64)
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                if not text or not _MAYBE.search(text):
                    continue
                graph = graph_of(text)
                labels = _labels(graph, base_spans(text))
                known = _is_known(graph, labels)
                np.add.at(counts, (graph.shapes * N_LABELS + labels)[known], PARTS)
                if model and not known.all():
                    cells = graph.shapes[~known, None] * N_LABELS + np.arange(N_LABELS)
                    np.add.at(counts, cells, np.rint(PARTS * model.marginals(graph, labels)[~known]).astype(np.int64))
                for k, edges in enumerate((graph.touching, graph.alike)):
                    edges = edges[known[edges].all(axis=1)]
                    np.add.at(counts, _NODE + k * _PAIR + labels[edges[:, 0]] * N_LABELS + labels[edges[:, 1]], PARTS)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    counts = np.zeros(_NODE + 2 * _PAIR)
    for cell, n in docs.select(text_col).mapInArrow(counted, "cell bigint, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n / PARTS
    return counts


def fit_label_model(docs: DataFrame, text_col: str = "text") -> LabelModel:
    """A model of all documents, learned in two passes: from certain labels, then from estimated ones too."""
    first = LabelModel.from_counts(_counts(docs, text_col, None))
    return LabelModel.from_counts(_counts(docs, text_col, first))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _each(docs: DataFrame, columns: list[str], function: Callable, schema: pa.Schema, ddl: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [function(text.as_py()) for text in batch.column(1)]
            made = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(schema)[1:])] if rows else [pa.array([], f.type) for f in list(schema)[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], schema=schema)

    return docs.select(columns).mapInArrow(run, ddl)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of personal data in the whole text of every document.

    Returns doc_id, base (spans of the fixed patterns) and spans (these and
    what the model adds), arrays of (kind, start, end) in code points, end
    exclusive, by kind and start.  Null and empty texts have none; repeated
    rows are kept; an empty table gives no rows; other columns are ignored.
    """
    model = fit_label_model(docs, text_col)
    named = lambda spans: [{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans]
    schema = pa.schema([("doc_id", pa.int64()), ("base", _SPANS), ("spans", _SPANS)])
    spans = "array<struct<kind: string, start: bigint, end: bigint>>"
    source = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return _each(source, ["doc_id", "text"], lambda text: tuple(map(named, model.spans(text))), schema, f"doc_id bigint, base {spans}, spans {spans}")


def mask_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>`` for each span.

    Spans that overlap are masked together, by the kind of the first.
    """
    model = fit_label_model(docs, text_col)

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(lambda text: mask(text, model.spans(text)[1]), na_action="ignore")

    return docs.withColumn(text_col, masked(F.col(text_col)))


def mask(text: str, spans: list[Span]) -> str:
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind].upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])
