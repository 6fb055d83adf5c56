"""Score texts with a language model learned from the corpus.

A text is a sequence of lower-cased words and an end mark.  Documents fall into
a few classes by their frequent words, much like languages; a text's class is
told first.  Every word is then spelled bit by bit, in two layers:

1. Hashed contexts, the last none to five letters with the bits of the letter so
   far, each predict the next bit from what followed them in words seen once.
   Their predictions are mixed in the logistic domain.  The weights depend on the
   longest context that has been seen (the gate), and a table refines the mixed
   prediction by what came of similar ones.  Both start from some words, learned
   online, a step after each bit; all words seen once then correct them.
2. That is mixed with what followed the whole beginning of the word, in all
   training texts and in those of the class.  These weights depend on how often
   the beginning was seen and are learned from all words, each left out once.

Words are sorted and cut into chunks, where equal beginnings lie together and are
predicted once; counts of beginnings that chunks share are summed.  Results are
joined to the blocks of documents that need them, so no task or broadcast holds
the vocabulary.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.storage import stored
from cabmeter.llm.words import mix, numbered_words

ORDERS = 6  # contexts of 0 to 5 letters
SLOTS = 1 << 19  # hashed contexts of each order, a power of 2; every task holds their counts, 25 MB
CELLS = 1 << 16  # counts that are added up together
LONGEST = 24  # letters; longer words are spelled in parts
CLASSES = 6
CLASS_DOCS = 4000  # training documents, about, that the search for classes starts from
CLASS_ROUNDS = 5  # over all training documents
HASHED = 512  # groups of words that tell the classes apart
START_WORDS = 16_000  # words seen once, about, that the mixing weights start from
BLOCK_DOCS = 2000
CHUNK = 1 << 14  # words in order that are spelled together
LEARNING_RATE = 0.02
STEPS = 24  # of the refinement, over the logit of the mixed prediction
SLOPES = (ORDERS + 1) * (ORDERS + 1) * ORDERS + 2 * 256 * (STEPS + 1)  # numbers in ``SpellingModel.slopes``
END = b""

_ORDER = mix(np.arange(1, ORDERS + 1, dtype=np.uint64))


def _listed(words: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The same as ``to_pylist``, but many times faster."""
    return words.to_numpy(zero_copy_only=False).tolist() if isinstance(words, pa.Array) else words.to_numpy().tolist()


def _parts(words: list[bytes]) -> list[bytes]:
    return [w[i : i + LONGEST] for w in words for i in range(0, max(1, len(w)), LONGEST)]


def _letters(words: list[bytes]) -> np.ndarray:
    """Parts of words as rows of bytes, each ended by 0."""
    return np.frombuffer(b"".join(p.ljust(LONGEST + 1, b"\0") for p in _parts(words)), np.uint8).reshape(-1, LONGEST + 1)


def _contexts(before: np.ndarray, letter: np.ndarray, t: int) -> np.ndarray:
    """Hashes of the last none to five letters up to ``letter`` at ``t``, from those before it."""
    lengths = np.arange(1, ORDERS + 1, dtype=np.uint64)
    last = before - _ORDER * np.minimum(lengths, np.uint64(t + 1))
    context = np.empty_like(before)
    context[:, 0] = _ORDER[0]
    context[:, 1:] = mix(last[:, :-1] * np.uint64(257) + letter[:, None] + np.uint64(1)) + (_ORDER * np.minimum(lengths, np.uint64(t + 2)))[1:]
    return context


def _slots(context: np.ndarray, node: np.ndarray) -> np.ndarray:
    return (mix(context + node[:, None].astype(np.uint64)) & np.uint64(SLOTS - 1)).view(np.int64) + np.arange(ORDERS) * SLOTS


def _bits(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each bit in turn: rows that have it, their slots in each order, node and value."""
    alive = np.arange(len(letters))
    context = np.tile(_ORDER, (len(letters), 1))
    for t in range(letters.shape[1]):
        letter, node = letters[alive, t].astype(np.int64), np.ones(len(alive), np.int64)
        for b in range(7, -1, -1):
            bit = letter >> b & 1
            yield alive, _slots(context, node), node, bit
            node = 2 * node + bit
        alive, context = alive[letter > 0], context[letter > 0]
        if not len(alive):
            return
        context = _contexts(context, letters[alive, t], t)


def spelling_counts(words: list[bytes], counts: np.ndarray | None = None) -> np.ndarray:
    """How often each slot was followed by 0 and by 1, added to earlier ``counts``."""
    counts = np.zeros(2 * ORDERS * SLOTS, np.int64) if counts is None else counts

    def visit(slots: np.ndarray, node: np.ndarray, n: np.ndarray) -> np.ndarray:
        for bit in (0, 1):
            rows = np.flatnonzero(n[:, bit, 0])
            np.add.at(counts, (2 * slots.take(rows, axis=0) + bit).ravel(), np.repeat(n[rows, bit, 0], ORDERS))
        return np.zeros((len(node), 2, 1), np.float32)

    for i in range(0, len(words), CHUNK):
        letters = _letters(sorted(_parts(words[i : i + CHUNK])))
        _walk(letters, np.repeat(np.arange(len(letters) + 1), 2).reshape(-1, 2), ((), ()), visit)
    return counts


@dataclass
class SpellingModel:
    counts: np.ndarray
    weights: np.ndarray  # by gate and order
    refined: np.ndarray  # by order-0 node and step

    def __getstate__(self) -> dict:
        """Most counts are small, so tasks are sent them compressed."""
        return {**self.__dict__, "counts": zlib.compress(_planes(self.counts.ravel()), 1)}

    def __setstate__(self, state: dict) -> None:
        counts = _from_planes(zlib.decompress(state["counts"])).reshape(-1, 2).astype(np.float32)
        self.__dict__.update(state, counts=counts)

    @staticmethod
    def fit(counts: np.ndarray, words: list[bytes]) -> SpellingModel:
        """Learn the weights online from ``words``, which ``counts`` contains once each."""
        centre = 1 / (1 + np.exp(-(np.arange(STEPS + 1) - STEPS / 2)))
        model = SpellingModel(counts.reshape(-1, 2).astype(np.float32, copy=False), np.full((ORDERS + 1, ORDERS), 0.3), np.tile(centre, (256, 1)))
        for i in range(0, len(words), 512):
            model._logs(words[i : i + 512], learn=True)
        return model

    def predict(self, n: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, ...]:
        """Chance that the next bit is 1, by counts (row, order, bit), and what it was mixed from."""
        x = np.log((n[:, :, 1] + 0.2) / (n[:, :, 0] + 0.2))
        gate = np.einsum("ij->i", (n[:, :, 0] + n[:, :, 1] > 0).astype(np.int64))
        logit = np.clip(np.einsum("ij,ij->i", self.weights.take(gate, axis=0), x), -11.9, 11.9)
        mixed = 1 / (1 + np.exp(-logit))
        at = logit + STEPS / 2
        low = at.astype(np.int64)
        part = at - low
        p = (mixed + self.refined[node, low] * (1 - part) + self.refined[node, low + 1] * part) / 2
        return np.clip(p, 1e-5, 1 - 1e-5), x, gate, mixed, low + (part > 0.5)

    def _logs(self, words: list[bytes], learn: bool = False) -> np.ndarray:
        letters = _letters(words)
        total = np.zeros(len(letters))
        for rows, slots, node, bit in _bits(letters):
            n = self.counts.take(slots, axis=0)
            if learn:  # leave out the word itself
                n = np.maximum(n - np.stack([1 - bit, bit], axis=1)[:, None, :], 0)
            p, x, gate, mixed, nearest = self.predict(n, node)
            total[rows] += np.log10(np.where(bit == 1, p, 1 - p))
            if learn:
                error = (bit - mixed)[:, None] * x
                step = np.zeros_like(self.weights)
                np.add.at(step, gate, error)
                self.weights += LEARNING_RATE * step / np.maximum(1, np.bincount(gate, minlength=ORDERS + 1))[:, None]
                cell, value = np.zeros_like(self.refined), np.zeros_like(self.refined)
                np.add.at(cell, (node, nearest), 1)
                np.add.at(value, (node, nearest), bit)
                self.refined += (value - cell * self.refined) / (cell + 50)
        return total

    def slopes(self, words: list[bytes]) -> np.ndarray:
        """How sorted words, which the counts contain once each, would change the model.

        Curvature and slope of each gate's weights, then how many bits met each
        cell of the refinement and how many of them were 1.  Sums of this over
        parts of the words are for ``corrected``.
        """
        curvature, slope = np.zeros((ORDERS + 1, ORDERS, ORDERS)), np.zeros((ORDERS + 1, ORDERS))
        cells, parts = np.zeros((2, 256, STEPS + 1)), []

        def visit(slots: np.ndarray, node: np.ndarray, counts: np.ndarray) -> np.ndarray:
            for bit in (0, 1):
                rows = np.flatnonzero(counts[:, bit, 0])
                n, times = self.counts.take(slots.take(rows, axis=0), axis=0), counts[rows, bit, 0]
                n[:, :, bit] = np.maximum(n[:, :, bit] - 1, 0)  # leave out the word itself
                _, x, gate, mixed, nearest = self.predict(n, node[rows])
                parts.append((x, gate, times * mixed * (1 - mixed), times * (bit - mixed)))
                for cell in cells[: 1 + bit]:
                    np.add.at(cell, (node[rows], nearest), times)
            return np.zeros((len(node), 2, 1), np.float32)

        if words:
            _walk(_first_letters(words), np.repeat(np.arange(len(words) + 1), 2).reshape(-1, 2), ((), ()), visit)
            x, gate, spread, error = map(np.concatenate, zip(*parts))
            for g in np.unique(gate):
                a = x[gate == g]
                curvature[g], slope[g] = a.T @ (a * spread[gate == g, None]), error[gate == g] @ a
        return np.concatenate([curvature.ravel(), slope.ravel(), cells.ravel()])

    def corrected(self, slopes: np.ndarray) -> SpellingModel:
        """One Newton step of the weights and a new refinement, from the ``slopes`` of all words."""
        curvature, slope, cells = np.split(slopes, np.cumsum([(ORDERS + 1) * ORDERS**2, (ORDERS + 1) * ORDERS]))
        step = np.linalg.solve(curvature.reshape(-1, ORDERS, ORDERS) + np.eye(ORDERS), slope.reshape(-1, ORDERS, 1))[:, :, 0]
        met, ones = cells.reshape(2, 256, STEPS + 1)
        return SpellingModel(self.counts, self.weights + np.clip(step, -0.5, 0.5), (ones + 50 * self.refined) / (met + 50))

    def logs(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of each word's spelling."""
        if not words:
            return np.zeros(0)
        parts = np.array([max(1, -(-len(w) // LONGEST)) for w in words])
        logs = np.concatenate([self._logs(words[i : i + 4096]) for i in range(0, len(words), 4096)])
        return np.add.reduceat(logs, np.cumsum(parts) - parts)


# Gates of the second layer: orders of letters seen, for a beginning that is new;
# else how often it was seen, how often in the class, and whether one bit always followed.
_SEEN = np.digitize(np.arange(257), [2, 4, 16, 256])
_SEEN_IN_CLASS = np.digitize(np.arange(9), [1, 8])
GATES = ORDERS + 1 + 5 * 3 * 2
_START = np.array([[1.0, 0, 0]] * (ORDERS + 1) + [[0.3, 0.4, 0.4]] * 30)


def _evidence(p: np.ndarray, orders: np.ndarray, n: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What the second layer mixes, and its gate: ``n`` and ``own`` count (row, bit) in all texts and in the class."""
    ratio = lambda c: np.log((c[:, 1] + np.float32(0.2)) / (c[:, 0] + np.float32(0.2)))
    total = n[:, 0] + n[:, 1]
    seen, in_class = _SEEN[np.minimum(total, 256).astype(np.int64)], _SEEN_IN_CLASS[np.minimum(own[:, 0] + own[:, 1], 8).astype(np.int64)]
    gate = np.where(total > 0, ORDERS + 1 + (seen * 3 + in_class) * 2 + (np.minimum(n[:, 0], n[:, 1]) == 0), orders)
    return np.stack([np.log(p / (1 - p)).astype(np.float32), ratio(n), ratio(own)], axis=1), gate


def fit_weights(x: np.ndarray, gate: np.ndarray, bit: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regression for each gate: its curvature, and that times its weights.

    Sums of both over parts of the data give the weights for all of it.
    """
    order = np.argsort(gate.astype(np.uint8), kind="stable")
    ends = np.cumsum(np.bincount(gate, minlength=GATES))
    curvature, weighted = np.zeros((GATES, 3, 3)), np.zeros((GATES, 3))
    for g in np.unique(gate):
        rows = order[ends[g - 1] if g else 0 : ends[g]]
        a, y, c, w = x[rows], bit[rows], times[rows], _START[g]
        for _ in range(5):
            p = 1 / (1 + np.exp(-np.clip(a @ w.astype(np.float32), -16, 16)))
            h = (a.T @ (a * (c * p * (1 - p))[:, None])).astype(np.float64)
            w = w + np.clip(np.linalg.solve(h + np.eye(3), a.T @ (c * (y - p)) - (w - _START[g])), -0.5, 0.5)
        curvature[g], weighted[g] = h, h @ w
    return curvature, weighted


def _filled(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the numbers that are not 0."""
    at = np.flatnonzero(n)
    row = at // n.shape[1]
    return row, at - row * n.shape[1]


def _of_class(counts: np.ndarray, rows: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Both bits' counts in column ``k`` of each of the ``rows``."""
    zero = rows * (2 * counts.shape[2]) + k
    return np.stack([counts.take(zero), counts.take(zero + counts.shape[2])], axis=1)


def _walk(letters: np.ndarray, sums: np.ndarray, around: tuple, visit: Callable) -> np.ndarray:
    """log10 probability of each of the sorted words in each class.

    ``visit`` gets all different beginnings of one length, as slots, nodes and
    counts (row, bit, column), and returns log10 probabilities (row, bit, class).
    ``sums`` are running sums of the words' counts; ``around`` adds the counts of
    other chunks to the beginnings of the first and of the last word.  Rows are
    picked with ``take``, which is many times faster than an index for short rows.
    """
    low, high = np.array([0]), np.array([len(letters)])
    logs, out = np.zeros((1, sums.shape[1] - 1), np.float32), np.zeros((len(letters), sums.shape[1] - 1), np.float32)
    context = _ORDER[None]
    for t in range(letters.shape[1]):
        node = np.ones(len(low), np.int64)
        for b in range(7, -1, -1):
            ones = np.concatenate([[0], np.cumsum(letters[:, t] >> b & 1, dtype=np.int64)])
            middle = high - (ones[high] - ones[low])
            until = sums.take(middle, axis=0)
            counts = np.stack([until - sums.take(low, axis=0), sums.take(high, axis=0) - until], axis=1)
            for more, here in zip(around, (low == 0, (high == len(letters)) & (low > 0))):
                if 8 * t + 7 - b < len(more):
                    counts[here] += more[8 * t + 7 - b]
            found = visit(_slots(context, node), node, counts)
            zero, one = np.flatnonzero(middle > low), np.flatnonzero(high > middle)
            up, bit = np.concatenate([zero, one]), np.repeat([0, 1], [len(zero), len(one)])
            low, high = np.concatenate([low[zero], middle[one]]), np.concatenate([middle[zero], high[one]])
            logs = logs.take(up, axis=0) + found.reshape(-1, logs.shape[1]).take(2 * up + bit, axis=0)
            node, context = 2 * node[up] + bit, context.take(up, axis=0)
        ended = letters[low, t] == 0
        size = (high - low)[ended]
        rows = np.repeat(low[ended] - np.cumsum(size) + size, size) + np.arange(size.sum())
        out[rows] = np.repeat(logs[ended], size, axis=0)
        low, high, logs, context = low[~ended], high[~ended], logs[~ended], context[~ended]
        if not len(low):
            break
        context = _contexts(context, letters[low, t], t)
    return out


def _edge(letters: np.ndarray, sums: np.ndarray, row: int) -> np.ndarray:
    """Counts (bits so far, next bit, column) after each beginning of one word."""
    low, high, out = 0, len(letters), []
    for t, letter in enumerate(letters[row]):
        for b in range(7, -1, -1):
            middle = high - int((letters[low:high, t] >> b & 1).sum())
            out.append((sums[middle] - sums[low], sums[high] - sums[middle]))
            low, high = (middle, high) if letter >> b & 1 else (low, middle)
        if not letter:
            break
    return np.array(out)


def counts_around(edges: dict[int, list[tuple[bytes, np.ndarray]]]) -> dict[int, tuple[np.ndarray, ...]]:
    """For the first and last word of each chunk, counts that other chunks have after their beginnings."""
    begun = lambda word, i: (i, int.from_bytes(word[: i // 8 + 1].ljust(i // 8 + 1, b"\0")) >> (8 - i % 8))
    total: dict = defaultdict(int)
    for both in edges.values():
        for key, counts in {begun(word, i): c for word, counts in both for i, c in enumerate(counts)}.items():
            total[key] = total[key] + counts
    out = {}
    for chunk, both in edges.items():
        more = [np.array([total[begun(word, i)] - c for i, c in enumerate(counts)]) for word, counts in both]
        out[chunk] = tuple(m[: 1 + max(np.flatnonzero(m.any(axis=(1, 2))), default=-1)] for m in more)
    return out


_CHUNK = pa.schema([("chunk", pa.int64()), ("words", pa.list_(pa.binary())), ("n", pa.list_(pa.int64())), ("in_class", pa.list_(pa.int64())), ("edges", pa.list_(pa.binary()))])
_CHUNK_DDL = "chunk bigint, words array<binary>, n array<bigint>, in_class array<bigint>, edges array<binary>"


def _sums(n: np.ndarray, in_class: np.ndarray) -> np.ndarray:
    """Running sums of the counts in each class and of words seen once."""
    each = np.column_stack([in_class.reshape(len(n), -1), n == 1])
    return np.concatenate([np.zeros((1, each.shape[1]), np.int64), np.cumsum(each, axis=0)])


def _first_letters(words: list[bytes]) -> np.ndarray:
    return _letters([w[:LONGEST] for w in words])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted words with their counts, as rows of up to ``CHUNK`` words."""
    nth, waiting = TaskContext.get().partitionId() << 32, []

    def chunk(rows: pa.Table) -> pa.RecordBatch:
        words, n = _listed(rows["word"]), rows["n"].to_numpy()
        in_class = np.concatenate([c.flatten().to_numpy() for c in rows["in_class"].chunks])
        letters, sums = _first_letters(words), _sums(n, in_class)
        edges = [zlib.compress(_edge(letters, sums, row).tobytes()) for row in (0, len(words) - 1)]
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((nth, words, n, in_class, edges), _CHUNK)], schema=_CHUNK)

    for batch in batches:
        waiting.append(batch)
        while sum(map(len, waiting)) >= CHUNK:
            rows = pa.Table.from_batches(waiting)
            yield chunk(rows.slice(0, CHUNK))
            waiting, nth = rows.slice(CHUNK).to_batches(), nth + 1
    if sum(map(len, waiting)):
        yield chunk(pa.Table.from_batches(waiting))


@dataclass
class WordModel:
    """Both layers: ``weights`` by gate, and the counts around each chunk."""

    spelling: SpellingModel
    around: dict[int, tuple[np.ndarray, ...]]
    weights: np.ndarray

    def learn(self, chunk: int, words: list[bytes], n: np.ndarray, in_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``fit_weights`` of the words of a chunk, each occurrence predicted from all others."""
        parts = []

        def visit(slots: np.ndarray, node: np.ndarray, counts: np.ndarray) -> np.ndarray:
            own, once = counts[:, :, :-1], counts[:, :, -1]
            n = np.einsum("ijk->ij", own)
            for bit in (0, 1):
                rows = np.flatnonzero(n[:, bit])
                letters = self.spelling.counts.take(slots.take(rows, axis=0), axis=0)
                letters[:, :, bit] = np.maximum(letters[:, :, bit] - (once[rows, bit] / n[rows, bit])[:, None], 0)
                p, _, orders, *_ = self.spelling.predict(letters, node[rows])
                at, k = _filled(own[:, bit].take(rows, axis=0))
                left = np.eye(2, dtype=np.int64)[bit]
                both = _of_class(counts, rows[at], k)
                x, gate = _evidence(p[at], orders[at], n.take(rows[at], axis=0) - left, both - left)
                parts.append((x, gate, np.full(len(at), bit, np.float32), both[:, bit].astype(np.float32)))
            return np.zeros(own.shape, np.float32)

        _walk(_first_letters(words), _sums(n, in_class), self.around[chunk], visit)
        return fit_weights(*map(np.concatenate, zip(*parts)))

    def logs(self, chunk: int, words: list[bytes], n: np.ndarray, in_class: np.ndarray) -> np.ndarray:
        """log10 probability of each word of a chunk in each class."""

        def visit(slots: np.ndarray, node: np.ndarray, counts: np.ndarray) -> np.ndarray:
            own = counts[:, :, :-1]
            n = np.einsum("ijk->ij", own)
            p, _, orders, *_ = self.spelling.predict(self.spelling.counts.take(slots, axis=0), node)

            def bits(p: np.ndarray, orders: np.ndarray, n: np.ndarray, in_class: np.ndarray) -> np.ndarray:
                x, gate = _evidence(p, orders, n, in_class)
                logit = np.clip(np.einsum("ij,ij->i", self.weights.take(gate, axis=0), x), -16, 16)
                return -np.log1p(np.exp(np.stack([logit, -logit], axis=1))) / np.float32(np.log(10))

            # All classes without the beginning share one prediction.
            out = np.repeat(bits(p, orders, n, np.zeros_like(n))[:, :, None], own.shape[2], axis=2)
            rows, k = _filled(own[:, 0] + own[:, 1])
            found = bits(p[rows], orders[rows], n.take(rows, axis=0), _of_class(counts, rows, k))
            for bit in (0, 1):
                out[rows, bit, k] = found[:, bit]
            return out

        out = _walk(_first_letters(words), _sums(n, in_class), self.around[chunk], visit)
        long = [i for i, w in enumerate(words) if len(w) > LONGEST]
        out[long] += self.spelling.logs([words[i][LONGEST:] for i in long])[:, None]
        return out


def _of_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.column(0)[i].as_py(), batch.column(1)[i].values, *[batch.column(k)[i].values.to_numpy() for k in (2, 3)]


def _planes(x: np.ndarray, width: int = 4) -> bytes:
    """All lowest bytes, then all second ones and so on, which compresses well."""
    return x.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()


def _from_planes(data: bytes, width: int = 4) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel()


def _profile(n: np.ndarray) -> np.ndarray:
    """How often texts have words of each group, as vectors of length 1."""
    return np.sqrt(n / np.maximum(1, n.sum(axis=-1, keepdims=True)))


def _groups(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % HASHED


def _in_groups(words: pa.Array, numbers: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many words of each group every text has, from what ``numbered_words`` returns."""
    place = np.repeat(np.arange(len(sizes)) * HASHED, sizes) + _groups(_listed(words))[numbers]
    return np.bincount(place, minlength=len(sizes) * HASHED).reshape(-1, HASHED)


def _group_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), BLOCK_DOCS):
            part = batch.slice(i, BLOCK_DOCS)
            n = _in_groups(*numbered_words(part.column(1))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * HASHED), pa.array(n.ravel()))
            yield pa.RecordBatch.from_arrays([part.column(0), lists], ["id", "n"])


def _class_sums(centres: np.ndarray):
    """Sums of the profiles nearest to each centre, in whole millionths so that their order is no matter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(centres.shape, np.int64)
        for batch in batches:
            x = _profile(batch.column(0).flatten().to_numpy().reshape(-1, HASHED))
            own = (x @ centres.T).argmax(axis=1)
            for k in np.unique(own):
                total[k] += np.rint(x[own == k] * 1e6).astype(np.int64).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])

    return run


def _added(parts: DataFrame, size: int) -> np.ndarray:
    """Sum of arrays of one ``size``, place by place."""
    total = np.zeros(size)
    for at, value in parts.select(F.posexplode("total")).groupBy("pos").agg(F.sum("col")).collect():
        total[at] = value
    return total


def text_classes(training: DataFrame) -> np.ndarray:
    """Centres of the classes of ``training`` (id, text): k-means over all texts, begun with some."""
    n = stored(training.mapInArrow(_group_counts, "id bigint, n array<int>"), "word-groups")
    some = n.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n.count()))) < CLASS_DOCS).select("n").toArrow()["n"]
    centres = find_classes(_profile(pc.list_flatten(some).to_numpy().reshape(-1, HASHED)))
    for _ in range(CLASS_ROUNDS):
        sums = _added(n.select("n").mapInArrow(_class_sums(centres), "total array<bigint>"), centres.size).reshape(centres.shape)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(1, length), centres)
    return centres


def find_classes(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Centres of ``CLASSES`` classes of profiles, by spherical k-means."""
    if not len(x):
        return np.zeros((1, HASHED))
    rng = np.random.default_rng(seed)
    centres = x[rng.integers(len(x))][None]
    while len(centres) < CLASSES:  # next, the text least like the centres, but for outliers
        centres = np.vstack([centres, x[np.argsort((x @ centres.T).max(axis=1))[len(x) // 20]]])
    for _ in range(20):
        own = (x @ centres.T).argmax(axis=1)
        sums = np.array([x[own == k].sum(axis=0) if (own == k).any() else centres[k] for k in range(CLASSES)])
        centres = sums / np.maximum(1e-9, np.linalg.norm(sums, axis=1, keepdims=True))
    return centres


_BLOCK = pa.schema([("block", pa.int64()), ("class", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("n_tokens", pa.list_(pa.int32())), ("tokens", pa.binary()), ("words", pa.list_(pa.binary())), ("trained", pa.list_(pa.int32()))])
_BLOCK_DDL = "block bigint, class int, doc_ids array<bigint>, held_out array<boolean>, n_tokens array<int>, tokens binary, words array<binary>, trained array<int>"


def _one(value: object, kind: pa.DataType) -> pa.Array:
    """A column with one row."""
    if not pa.types.is_list(kind):
        return pa.array([value], kind)
    values = value if isinstance(value, pa.Array) else pa.array(value)
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values.cast(kind.value_type))


def _blocks(centres: np.ndarray):
    """Documents of one class as numbers of their block's distinct words, with training counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nth = TaskContext.get().partitionId() << 32
        for batch in batches:
            for i in range(0, len(batch), BLOCK_DOCS):
                part = batch.slice(i, BLOCK_DOCS)
                held_out = part.column(2).to_numpy(zero_copy_only=False)
                words, numbers, sizes = numbered_words(part.column(1))
                kinds = (_profile(_in_groups(words, numbers, sizes)) @ centres.T).argmax(axis=1)
                tokens = np.insert(numbers, np.cumsum(sizes), len(words))
                words, sizes = pa.concat_arrays([words, pa.array([END], pa.binary())]), sizes + 1
                kind, trained = np.repeat(kinds, sizes), np.repeat(~held_out, sizes)
                for k in np.unique(kinds):
                    own, together = np.flatnonzero(kinds == k), tokens[kind == k]
                    present = np.flatnonzero(np.bincount(together, minlength=len(words)))
                    place = np.zeros(len(words), np.uint32)
                    place[present] = np.arange(len(present))
                    counts = np.bincount(tokens[(kind == k) & trained], minlength=len(words))[present]
                    row = (nth, int(k), part.column(0).take(pa.array(own)), held_out[own], sizes[own], _planes(place[together]), words.take(pa.array(present)), counts.astype(np.int32))
                    yield pa.RecordBatch.from_arrays([_one(x, f.type) for x, f in zip(row, _BLOCK)], schema=_BLOCK)
                    nth += 1

    return run


_CELLS_DDL = "first bigint, counts binary"


def _cells(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Counts in as few bytes each as the largest needs."""
    data = [n.astype(np.min_scalar_type(n.max())).tobytes() for n in counts.values()]
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.int64()), pa.array(data, pa.binary())], ["first", "counts"])


def _from_cells(data: bytes) -> np.ndarray:
    return np.frombuffer(data, f"u{len(data) // CELLS}").astype(np.int64)


def _once(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """The words seen once of each chunk (words, n)."""
    for batch in batches:
        for words, n in zip(*batch.columns):
            yield _listed(words.values.filter(pa.array(n.values.to_numpy() == 1)))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = spelling_counts([])
    for words in _once(batches):
        spelling_counts(words, total)
    for i in range(0, len(total), CELLS):
        if total[i : i + CELLS].any():
            yield _cells({i: total[i : i + CELLS]})


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict = {}
    for batch in batches:
        for first, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            total.setdefault(first, np.zeros(CELLS, np.int64))[:] += _from_cells(counts.as_py())
    yield _cells(total)


def score_texts(docs: DataFrame, held_out: str, id_col: str = "doc_id", text_col: str = "text", add: float = 0.1) -> DataFrame:
    """Score every document's whole text, learning from those that are not ``held_out``.

    ``held_out`` is an SQL condition over the columns of ``docs``.  Returns
    doc_id, held_out, n_tokens, n_known (tokens seen in training), n_bytes (of
    the words and a mark after each), base_score (log10 probability by counts
    with ``add`` added), score (log10 probability by the model), bits_per_byte
    and train_tokens.
    Null and empty texts have the end mark alone; repeated rows are scored
    each; without training documents every word is new; an empty table gives
    no rows; other columns are ignored.
    """
    source = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), F.coalesce(F.expr(held_out), F.lit(False)).alias("out"))
    centres = text_classes(source.where(~F.col("out")).select("id", "text"))
    blocks = stored(source.mapInArrow(_blocks(centres), _BLOCK_DDL), "word-blocks")
    words = blocks.select("block", "class", F.posexplode(F.arrays_zip("words", "trained"))).select("block", "class", F.col("pos").alias("number"), F.col("col.words").alias("word"), F.col("col.trained").alias("n"))
    in_class = [F.sum(F.when(F.col("class") == k, F.col("n")).otherwise(0)) for k in range(len(centres))]
    table = words.groupBy("word").agg(F.sum("n").alias("n"), F.array(*in_class).alias("in_class"))
    chunks = stored(table.repartitionByRange("word").sortWithinPartitions("word").mapInArrow(_chunks, _CHUNK_DDL), "vocabulary")
    single = chunks.select(F.explode(F.arrays_zip("words", "n")).alias("w")).where("w.n = 1").select(F.col("w.words").alias("word"))
    count = lambda test: F.sum(F.size(F.filter("n", test)))
    totals = chunks.agg(F.sum(F.aggregate("n", F.lit(0).cast("bigint"), lambda a, x: a + x)), count(lambda x: x > 0), count(lambda x: x == 1)).first()
    n, different, once = [int(x or 0) for x in totals]

    counts = np.zeros(2 * ORDERS * SLOTS, np.float32)
    spellings = chunks.select("words", "n")
    for first, cells in spellings.mapInArrow(_counted, _CELLS_DDL).repartition("first").mapInArrow(_summed, _CELLS_DDL).collect():
        counts[first : first + CELLS] = _from_cells(cells)
    chosen = F.pmod(F.xxhash64("word"), F.lit(max(1, once))) < START_WORDS
    some = sorted(bytes(r[0]) for r in single.where(chosen).collect())
    np.random.default_rng(0).shuffle(some)
    model = SpellingModel.fit(counts, some)

    def slopes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOPES)
        for words in _once(batches):
            total += model.slopes(words)
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

    model = model.corrected(_added(spellings.mapInArrow(slopes, "total array<double>"), SLOPES))
    edges = {}
    # Two words of each CHUNK.
    for chunk, first, last, both in chunks.select("chunk", F.get("words", F.lit(0)), F.element_at("words", -1), "edges").collect():
        edges[chunk] = [(bytes(w[:LONGEST]), np.frombuffer(zlib.decompress(e), np.int64).reshape(-1, 2, len(centres) + 1)) for w, e in zip((first, last), both)]
    speller = WordModel(model, counts_around(edges), _START)

    def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((GATES, 12))
        for chunk, words, *counts in _of_chunks(batches):
            if counts[0].any():
                curvature, weighted = speller.learn(chunk, _listed(words), *counts)
                total += np.hstack([curvature.reshape(GATES, 9), weighted])
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], ["total"])

    total = _added(chunks.mapInArrow(learned, "total array<double>"), GATES * 12).reshape(GATES, 12)
    weights = np.linalg.solve(total[:, :9].reshape(-1, 3, 3) + np.eye(3), (total[:, 9:] + _START)[:, :, None])[:, :, 0]
    speller = WordModel(model, speller.around, weights.astype(np.float32))

    def spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, words, *counts in _of_chunks(batches):
            logs = speller.logs(chunk, _listed(words), *counts)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(logs) + 1, dtype=np.int32) * logs.shape[1]), pa.array(logs.ravel()))
            yield pa.RecordBatch.from_arrays([words, pa.array(counts[0]), lists], ["word", "n", "logs"])

    known = chunks.mapInArrow(spelled, "word binary, n bigint, logs array<float>")
    asked = words.select("block", "class", "number", "word").join(known, "word")
    asked = asked.groupBy("block").agg(F.collect_list(F.struct("number", "n", F.get("logs", "class").alias("spelling"), F.octet_length("word").alias("letters"))).alias("known"))
    ready = blocks.drop("words", "trained").join(asked, "block").select("doc_ids", "held_out", "n_tokens", "tokens", "known")
    floor = np.log10(n + add * (different + 1))
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("n_bytes", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                ids, out, sizes = [batch.column(k)[i].values for k in range(3)]
                known = batch.column(4)[i].values
                number, c, spelling = [known.field(k).to_numpy() for k in range(3)]
                count, logs = np.empty(len(number), np.int64), np.empty(len(number))
                count[number] = c
                logs[number] = spelling
                tokens = _from_planes(batch.column(3)[i].as_py())
                size = sizes.to_numpy().astype(np.int64)
                start = np.cumsum(size) - size
                base = np.log10(count + add) - floor
                letters = np.empty(len(number), np.int64)
                letters[number] = known.field(3).to_numpy() + 1
                sums = [np.add.reduceat(x[tokens], start) for x in ((count > 0).astype(np.int64), letters, base, logs)]
                sums[3] -= np.log10(len(centres))  # the class
                yield pa.RecordBatch.from_arrays([ids, out, pa.array(size), *map(pa.array, sums)], schema=schema)

    scores = ready.mapInArrow(scored, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, n_bytes bigint, base_score double, score double")
    bits = -F.col("score") * float(np.log2(10)) / F.col("n_bytes")
    return scores.withColumns({"bits_per_byte": bits, "train_tokens": F.lit(n).cast("bigint")})
