"""Words of texts as 64-bit hashes, for work on many texts in one task.

A word is a maximal run of characters other than space and the five ASCII
control characters tab to carriage return, after lower-casing A-Z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)


def words_of(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; none for null."""
    return text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []


def numbered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of many texts, the number of each text's words among them, and how many each text has."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    coded = split.values.filter(pc.not_equal(pc.binary_length(split.values), 0)).dictionary_encode()
    before = np.concatenate([[0], np.cumsum(pc.binary_length(split.values).to_numpy() > 0)])[split.offsets.to_numpy()]
    return coded.dictionary.cast(pa.binary()), coded.indices.to_numpy(), np.diff(before)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def shingles(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    Fewer words than that are one run; no words have none.
    """
    if not words:
        return np.zeros(0, np.uint64)
    h = word_hashes(words)
    n = max(1, len(h) - width + 1)
    total = np.full(n, min(width, len(h)), np.uint64)
    for k in range(min(width, len(h))):
        total = mix(total + h[k : k + n] * _MULTIPLIERS[k % 4])
    return np.unique(total)
