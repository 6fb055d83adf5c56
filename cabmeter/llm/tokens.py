"""Token ids of whole texts by a byte-level BPE tokenizer file.

Byte-level BPE never joins a character with white space that follows it, nor a
letter with a following character that is no letter, so a text may be cut there
and its pieces encoded on their own.  Most pieces are words seen before; each task keeps their ids and
asks the tokenizer only for new ones.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np

# White space as the tokenizer's pattern has it, and the letters below U+0100.
_SPACE = r"\t-\r \x85\xa0  -     　"
_LETTER = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_PIECE = re.compile(rf"[{_SPACE}]*+[{_LETTER}]++(?![^\0-\xff])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
LONGEST_KEPT = 64
JOINED = 500
TEXTS_AT_ONCE = 16


class TokenEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    At most ``max_pieces`` short pieces are remembered at a time; others are
    encoded anew, with the same ids.
    """

    def __init__(self, data: str, max_pieces: int = 800_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(data)
        self.tokenizer.encode_special_tokens = True
        self.n_bytes = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(self.tokenizer.get_vocab_size())])
        self.max_pieces = max_pieces
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        """Encode pieces, those that start with white space many at a time.

        Their joined text is encoded as a whole; the tokens' lengths in bytes
        tell where each piece ends.
        """
        joined = [p for p in pieces if p[0] in " \n" and not p.isspace()]
        parts = [joined[i : i + JOINED] for i in range(0, len(joined), JOINED)]
        parts += [[p] for p in pieces if p[0] not in " \n" or p.isspace()]
        own: dict[str, bytes] = {}
        encoded = self.tokenizer.encode_batch_fast(["".join(part) for part in parts], add_special_tokens=False)
        for part, e in zip(parts, encoded):
            ids = np.array(e.ids, "<u4")
            ends = np.cumsum(np.fromiter((len(p.encode()) for p in part), np.int64, len(part)))
            cuts = np.searchsorted(np.cumsum(self.n_bytes[ids]), ends, side="right").tolist()
            data, start = ids.tobytes(), 0
            for piece, end in zip(part, cuts):
                own[piece] = data[4 * start : 4 * end]
                start = end
        return own

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """All ids of each text (null: none) as bytes, four for each id."""
        some: list[str] = []
        for text in texts:
            some.append(text or "")
            if len(some) == TEXTS_AT_ONCE:
                yield from self._encode(some)
                some = []
        yield from self._encode(some)

    def _encode(self, texts: list[str]) -> list[bytes]:
        pieces = [_PIECE.findall(text) for text in texts]
        known = self.known
        new = [p for p in set(chain.from_iterable(pieces)) if p not in known]
        if new:
            own = self._learn(new)
            if len(known) + len(new) > self.max_pieces:
                own |= {p: known[p] for p in set(chain.from_iterable(pieces)) if p not in own}
                known.clear()
            known.update((p, ids) for p, ids in own.items() if len(p) <= LONGEST_KEPT)
            if any(len(p) > LONGEST_KEPT for p in new):
                return [b"".join([own[p] if p in own else known[p] for p in some]) for some in pieces]
        return [b"".join(map(known.__getitem__, some)) for some in pieces]


@lru_cache(maxsize=2)
def encoder(data: str) -> TokenEncoder:
    """The worker's encoder for one tokenizer file's content, kept between tasks."""
    return TokenEncoder(data)


def tokenizer_data(path: str | None = None) -> str:
    """Content of a tokenizer file; by default the 50k byte-level BPE in TOKENIZER_DIR.

    The driver reads it and ships it with the tasks, so executors need no file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()
