"""Encoding texts word by word with a memory of the words seen so far."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

# Unicode's white space, as the split patterns of the tokenizers see it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# Words with the space before them, and runs of white space.  Tokens never
# cross from one piece into the next when the split pattern lets a token start
# with one space and otherwise keeps white space apart.
split_words = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+").findall


class WordMemory:
    """Encodes texts with ``encode``, a function from a list of pieces to their packed ids.

    Each piece is encoded once as long as it is remembered.  The memory is
    emptied when the remembered pieces pass ``limit`` characters and id bytes.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], limit: int = 20_000_000):
        self.encode, self.limit = encode, limit
        self.known: dict[str, bytes] = {}
        self.used = 0

    def __call__(self, texts: list[str]) -> list[bytes]:
        if self.used > self.limit:
            self.known, self.used = {}, 0
        known, out = self.known, []
        for text in texts:
            pieces = split_words(text)
            try:
                out.append(b"".join(map(known.__getitem__, pieces)))
            except KeyError:
                new = list(set(pieces).difference(known))
                for piece, ids in zip(new, self.encode(new)):
                    known[piece] = ids
                    self.used += len(piece) + len(ids)
                out.append(b"".join(map(known.__getitem__, pieces)))
        return out
