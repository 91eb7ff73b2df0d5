"""Sets of word shingles as sorted 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

# The words of a text are its runs of bytes outside space and \t to \r, with A-Z lowered.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
_RANDOM = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str], words: int) -> list[np.ndarray]:
    """Per text the sorted hashes of its distinct ``words``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    packed = [t.encode() for t in texts]
    data = _LOWER[np.frombuffer(b" ".join([*packed, b""]), np.uint8)]
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    doc_ends = np.cumsum([len(p) + 1 for p in packed])
    bounds = np.concatenate([[0], np.searchsorted(starts, doc_ends)])
    if not len(starts):
        return [np.empty(0, np.uint64)] * len(texts)
    lengths = ends - starts
    powers = np.cumprod(np.full(lengths.max(), _BASE))
    chars = _RANDOM[data[inside]]
    first = np.cumsum(lengths) - lengths
    chars *= powers[np.arange(len(chars)) - np.repeat(first, lengths)]
    hashes = mix(np.add.reduceat(chars, first) + lengths.astype(np.uint64))
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(min(words, len(hashes))):
        rolled[:len(hashes) - i] += hashes[i:] * powers_of(2 * i + 3)
    rolled = mix(rolled)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= words:
            out.append(np.unique(rolled[a:b - words + 1]))
        elif b > a:
            own = hashes[a:b] * np.array([powers_of(2 * i + 3) for i in range(b - a)])
            out.append(mix(own.sum(keepdims=True) + np.uint64(b - a)))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def powers_of(n: int) -> np.uint64:
    return np.uint64(pow(int(_BASE), n, 1 << 64))
