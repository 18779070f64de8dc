"""Vectorised hashing of byte strings and word shingles with NumPy.

A text is hashed once into prefix sums of a polynomial modulo 2**64; the hash
of any substring then costs two array reads and one multiplication.  Equal
strings always get equal hashes, in any document and on any machine.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD) | np.uint64(1)


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 1 << 16)
        steps = np.full(size, _BASE, np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = _BASE_INVERSE
        _inverses = np.multiply.accumulate(steps)


class Substrings:
    """Hashes of substrings of one byte string."""

    def __init__(self, data: np.ndarray):
        _grow_powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data] * _powers[: len(data)], out=self.sums[1:])

    def of_length(self, length: int) -> np.ndarray:
        """Hash of the substring of this length at every start."""
        if len(self.sums) <= length:
            return np.empty(0, np.uint64)
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * _inverses[:n])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of each substring ``[start, end)``."""
        return mix((self.sums[end] - self.sums[start]) * _inverses[start] + (end - start).astype(np.uint64) * _ODD)


def as_bytes(text: str | bytes | None) -> np.ndarray:
    """UTF-8 bytes of a text; null is empty."""
    if text is None:
        return np.empty(0, np.uint8)
    return np.frombuffer(text.encode("utf-8", "surrogatepass") if isinstance(text, str) else text, np.uint8)


def lower_case(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z in lower case."""
    return _LOWER[data]


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes that are not ASCII white space."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_IS_SPACE[data]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash per word, with A-Z lower-cased."""
    start, end = word_bounds(data)
    return Substrings(_LOWER[data]).between(start, end) if len(start) else np.empty(0, np.uint64)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = mix(total * _ODD + words[k : k + n] + np.uint64(size))
    return np.unique(total)
