"""Digests of many substrings at once.

The digest of a run of symbols is a polynomial in an odd base, modulo 2**64.  Prefix sums of all symbols, each times its power
of the base, give the digest of any run by one subtraction and one multiplication with an inverse power, whatever
the run's length.  Equal runs have equal digests wherever they stand and on every machine.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {b: np.ones(1, dtype=np.uint64) for b in (_BASE, _INVERSE)}


def _power(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        factors = np.full(max(size, 1 << 20), base, dtype=np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return _powers[base][:size]


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread values over all 64 bits; another salt gives unrelated results."""
    x = values ^ np.uint64(salt * _BASE % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Runs:
    """Digests of any runs [start, end) of ``symbols``."""

    def __init__(self, symbols: np.ndarray):
        self._sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(symbols * _power(_BASE, len(symbols)), out=self._sums[1:])
        self._inverse = _power(_INVERSE, len(symbols) + 1)

    def digest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def every(self, length: int) -> np.ndarray:
        """Digests of all runs of ``length`` symbols."""
        sums = self._sums[length:] - self._sums[:-length]
        return mix(sums * self._inverse[:len(sums)])


#: A digest for each byte value.
BYTES = mix(np.arange(1, 257, dtype=np.uint64))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(b" \t\n\x0b\x0c\r")] = True


def word_digests(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Digests of all words (runs without ASCII white space) in order, and the number of words of each text."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), dtype=np.uint8)
    space = _IS_SPACE[data]
    start = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    end = np.flatnonzero(~space[:-1] & space[1:]) + 1
    edges = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return Runs(BYTES[data]).digest(start, end), np.diff(np.searchsorted(start, edges))
