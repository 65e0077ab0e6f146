"""Vectorised 64-bit hashes of byte stretches."""

from __future__ import annotations

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


class RollingHash:
    """Hashes of any stretches of a byte string, from prefix sums modulo 2**64."""

    BASE = 0x5851F42D4C957F2D  # odd, so that it has an inverse
    LETTERS = mix(mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)))

    def __init__(self):
        self._powers = self._inverse = np.ones(1, np.uint64)

    @staticmethod
    def _series(base: int, n: int) -> np.ndarray:
        return np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]).cumprod(dtype=np.uint64)

    def load(self, data: np.ndarray) -> None:
        if len(self._powers) <= len(data):
            n = max(len(data), 1 << 20) + 1
            self._powers = self._series(self.BASE, n)
            self._inverse = self._series(pow(self.BASE, -1, 1 << 64), n)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.LETTERS[data] * self._powers[:len(data)], out=self._sums[1:])

    def equal_length(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each position on."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])

    def stretches(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))
