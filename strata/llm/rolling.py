"""Hashes of every fixed-length byte window of a text, vectorised with numpy.

The hash of ``data[i:i+n]`` is a polynomial modulo 2**64 taken from prefix sums,
so all windows of one length cost a few passes over the bytes, whatever the
length. Equal windows always hash equally, in any text and at any offset.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
_U64 = (1 << 64) - 1


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < size, modulo 2**64."""
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Power tables of at least ``n`` entries (sizes are rounded up so that they are reused)."""
    return _powers(1 << max(17, (n - 1).bit_length()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole word (a bijection)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class WindowHasher:
    """Prefix sums of one text, from which any set of windows can be hashed."""

    def __init__(self, data: bytes) -> None:
        codes = np.frombuffer(data, np.uint8)
        up, self._down = powers(len(codes) + 1)
        self.size = len(codes)
        self._sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * up[: self.size], out=self._sums[1:])

    def every(self, length: int) -> np.ndarray:
        """Hashes of the windows starting at 0, 1, ..., size - length."""
        if self.size < length:
            return np.zeros(0, np.uint64)
        sums = self._sums[length:] - self._sums[: self.size - length + 1]
        return mix(sums * self._down[: len(sums)])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ``data[start:end]`` for paired starts and ends."""
        length = (ends - starts).astype(np.uint64)
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts] ^ (length << np.uint64(40)))


def window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """Positions that hold the smallest key of some ``width`` neighbouring keys, the leftmost of ties.

    With fewer keys than ``width`` the smallest of them all is taken.
    """
    n = len(keys)
    if n == 0:
        return np.zeros(0, np.int64)
    width = min(width, n)
    bits = max(1, (n - 1).bit_length())
    packed = (keys >> np.uint64(bits) << np.uint64(bits)) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, _U64, np.uint64)
    padded[:n] = packed
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    lowest = np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
    lowest = lowest[np.concatenate(([True], lowest[1:] != lowest[:-1]))]
    return (lowest & np.uint64((1 << bits) - 1)).astype(np.int64)
