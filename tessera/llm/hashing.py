"""Vectorized hashing of byte ranges, for jobs that compare pieces of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to ``n`` at least, modulo 2^64."""
    held = _POWERS.get(base)
    if held is None or len(held) <= n:
        held = np.full(max(n + 1, 1 << 20), base, np.uint64)
        held[0] = 1
        _POWERS[base] = held = np.multiply.accumulate(held)
    return held


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences between 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    return x * np.uint64(0xD6E8FEB86659FD93)


class RangeHash:
    """64-bit hashes of any ranges of ``data`` (unsigned bytes), which depend only
    on the bytes in the range."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data))[:len(data)], out=self.sums[1:])
        self.shift = _powers(_INVERSE, len(data))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.shift[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of the ``length`` bytes from each start."""
        n = len(self.sums) - length
        return mix((self.sums[length:] - self.sums[:n]) * self.shift[:n]) if n > 0 else np.zeros(0, np.uint64)


def byte_batches(texts: pd.Series, most: int = 1 << 20) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as bytes, about ``most`` of them at once, and the first one's place."""
    first, held, size = 0, [], 0
    for k, text in enumerate(texts):
        held.append((text or "").encode())
        size += len(held[-1])
        if size >= most:
            yield first, held
            first, held, size = k + 1, [], 0
    if held:
        yield first, held


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place of ``data`` as one number that sorts as they
    do; zeros follow the end."""
    padded = np.append(data, np.zeros(8, np.uint8)).astype(np.uint64)
    out = np.zeros(len(data) + 1, np.uint64)
    for k in range(8):
        out |= padded[k:k + len(out)] << np.uint64(56 - 8 * k)
    return out
