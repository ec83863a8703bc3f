"""Polynomial hashes of byte strings, and sampled positions that equal strings share."""

from __future__ import annotations

import numpy as np

BASES = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    if n:
        out[0] = 1
    return np.multiply.accumulate(out)


class PrefixHashes:
    """Hashes of all prefixes of ``data``, from which any substring's hash follows at once.

    Arithmetic is modulo 2**64, where every odd base has an inverse, so a difference of two
    prefixes can be moved to the beginning.
    """

    def __init__(self, data: np.ndarray, base: np.uint64 = BASES[0]):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(base, len(data)), out=self.sums[1:])
        self.back = powers(np.uint64(pow(int(base), -1, 1 << 64)), len(data) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        """Hashes of the substrings from ``start`` to before ``end``."""
        x = (self.sums[end] - self.sums[start]) * self.back[start]
        return x ^ (x >> np.uint64(32))


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours, for every place where a whole window begins."""
    done, least = 1, values
    while done < width:
        step = min(done, width - done)
        least = np.minimum(least[:len(least) - step], least[step:])
        done += step
    return least
