"""Vectorised hashes of fixed-length windows, and positions that equal windows choose alike."""

from __future__ import annotations

import numpy as np

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 2**64)


def scrambled(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64 bits of each value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Hashes of any stretches of a sequence of unsigned 64-bit symbols, from
    running sums of the symbols times powers of an odd factor."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        powers = np.full(n + 1, FACTOR, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(symbols * powers[:n], out=self.sums[1:])
        self.back = np.full(n + 1, INVERSE, np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)

    def stretches(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash per stretch [start, end); equal stretches hash alike."""
        return scrambled((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, length: int) -> np.ndarray:
        """The hash of every window of ``length`` symbols, by its start."""
        n = max(0, len(self.sums) - length)
        return scrambled((self.sums[length:] - self.sums[:n]) * self.back[:n])


def sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest (or largest) of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    fill = np.resize(values[-1:], -len(values) % width)
    blocks = np.concatenate((values, fill)).reshape(-1, width)
    ahead = pick.accumulate(blocks, axis=1).ravel()
    behind = pick.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[:n], ahead[width - 1 : width - 1 + n])


def owners(values: np.ndarray, count: int, lead: int, span: int) -> np.ndarray:
    """For each of ``count`` windows the position of the smallest value among
    the ``span`` positions beginning ``lead`` after the window's start.

    The choice looks at nothing outside the window, so equal windows choose
    alike; neighbouring windows mostly share their choice."""
    places = np.arange(len(values), dtype=np.uint64)
    order = (values & np.uint64(0xFFFFFFFF00000000)) | places
    return (sliding(np.minimum, order[lead : lead + count + span - 1], span) & np.uint64(0xFFFFFFFF)).astype(np.int64)
