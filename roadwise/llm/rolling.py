"""Rolling hashes of byte strings."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: An odd number and its inverse modulo 2 ** 64, the base of the rolling hash.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each number's bits over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, size: int) -> np.ndarray:
    found = np.full(size, base, np.uint64)
    found[0] = 1
    return np.cumprod(found)


class Hashes:
    """Hashes of any stretch of a text's bytes, from sums over its beginnings.

    They tell stretches of up to 512 bytes apart. Longer ones can agree by their pattern alone, as a
    Thue-Morse sequence of 1024 bytes and its complement do.
    """

    def __init__(self, data: bytes):
        size = 1 << (len(data) + 1).bit_length()
        codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        terms = codes[np.frombuffer(data, np.uint8)] * _powers(BASE, size)[: len(data)]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms)])
        self.back = _powers(INVERSE, size)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def every(self, length: int, first: int = 0, last: int | None = None) -> np.ndarray:
        """Hashes of all stretches of a length that start from ``first`` to ``last``."""
        last = len(self.sums) - 1 - length if last is None else last
        sums = self.sums[first + length : last + length + 1] - self.sums[first : last + 1]
        return mixed(sums * self.back[first : last + 1])


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Which values occur more than once."""
    order = np.sort(hashes)
    again = order[1:][order[1:] == order[:-1]]
    return np.isin(hashes, again) if len(again) else np.zeros(len(hashes), bool)
