"""Hashes of all windows of a text at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: A random 64-bit number for each byte value.
BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(0, 1 << 64, 256, np.uint64)
MULTIPLIER = 0xD6E8FEB86659FD93


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers in which every bit affects every other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(MULTIPLIER)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """The polynomial hash of every ``length`` bytes of ``data``, by doubling the window.

    The hash of a window is its left half's times a power of the multiplier plus
    its right half's, so a window of n bytes takes about log n passes.
    """
    return combine_windows(BYTE_VALUES[data], length)


def combine_windows(values: np.ndarray, length: int) -> np.ndarray:
    """The same over a sequence of 64-bit values, such as hashes of words."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    total, covered, power = None, 0, MULTIPLIER
    size = 1
    while True:
        if length & size:
            if total is None:
                total, covered = values, size
            else:  # what is covered so far goes to the right of this block
                shift = np.uint64(pow(MULTIPLIER, covered, 1 << 64))
                total = values[:len(values) - covered] * shift + total[size:]
                covered += size
        if covered == length:
            return total
        values = values[:-size] * np.uint64(power) + values[size:]
        power = power * power % (1 << 64)
        size *= 2


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: The longest list of powers that a process keeps: 8 MB.
REMEMBERED_POWERS = 1 << 20
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)


@lru_cache(maxsize=8)
def _powers(base: int, count: int) -> np.ndarray:
    return np.r_[np.uint64(1), np.cumprod(np.full(count, base, np.uint64))]


class PartHashes:
    """Hashes of any parts of a sequence of bytes, from one pass over it.

    Keeps the polynomial up to each place; a part's share of it, moved back to
    the start, depends on the part's bytes alone.
    """

    def __init__(self, data: np.ndarray):
        room = 1 << max(16, len(data).bit_length())
        # Those for very long texts are worked out each time, as they would stay in memory.
        powers = _powers if room <= REMEMBERED_POWERS else _powers.__wrapped__
        self._upto = np.r_[np.uint64(0), np.cumsum(BYTE_VALUES[data] * powers(MULTIPLIER, room)[:len(data)])]
        self._back = powers(_INVERSE, room)

    def part(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each part from a start to an end (exclusive)."""
        return mixed((self._upto[ends] - self._upto[starts]) * self._back[starts])

    def every(self, length: int) -> np.ndarray:
        """The hash of every ``length`` neighbouring bytes."""
        count = max(0, len(self._upto) - length)
        return mixed((self._upto[length:] - self._upto[:count]) * self._back[:count])


def word_hashes(text: bytes) -> np.ndarray:
    """A hash of each word of a text, in turn; words are runs of other than ASCII white space."""
    data = np.frombuffer(text, np.uint8)
    blank = np.r_[True, _SPACE[data], True]
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    return PartHashes(data).part(edges[::2], edges[1::2])
