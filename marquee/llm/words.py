"""Words of many texts at once, found and hashed on their UTF-8 bytes."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Byte to byte: the letters A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Digits, a-z and every character beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: All but the space and the characters from tab to carriage return.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[32] = NOT_SPACE[9:14] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


class Words(NamedTuple):
    """One entry per word: the text it is in, its bytes' start and end, and a 64-bit hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    values = (values ^ (values >> _HALF)) * _MIX
    return (values ^ (values >> _HALF)) * _MIX


def find_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Words:
    """The runs of bytes b with ``inside[b]``, none of which crosses from one text to the next."""
    inside = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1] | edge[1:-1]
    last[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    if not len(start):
        return Words(start, start, end, np.zeros(0, np.uint64))
    size = end - start
    begin = np.cumsum(size) - size
    powers = np.cumprod(np.full(int(size.max()), _BASE))
    place = np.arange(begin[-1] + size[-1]) - np.repeat(begin, size)
    terms = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(text, start, end, mixed(np.add.reduceat(terms, begin)))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each ``size`` consecutive word hashes."""
    total = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        total = total * _BASE + words[k:k + len(total)]
    return mixed(total)
