"""Hashed word shingles of many texts at once, computed on byte arrays."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Bytes hashed in one go; it bounds the memory of the byte-wise arrays.
PIECE = 1 << 16
WORDS_PER_SHINGLE = 5
_BASE = 0x9E3779B97F4A7C15 | 5


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@cache
def _tables() -> tuple[np.ndarray, ...]:
    """Per byte: lower-cased A-Z, whether it is part of a word, a random value; powers of an odd base and their inverses."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    inside = np.ones(256, bool)
    inside[[9, 10, 11, 12, 13, 32]] = False
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[lower]
    powers = np.full(PIECE + 1, _BASE, np.uint64)
    inverse = np.full(PIECE + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    return inside, values, np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, lower-cased, and the index of each text's first word.

    Words are runs of bytes other than ASCII white space. `at` holds the
    start of each text in `data` and the end of the last.
    """
    inside, values, powers, inverse = _tables()
    word = inside[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = word
    before[at] = False
    starts = np.flatnonzero(word & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = word
    after[at] = False
    ends = np.flatnonzero(word & ~after[1:]) + 1
    out = np.zeros(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        origin = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, origin + PIECE, "right")))
        if ends[last - 1] - origin > PIECE:  # a single word longer than a piece
            total = np.uint64(0)
            for k, i in enumerate(range(origin, ends[first], PIECE)):
                part = data[i:min(i + PIECE, ends[first])]
                part_sum = (values[part] * powers[:len(part)]).sum(dtype=np.uint64)
                total = mix(np.array([total + part_sum + np.uint64(k)], np.uint64))[0]
            out[first] = total
        else:
            sums = np.zeros(ends[last - 1] - origin + 1, np.uint64)
            np.cumsum(values[data[origin:ends[last - 1]]] * powers[:len(sums) - 1], out=sums[1:])
            a, b = starts[first:last] - origin, ends[first:last] - origin
            out[first:last] = (sums[b] - sums[a]) * inverse[a]
        first = last
    return mix(out), np.searchsorted(starts, at)


def shingle_sets(data: np.ndarray, at: np.ndarray, size: int = WORDS_PER_SHINGLE):
    """Yield each text's distinct shingle hashes in ascending order.

    A text with fewer words than `size` has its whole word sequence as the
    only shingle; a text without words has none.
    """
    words, first = word_hashes(data, at)
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    whole = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        whole += words[i:i + len(whole)] * factors[i]
    whole = mix(whole)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            yield np.unique(whole[a:b - size + 1])
        elif b > a:
            total = (words[a:b] * factors[:b - a]).sum(dtype=np.uint64)
            yield mix(np.array([total + np.uint64(b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
