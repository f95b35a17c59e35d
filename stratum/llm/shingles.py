"""Sets of word shingles as sorted arrays of 64-bit hashes, made without a Python loop per word."""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of SplitMix64); no two get the same value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _factors(n: int) -> np.ndarray:
    """A fixed odd factor for each position."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


_INSIDE = np.ones(256, bool)
_INSIDE[[9, 10, 11, 12, 13, 32]] = False
_VALUE = np.arange(1, 257, dtype=np.uint64)
_VALUE[65:91] += np.uint64(32)  # ASCII capitals count as small letters
_VALUE[~_INSIDE] = 0


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in UTF-8 texts that stand back to back, and the number of words before each end."""
    inside = _INSIDE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = ends[:-1][ends[:-1] < len(data)]
    first[begins] = inside[begins]
    starts = np.flatnonzero(first)
    hashes = np.empty(len(starts), np.uint64)
    row = 0
    while row < len(starts):
        stop = max(row + 1, int(np.searchsorted(starts, starts[row] + _BLOCK)))
        low, high = int(starts[row]), int(starts[stop]) if stop < len(starts) else len(data)
        local = starts[row:stop] - low
        sizes = np.diff(np.append(local, high - low))
        place = np.arange(high - low) - np.repeat(local, sizes)
        hashes[row:stop] = np.add.reduceat(_VALUE[data[low:high]] * _factors(int(sizes.max()))[place], local)
        row = stop
    return mix(hashes), np.searchsorted(starts, ends)


def shingle_sets(texts: list[str], size: int) -> list[np.ndarray]:
    """The distinct shingles of ``size`` words of each text, ASCII letters in lower case, as sorted hashes.

    A text of fewer words is one shingle; a text without words has none.
    """
    encoded = [t.encode() for t in texts]
    ends = np.cumsum([len(e) for e in encoded])
    words, counts = word_hashes(np.frombuffer(b"".join(encoded), np.uint8), ends)
    factors = _factors(size)
    joined = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        joined += words[i : i + len(joined)] * factors[i]
    joined = mix(joined + np.uint64(size))
    sets, start = [], 0
    for stop in counts.tolist():
        if stop - start >= size:
            sets.append(np.unique(joined[start : stop - size + 1]))
        elif stop > start:
            few = (words[start:stop] * factors[: stop - start]).sum(dtype=np.uint64)
            sets.append(mix(np.array([few + np.uint64(stop - start)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
        start = stop
    return sets
