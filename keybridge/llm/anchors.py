"""Content-defined anchors: cut texts so that equal passages are always cut alike.

Every string of `length` bytes picks one anchor inside itself, from its own bytes only (the smallest
hash of its GRAM-byte grams). Two equal strings therefore pick the same anchor, wherever they stand.
Strings that start next to each other mostly share an anchor, so a text falls into few segments.
"""

from __future__ import annotations

import numpy as np

#: Bytes of text that an anchor's hash covers. Longer ones are rarer by chance, but need more segments.
GRAM = 64

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64, for blocks of n bytes."""
    if n not in _POWERS:
        both = []
        for base in (_MULTIPLIER, _INVERSE):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            both.append(np.multiply.accumulate(steps))
        _POWERS[n] = tuple(both)
    return _POWERS[n]


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes that start at each position of data."""
    block, n = 1 << 16, len(data) - GRAM + 1
    out = np.empty(max(n, 0), dtype=np.uint64)
    up, down = _powers(block + GRAM)
    for at in range(0, n, block):
        part = data[at : at + block + GRAM - 1].astype(np.uint64)
        part += np.uint64(1)
        part *= up[: len(part)]
        total = np.cumsum(part)
        size = len(part) - GRAM + 1
        sums = total[GRAM - 1 :].copy()
        sums[1:] -= total[: size - 1]
        sums *= down[:size]
        # the sum is regular in its low bits: mix the high ones in
        sums ^= sums >> np.uint64(32)
        sums *= np.uint64(0xD6E8FEB86659FD93)
        sums ^= sums >> np.uint64(32)
        out[at : at + size] = sums
    return out


def segments(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor hash, first start, number of starts) of each run of `length`-byte strings with one anchor.

    Every start from 0 to len(data) - length lies in exactly one run. Empty for shorter data.
    """
    starts = len(data) - length + 1
    if starts <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    window = length - GRAM + 1
    hashes = gram_hashes(data)
    # The position goes into the low bits, so that the smallest value names the anchor and ties go left.
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width * 2 <= window:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    if width < window:
        keys = np.minimum(keys[: len(keys) - (window - width)], keys[window - width :])
    anchor = (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], anchor[1:] != anchor[:-1])))
    count = np.diff(np.append(first, starts))
    return hashes[anchor[first]], first, count
