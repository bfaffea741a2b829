"""Repeated strings of a fixed length, from the Burrows-Wheeler transform of a batch of texts.

The transform's rows are the suffixes in order. The rows that start with some string form an interval;
putting one more character in front of the string maps that interval to the one of the longer string.
Going through the strings by length, breadth first, meets every boundary between rows at the length of
their common prefix, in increasing order. The search stops at the length asked for: rows that no
boundary parts by then share at least that many characters. Intervals whose boundary is already known
are not followed, so each boundary is expanded once.
"""

from __future__ import annotations

import numpy as np

_BITS = 21
#: Most characters in one batch: two ranks and a position must fit into 63 bits.
MAX_BATCH = (1 << _BITS) - 2


def _suffix_order(text: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions in suffix order, rank of each position). Suffixes end where their text ends; ties keep order."""
    n = len(text)
    low, position = np.int64((1 << _BITS) - 1), np.arange(n, dtype=np.int64)
    padded = np.concatenate((text, np.zeros(4, np.uint8))).astype(np.int64)
    key = np.minimum(left, 4)
    for k in range(4):
        key += np.where(left > k, padded[k : k + n], 0) << np.int64(8 * (3 - k) + 3)
    key = (key << np.int64(_BITS)) | position
    depth, longest = 4, int(left.max(initial=0))
    while True:
        key.sort()
        order = key & low
        group = key >> np.int64(_BITS)
        fresh = np.empty(n, dtype=bool)
        fresh[:1] = True
        np.not_equal(group[1:], group[:-1], out=fresh[1:])
        rank = np.empty(n, dtype=np.int64)
        if depth >= longest or fresh.all():
            rank[order] = position
            return order, rank
        rank[order] = np.cumsum(fresh)
        after = np.zeros(n, dtype=np.int64)
        after[: n - depth] = rank[depth:]
        after[left <= depth] = 0
        key = (((rank << np.int64(_BITS)) | after) << np.int64(_BITS)) | position
        depth *= 2


def repeated_starts(text: np.ndarray, left: np.ndarray, length: int) -> np.ndarray:
    """Marks each position of text whose next `length` characters also start at another position.

    text: the texts of the batch, one after the other, at most MAX_BATCH characters. left: for each
    position, how many characters its own text still has from there; no match crosses a text's end.
    """
    n = len(text)
    found = np.zeros(n, dtype=bool)
    if n < 2 or length < 1:
        return found
    order, rank = _suffix_order(text, left)
    before = order - 1
    before[before < 0] = 0
    has_before = (order > 0) & (left[before] == left[order] + 1)
    # The transform's character of a row is the one before its suffix; this is the row with it in front.
    extended = np.where(has_before, rank[before], -1)

    apart = np.zeros(n + 1, dtype=bool)  # apart[r]: rows r - 1 and r share fewer than `length` characters
    apart[0] = apart[n] = True
    leading = text[order]
    first = np.flatnonzero(np.concatenate(([True], leading[1:] != leading[:-1])))  # strings of one character
    last = np.append(first[1:], n) - 1
    apart[first] = True
    for _ in range(length - 1):
        sizes = last - first + 1
        ends = np.cumsum(sizes)
        which = np.repeat(np.arange(len(first), dtype=np.int64), sizes)
        rows = np.arange(ends[-1] if len(ends) else 0, dtype=np.int64) + np.repeat(first - ends + sizes, sizes)
        rows = extended[rows]
        keep = rows >= 0
        rows, which = rows[keep], which[keep]
        if not len(rows):
            break
        key = (which << np.int64(_BITS + 1)) | rows
        key.sort()
        rows, which = key & np.int64((1 << (_BITS + 1)) - 1), key >> np.int64(_BITS + 1)
        leading = text[order[rows]]
        begins = np.flatnonzero(np.concatenate(([True], (which[1:] != which[:-1]) | (leading[1:] != leading[:-1]))))
        first, last = rows[begins], rows[np.append(begins[1:], len(rows)) - 1]
        new = ~apart[last + 1]
        apart[last + 1] = True
        first, last = first[new], last[new]
    # Suffixes shorter than `length` are parted from all others by their own end.
    alone = left[order] < length
    together = ~apart[1:n] & ~alone[1:] & ~alone[:-1]
    found[order[1:][together]] = True
    found[order[:-1][together]] = True
    return found
