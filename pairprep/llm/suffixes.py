"""Sorting many short suffixes by their text, comparing them by prefix hashes.

A suffix is a row of bytes; rows of one group are put in order. For every row
the polynomial hashes of all its prefixes are kept, so the common extension of
two rows is found by binary search: equal hashes mean equal prefixes. The
first byte behind it decides the order. A merge sort doubles the sorted runs
of all groups at once. At the end the bytes of neighbours are compared
themselves; should a hash ever have been equal by accident, the sort is done
again with another multiplier.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from pairprep.shipping import ship_by_value

FIRST_MULTIPLIER = 0x9E3779B97F4A7C15


def suffix_order(group: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the rows by group and text, and what each shares with the one before it.

    Returns the row numbers in order and the lengths of the common prefixes
    (-1 where a group starts).
    """
    for attempt in count():
        hashes = prefix_hashes(rows, FIRST_MULTIPLIER + 2 * attempt)
        order = _merge_sorted(group, rows, hashes)
        shared = np.full(len(rows), -1)
        before, after = order[:-1], order[1:]
        shared[1:] = common_prefix(hashes, before, after)
        differs = rows[before] != rows[after]
        proved = np.where(differs.any(axis=1), differs.argmax(axis=1), rows.shape[1])
        if (proved == shared[1:]).all():
            shared[1:][group[before] != group[after]] = -1
            return order, shared


def prefix_hashes(rows: np.ndarray, multiplier: int) -> np.ndarray:
    """Column m holds the hash of the first m bytes of each row."""
    hashes = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
    for m in range(rows.shape[1]):
        mixed = hashes[:, m] * np.uint64(multiplier) + rows[:, m] + np.uint64(1)
        hashes[:, m + 1] = mixed ^ (mixed >> np.uint64(29))
    return hashes


def common_prefix(hashes: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many first bytes the rows ``one`` and ``other`` share, by binary search."""
    width = hashes.shape[1]
    flat, a, b = hashes.reshape(-1), one * width, other * width
    low = np.zeros(len(one), np.int64)
    step = 1 << (width - 1).bit_length()
    while step := step >> 1:
        longer = np.minimum(low + step, width - 1)
        low = np.where(flat[a + longer] == flat[b + longer], longer, low)
    return low


def _merge_sorted(group: np.ndarray, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[order], prepend=group[order[:1]] - 1))
    sizes = np.diff(starts, append=len(order))
    start, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    run = 1
    while run < sizes.max(initial=0):
        at = np.flatnonzero(size > run)  # places whose groups still hold several runs
        own, first, total = at - start[at], start[at], size[at]
        block = own // run
        facing = np.minimum((block ^ 1) * run, total)
        length = np.minimum(facing + run, total) - facing
        ahead = _count_before(order, order[at], first + facing, length, block % 2 == 1, rows, hashes)
        merged = order.copy()
        merged[first + (block // 2) * 2 * run + (own - block * run) + ahead] = order[at]
        order = merged
        run *= 2
    return order


def _count_before(order, row, start, length, ties, rows, hashes) -> np.ndarray:
    """How many of the ``length`` sorted rows from ``start`` on come before ``row`` (equal ones if ``ties``)."""
    low, high = np.zeros(len(row), np.int64), length.copy()
    width = rows.shape[1]
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        mine, theirs = row[open_], order[start[open_] + middle]
        shared = common_prefix(hashes, theirs, mine)
        inside = np.minimum(shared, width - 1)
        before = np.where(shared == width, ties[open_], rows[theirs, inside] < rows[mine, inside])
        low[open_] = np.where(before, middle + 1, low[open_])
        high[open_] = np.where(before, high[open_], middle)
    return low


ship_by_value(__name__)
