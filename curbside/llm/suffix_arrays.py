"""Suffix arrays of byte strings in numpy, and what they tell about repeated windows."""

from __future__ import annotations

import numpy as np

_LANES = 4096


def _sorted_depth(depth: int) -> int:
    """Bytes by which ``suffix_order`` compares: eight, doubled until they reach ``depth``."""
    length = 8
    while length < depth:
        length *= 2
    return length


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data`` in the order of their suffixes, as far as ``depth`` bytes tell.

    Larsson-Sadakane refinement: suffixes are sorted by their first eight bytes,
    then groups that are still equal by the rank of what follows, which doubles
    the compared length each time. Groups of one are left alone. Suffixes that
    stay equal keep the order of their positions.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    word = np.zeros(n, np.uint64)
    for i in range(8):
        word = (word << np.uint64(8)) | padded[i : i + n]
    order = np.argsort(word, kind="stable")
    rank = np.full(n + 1, -1, np.int64)
    new = np.concatenate(([True], np.diff(word[order]) != 0))[:n]
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    open_ = np.flatnonzero(~(new & np.append(new[1:], True)))
    length = 8
    while length < depth and len(open_):
        suffixes = order[open_]
        key = rank[suffixes] * (n + 1) + rank[np.minimum(suffixes + length, n)] + 1
        by_key = np.argsort(key, kind="stable")
        order[open_], key = suffixes[by_key], key[by_key]
        new = np.concatenate(([True], np.diff(key) != 0))
        rank[order[open_]] = np.maximum.accumulate(np.where(new, open_, 0))
        open_ = open_[~(new & np.append(new[1:], True))]
        length *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each position, how many bytes its suffix shares with the one before it in ``order``.

    ``order`` is by ``depth`` bytes, and shared bytes beyond those may be left out.
    Kasai's rule: a suffix shares at least one byte less than the suffix that starts
    one byte earlier. It is followed in many stretches of the data at the same time.
    """
    n = len(data)
    # Suffixes that part right behind the sorted bytes may stand in either order; the rule
    # doesn't hold for what follows them.
    unsure = _sorted_depth(depth)
    depth = unsure + 1
    padded = np.concatenate((data, np.zeros(depth + 16, np.uint8)))
    word = np.ndarray((n + depth + 8,), "<u8", buffer=padded, strides=(1,))
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    steps = -(-n // _LANES)
    lane = np.arange(0, n, max(1, steps))
    length = np.zeros(len(lane), np.int64)
    for step in range(steps):
        at = lane + step
        if at[-1] >= n:
            lane, length, at = lane[:-1], length[:-1], at[:-1]
        other = before[at]
        length = np.where((other >= 0) & (length != unsure), np.maximum(length - 1, 0), 0)
        live = np.flatnonzero((other >= 0) & (length < depth))
        while len(live):
            apart = word[at[live] + length[live]] ^ word[other[live] + length[live]]
            equal = apart == 0
            length[live] += np.where(equal, 8, np.bitwise_count((apart & -apart) - np.uint64(1)) >> 3)
            live = live[equal & (length[live] < depth)]
        shared[at] = length = np.minimum(length, depth)
    return shared


def repeated_windows(data: np.ndarray, starts: np.ndarray, times: np.ndarray, width: int) -> np.ndarray:
    """Which of the windows of ``width`` bytes at ``starts`` occur more than once.

    ``times`` says how often each counts by itself.
    """
    order = suffix_order(data, width)
    group = np.empty(len(data), np.int64)
    group[order] = np.cumsum(common_prefixes(data, order, width)[order] < width)
    return np.bincount(group[starts], times)[group[starts]] > 1


def windows_found(data: np.ndarray, starts: np.ndarray, other: np.ndarray, other_starts: np.ndarray, width: int) -> np.ndarray:
    """Which windows at ``starts`` also occur in ``other`` at one of ``other_starts``.

    Merges two shards: each window is searched for in the other's suffix order by bisection.
    """
    wanted = np.zeros(len(other), bool)
    wanted[other_starts] = True
    order = suffix_order(other, width)
    order = order[wanted[order]]
    own, theirs = (np.lib.stride_tricks.sliding_window_view(d, width) for d in (data, other))
    found = np.zeros(len(starts), bool)
    for begin in range(0, len(starts), 4096):
        windows = own[starts[begin : begin + 4096]]
        low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order))
        while (live := np.flatnonzero(low < high)).size:
            middle = (low[live] + high[live]) // 2
            there, here = theirs[order[middle]], windows[live]
            row, first = np.arange(len(live)), np.argmax(there != here, axis=1)
            less = there[row, first] < here[row, first]
            low[live] = np.where(less, middle + 1, low[live])
            high[live] = np.where(less, high[live], middle)
        inside = np.flatnonzero(low < len(order))
        found[begin + inside] = (theirs[order[low[inside]]] == windows[inside]).all(axis=1)
    return found
