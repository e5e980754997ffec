"""Strings of a fixed length that start more than once in a text.

The text's rotations are sorted deep enough to give its Burrows-Wheeler
transform.  Breadth-first backward extension then visits the intervals of all
strings by growing length: the step that extends strings of length ``l`` finds
exactly the neighbouring suffixes whose common prefix has length ``l``.  It
stops at the wanted length; the neighbours still undecided share at least that
much.
"""

from __future__ import annotations

import numpy as np


def _sorted_rotations(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions in the order of the first ``depth`` (or more) bytes that follow."""
    n = len(text)
    key = np.zeros(n, np.uint64)
    around = np.concatenate([text, np.resize(text, 8)]).astype(np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | around[i : i + n]
    known = 8
    while True:
        order = np.argsort(key, kind="stable")
        ranks = np.zeros(n, np.int64)
        ranks[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        if known >= depth or ranks[order[-1]] == n - 1:
            return order
        key = ranks * n + np.roll(ranks, -(known % n))
        known *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """For each position of a cyclic text: does its string of ``length`` start elsewhere too?"""
    n = len(text)
    if n < 2:
        return np.zeros(n, bool)
    order = _sorted_rotations(text, length)
    before = text[order - 1]
    back = np.argsort(before, kind="stable")  # where each letter's occurrences stand, by letter
    step = np.empty(n, np.int64)
    step[back] = np.arange(n)
    same = before[back[1:]] == before[back[:-1]]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[back[:-1][same]] = back[1:][same]
    preceding[back[1:][same]] = back[:-1][same]

    undecided = np.ones(n + 1, bool)
    undecided[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        place = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        starts = np.sort(step[place[preceding[place] < np.repeat(low, sizes)]])
        ends = np.sort(step[place[following[place] >= np.repeat(high, sizes)]]) + 1
        new = undecided[ends]
        undecided[ends] = False
        # The whole text's first extension also covers its last letter's interval, which ends at n.
        low, high = (starts, ends) if len(low) == 1 and sizes[0] == n else (starts[new], ends[new])
        if not len(low):
            break
    found = np.zeros(n, bool)
    found[order] = undecided[:-1] | undecided[1:]
    return found
