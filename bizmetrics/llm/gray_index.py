"""A hierarchical index over 64-bit codes for links within a few bits.

Codes are sorted by Gray rank, so neighbours in the order differ in few
bits.  Runs of ``FAN`` codes form a node, runs of nodes form the next level.
A node keeps the bits that all codes beneath share (a mask and a pattern);
its children keep only what is left.  Two nodes are compared from the top
down, the differences of each level add up, and a pair of nodes is dropped
with everything beneath as soon as the sum exceeds the distance allowed.

Only connected groups are wanted, not all pairs.  So a pair of nodes is also
dropped once all codes beneath both belong to one group already, which keeps
the work near-linear when thousands of near copies sit close together.
"""

from __future__ import annotations

import numpy as np

#: Children of a node.
FAN = 8
#: Pairs of nodes expanded at once; bounds the memory of a search.
BATCH = 1 << 18


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Each code's position in the Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level:
    """Nodes of one level: shared mask and pattern, first child, group of rows."""

    def __init__(self, mask, bits, first, group):
        self.mask, self.bits, self.first, self.group = mask, bits, first, group


def _levels(codes: np.ndarray, group: np.ndarray) -> list[_Level]:
    """Levels from the codes up to one node for each group; ``group`` is sorted."""
    full = np.full(len(codes), ~np.uint64(0))
    levels = [_Level(full, codes, np.arange(len(codes) + 1), group)]
    while True:
        low = levels[-1]
        n = len(low.bits)
        starts = np.flatnonzero(np.r_[True, low.group[1:] != low.group[:-1]])
        if len(starts) == n:
            return levels
        inside = np.arange(n) - np.repeat(starts, np.diff(np.r_[starts, n]))
        first = np.flatnonzero(inside % FAN == 0)
        every, some = np.bitwise_and.reduceat(low.bits, first), np.bitwise_or.reduceat(low.bits, first)
        mask = np.bitwise_and.reduceat(low.mask, first) & ~(every ^ some)
        levels.append(_Level(mask, every & mask, np.r_[first, n], low.group[first]))


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked codes the smallest label among them, in place."""
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while True:
            up = label[label]
            if (up == label).all():
                break
            label[:] = up


def _spans(levels: list[_Level], label: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level, the smallest and largest label beneath each node."""
    out = [(label, label)]
    for level in levels[1:]:
        low, high = out[-1]
        out.append((np.minimum.reduceat(low, level.first[:-1]), np.maximum.reduceat(high, level.first[:-1])))
    return out


def linked_groups(codes: np.ndarray, group: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect the codes of each group that differ in at most ``distance`` bits.

    Returns the codes that are linked to a smaller member of their component
    (in Gray order), and that member.  ``codes`` are unsigned 64-bit.
    """
    if len(codes) < 2:
        return codes[:0], codes[:0]
    order = np.lexsort((gray_rank(codes), group))
    codes, group = codes[order], group[order]
    label = np.arange(len(codes))
    near = (group[1:] == group[:-1]) & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= distance)
    _merge(label, np.flatnonzero(near), np.flatnonzero(near) + 1)
    levels = _levels(codes, group)
    spans = _spans(levels, label)
    top = np.arange(len(levels[-1].bits))
    stack = [(len(levels) - 1, top, top, np.zeros(len(top), np.uint8))]
    while stack:
        depth, i, j, apart = stack.pop()
        low, high = spans[depth]
        open_ = ~((low[i] == high[i]) & (low[j] == high[j]) & (low[i] == low[j]))
        i, j, apart = i[open_], j[open_], apart[open_]
        if depth == 0:
            if len(i):
                _merge(label, i, j)
                spans = _spans(levels, label)
            continue
        if len(i) > BATCH // FAN**2:
            cut = BATCH // FAN**2
            stack.append((depth, i[cut:], j[cut:], apart[cut:]))
            i, j, apart = i[:cut], j[:cut], apart[:cut]
        here, below = levels[depth], levels[depth - 1]
        size_i, size_j = here.first[i + 1] - here.first[i], here.first[j + 1] - here.first[j]
        pairs = size_i * size_j
        parent = np.repeat(np.arange(len(i)), pairs)
        k = np.arange(len(parent)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        ci = here.first[i][parent] + k // size_j[parent]
        cj = here.first[j][parent] + k % size_j[parent]
        known = here.mask[i][parent] & here.mask[j][parent]
        fresh = below.mask[ci] & below.mask[cj] & ~known
        apart = apart[parent] + np.bitwise_count((below.bits[ci] ^ below.bits[cj]) & fresh)
        # of a node paired with itself, each pair of children counts once
        keep = (apart <= distance) & ((i[parent] != j[parent]) | (ci <= cj))
        if depth == 1:
            keep &= ci != cj
        stack.append((depth - 1, ci[keep], cj[keep], apart[keep]))
    moved = np.flatnonzero(label != np.arange(len(label)))
    return codes[moved], codes[label[moved]]
