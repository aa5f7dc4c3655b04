"""Stretches of text in which the same words come round again and again.

A run is a stretch of words with smallest period ``p`` (words ``p`` apart are
equal) that no neighbouring word extends.  ``find_runs`` returns those that
repeat at least ``times`` times and have at least ``shortest`` words.

Many texts are searched at once, in an enhanced suffix array: suffixes in
order, their ranks, and how many words each shares with the one before it.
Each such number splits an interval of suffixes that share that many words.
For every suffix ``i`` in the smaller part, the ranks of ``i + depth`` and
``i - depth`` tell whether it belongs to the other part.  If so, a square (a
word sequence of that length, twice) stands there that can't move right.
Moving it left as far as it goes gives the run.

A pair of neighbouring words inside a run stands in the text at least
``times - 1`` times.  Words outside such pairs are left out beforehand, which
spares ordinary prose nearly all of the work and changes no result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Fewest words of a run, and how often its period must fit.
SHORTEST, TIMES = 6, 4
#: Words that are searched at once; a longer text is searched alone.
AT_ONCE = 300_000
#: Suffixes that are looked at together, to bound memory.
PAIRS_AT_ONCE = 2_000_000

FOUND = "struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def _numbered(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.int64)


def _block_names(words: np.ndarray) -> list[np.ndarray]:
    """For each power of two, numbers that are equal where blocks of that many words are equal.

    They follow the order of the blocks.  The last ones are all different, so
    they are the ranks of the suffixes.
    """
    names, size = [_numbered(words)], 1
    while names[-1].max() < len(words) - 1:
        after = np.zeros(len(words), np.int64)
        after[:-size] = names[-1][size:] + 1
        names.append(_numbered(names[-1] * (len(words) + 1) + after))
        size *= 2
    return names


def _common(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """Equal words from two places on, going forwards (``step`` 1), or before them, backwards (-1)."""
    total = np.zeros(len(left), np.int64)
    for level in range(len(names) - 1, -1, -1):
        size = 1 << level
        a, b = (x + total if step > 0 else x - total - size for x in (left, right))
        inside = np.flatnonzero((np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(names[0])))
        total[inside[names[level][a[inside]] == names[level][b[inside]]]] += size
    return total


def _intervals(shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last suffix of the interval that each number of shared words splits.

    Of equal numbers in one interval, a later one also covers the parts before it.
    """
    lows = [shared]
    while 2 << (len(lows) - 1) <= len(shared):
        half = 1 << (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    first, last = np.arange(len(shared)), np.arange(len(shared)) + 1
    for level in range(len(lows) - 1, -1, -1):
        size, low = 1 << level, lows[level]
        fits = np.flatnonzero(first >= size)
        first[fits[low[first[fits] - size] >= shared[fits]]] -= size
        fits = np.flatnonzero(last + size <= len(shared))
        last[fits[low[last[fits]] > shared[fits]]] += size
    return first, last


def _squares(order: np.ndarray, rank: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of each square that is followed by another word than its first half."""
    first, last = _intervals(shared)
    split = np.arange(len(shared)) + 1  # suffixes first..split-1 and split..last share ``shared`` words
    left_is_smaller = split - first <= last - split + 1
    low, high = np.where(left_is_smaller, first, split), np.where(left_is_smaller, split, last + 1)
    other_low, other_high = np.where(left_is_smaller, split, first), np.where(left_is_smaller, last + 1, split)
    nodes = np.flatnonzero(shared > 0)
    sizes = np.cumsum((high - low)[nodes])
    found = []
    while len(nodes):
        take = max(1, int(np.searchsorted(sizes, PAIRS_AT_ONCE + (sizes[0] - (high - low)[nodes[0]]), side="right")))
        some, nodes, sizes = nodes[:take], nodes[take:], sizes[take:]
        count = (high - low)[some]
        node = np.repeat(some, count)
        at = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[node]]
        depth = shared[node]
        for place, start in ((at + depth, at), (at - depth, at - depth)):
            inside = np.flatnonzero((place >= 0) & (place < len(order)))
            where = rank[place[inside]]
            hit = inside[(where >= other_low[node[inside]]) & (where < other_high[node[inside]])]
            found.append((start[hit], depth[hit]))
    starts, depths = zip(*found) if found else ((), ())
    return np.concatenate([np.empty(0, np.int64), *starts]), np.concatenate([np.empty(0, np.int64), *depths])


def _runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence whose last word is unlike any other, as rows ``start, end, period``."""
    names = _block_names(words)
    rank = names[-1]
    order = np.argsort(rank)
    shared = _common(names, order[:-1], order[1:], 1)
    start, period = _squares(order, rank, shared)
    end = start + 2 * period
    start = start - _common(names, start, start + period, -1)
    # a run with period p is also found with 2p, 3p, ...; the smallest comes first
    rows = np.stack([start, end, period], axis=1)
    rows = rows[np.lexsort((period, end, start))]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    return rows[new]


def find_runs(texts: list[list], shortest: int = SHORTEST, times: int = TIMES) -> list[list[tuple[int, int, int]]]:
    """For each list of words, its runs ``(start, length, period)`` by start, then period."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    lengths = np.array([len(t) for t in texts], np.int64)
    if lengths.sum() < shortest:
        return out
    words = pd.factorize(np.array([w for t in texts for w in t], object))[0].astype(np.int64)
    text = np.repeat(np.arange(len(texts)), lengths)
    kinds = words.max() + 1
    pair = _numbered(words[:-1] * kinds + words[1:]) * len(texts) + text[:-1]
    _, number, count = np.unique(pair, return_inverse=True, return_counts=True)
    often = (count[number] >= times - 1) & (text[:-1] == text[1:])
    edges = np.diff(np.r_[0, often, 0].astype(np.int8))
    begin, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + 1
    long = stop - begin >= shortest
    begin, stop = begin[long], stop[long]
    if not len(begin):
        return out
    # the stretches one after the other, each followed by a word of its own
    size = stop - begin + 1
    first = np.cumsum(size) - size
    place = np.arange(size.sum()) - np.repeat(first - begin, size)
    closing = first + size - 1
    kept = words[np.minimum(place, len(words) - 1)]
    kept[closing] = kinds + np.arange(len(closing))
    rows = _runs(kept)
    length, period = rows[:, 1] - rows[:, 0], rows[:, 2]
    rows = rows[length >= np.maximum(shortest, times * period)]
    owner = text[place[rows[:, 0]]]
    start = place[rows[:, 0]] - (np.cumsum(lengths) - lengths)[owner]
    for k, s, n, p in zip(owner.tolist(), start.tolist(), (rows[:, 1] - rows[:, 0]).tolist(), rows[:, 2].tolist()):
        out[k].append((s, n, p))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def collapse(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats: each run keeps its first ``period`` words.

    A word that two runs share goes if either of them repeats it.
    """
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, covered in zip(words, np.cumsum(change[:-1]).tolist()) if not covered]


def _together(texts: list[list]):
    """The texts in groups of about ``AT_ONCE`` words."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def periodic_runs(text: Column, shortest: int = SHORTEST, times: int = TIMES) -> Column:
    """A struct of ``n_words``, ``runs`` and ``collapsed`` for a text column.

    Words are split at ASCII white space and compared as they stand.
    ``collapsed`` joins the words that ``collapse`` keeps by single spaces.  A
    null or empty text has no words, no runs and an empty ``collapsed``.
    """

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        counts, found, collapsed = [], [], []
        for group in _together([(t or "").encode().split() for t in texts]):
            for words, runs in zip(group, find_runs(group, shortest, times)):
                counts.append(len(words))
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                collapsed.append(b" ".join(collapse(words, runs)).decode())
        return pd.DataFrame({"n_words": counts, "runs": found, "collapsed": collapsed})

    return search(text)
