"""Finding benchmark passages in documents by greedy string tiling.

Documents and benchmark items that share a run of ``MIN_MATCH`` words are
candidates.  For each candidate the longest common runs of words are marked
first, then shorter ones that do not overlap them, down to ``MIN_MATCH``.
Runs of one length are found by Karp-Rabin hashes.  The share of the item's
words that end up marked is its coverage, which stays high if a document
quotes an item's sentences in another order.

Words are lower-cased (A-Z) and split at ASCII white space and punctuation.
Items with fewer than ``MIN_MATCH`` words are too common to identify and match
nothing, and so do null texts.  Items with equal texts are all reported.

The benchmark is sent to the executors in blocks of at most ``BLOCK_CHARS``
characters; documents are read once for each block.
"""

from __future__ import annotations

import string
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written

#: Shortest run of words that counts as a match.
MIN_MATCH = 5
#: Share of an item's words that must be found in a document.
MIN_COVERAGE = 0.5
#: Characters of benchmark text that are broadcast at once.
BLOCK_CHARS = 16_000_000

_SPACED = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))
_BASE = np.array([0x9E3779B97F4A7C15], np.uint64)
MATCHES = "array<struct<item_id: bigint, coverage: double, tiles: array<struct<item_start: int, doc_start: int, words: int>>>>"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPACED).split()


def run_hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``length`` word ids (modulo 2**64), by doubling.

    The hash of a run is put together from the hashes of its power-of-two parts.
    """
    n = len(ids) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    part, size, factor = ids.astype(np.uint64) * _BASE + np.uint64(1), 1, _BASE
    total, done = np.zeros(n, np.uint64), 0
    while done < length:
        if length & size:
            total = total * factor + part[done : done + n]
            done += size
        if done < length:
            part = part[:-size] * factor + part[size:]
            part ^= part >> np.uint64(29)
            factor, size = factor * factor, 2 * size
    return total


def tile(item: np.ndarray, doc: np.ndarray, min_match: int = MIN_MATCH) -> list[tuple[int, int, int]]:
    """Greedy tiles ``(item_start, doc_start, words)`` of two word-id arrays.

    Ties between runs of one length go to the one first in the item, then in
    the document.
    """
    free_item, free_doc = np.ones(len(item), bool), np.ones(len(doc), bool)
    tiles: list[tuple[int, int, int]] = []

    def places(length: int) -> tuple[np.ndarray, ...]:
        """Where free runs of this length start that have an equal hash on the other side, and the hashes."""
        found = []
        for ids, free in ((item, free_item), (doc, free_doc)):
            total = np.r_[0, np.cumsum(free)]
            at = np.flatnonzero(total[length:] - total[:-length] == length)
            found += [at, run_hashes(ids, length)[at]]
        here, left, there, right = found
        here, left = (x[np.isin(left, right)] for x in (here, left))
        there, right = (x[np.isin(right, left)] for x in (there, right))
        return here, left, there, right

    def mark(length: int) -> None:
        """Mark equal runs of this length, each at the first place in the document that is still free."""
        here, left, there, right = places(length)
        waiting: dict[int, list[int]] = defaultdict(list)
        for j, h in zip(there[::-1].tolist(), right[::-1].tolist()):
            waiting[h].append(j)
        for i, h in zip(here.tolist(), left.tolist()):
            # a marked run of the same length that overlaps this one covers its first or last word
            if not (free_item[i] and free_item[i + length - 1]):
                continue
            others = []
            while waiting[h]:
                j = waiting[h].pop()
                if not (free_doc[j] and free_doc[j + length - 1]):
                    continue  # marked runs are never freed, so this place is done with
                if (item[i : i + length] == doc[j : j + length]).all():
                    free_item[i : i + length] = free_doc[j : j + length] = False
                    tiles.append((i, j, length))
                    break
                others.append(j)  # other words with the same hash
            waiting[h] += others[::-1]

    high = min(len(item), len(doc))
    while high >= min_match:
        # the longest length that still has a match; if runs of n words match, so do shorter ones
        low = min_match - 1
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(places(middle)[0]) else (low, middle - 1)
        if low < min_match:
            break
        mark(low)
        high = low - 1
    return tiles


class BenchmarkIndex:
    """Word ids of benchmark items and the runs of ``MIN_MATCH`` words they hold."""

    def __init__(self, items: list[tuple[int, str | None]]):
        self.vocabulary: dict[bytes, int] = {}
        self.items, runs, owners = [], [], []
        for item_id, text in items:
            words = split_words(text)
            if len(words) < MIN_MATCH:
                continue
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.uint64)
            seeds = np.unique(run_hashes(ids, MIN_MATCH))
            runs.append(seeds)
            owners.append(np.full(len(seeds), len(self.items)))
            self.items.append((item_id, ids))
        self.runs = np.concatenate(runs) if runs else np.empty(0, np.uint64)
        order = np.argsort(self.runs, kind="stable")
        self.runs = self.runs[order]
        self.owners = np.concatenate(owners)[order] if runs else np.empty(0, int)

    def find(self, text: str | None, min_coverage: float) -> list[dict]:
        """Items whose coverage in ``text`` reaches ``min_coverage``."""
        words = split_words(text)
        known = self.vocabulary.get
        ids = np.array([known(w, 0) for w in words], np.uint64)
        seen = np.r_[0, np.cumsum(ids > 0)]
        if len(ids) < MIN_MATCH or not (seen[MIN_MATCH:] - seen[:-MIN_MATCH] == MIN_MATCH).any():
            return []
        runs = np.unique(run_hashes(ids, MIN_MATCH)[seen[MIN_MATCH:] - seen[:-MIN_MATCH] == MIN_MATCH])
        low, high = np.searchsorted(self.runs, runs), np.searchsorted(self.runs, runs, side="right")
        hits = np.unique(np.concatenate([np.empty(0, int), *(self.owners[a:b] for a, b in zip(low, high) if b > a)]))
        out = []
        for item_id, item in (self.items[int(k)] for k in hits):
            tiles = tile(item, ids)
            coverage = sum(n for _, _, n in tiles) / len(item)
            if coverage >= min_coverage:
                out.append({"item_id": item_id, "coverage": coverage, "tiles": [{"item_start": i, "doc_start": j, "words": n} for i, j, n in tiles]})
        return out


def _blocks(benchmark: DataFrame, item_id: str, text: str):
    """The benchmark's rows in blocks of bounded size, each as a list."""
    rows = benchmark.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(text).alias("text"))
    chars = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + chars // BLOCK_CHARS
    for k in range(count):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k) if count > 1 else rows
        yield [(r.item_id, r.text) for r in part.collect()]


def _matches(df: DataFrame, text: str, items: list, min_coverage: float) -> Column:
    index = df.sparkSession.sparkContext.broadcast(BenchmarkIndex(items))

    @F.pandas_udf(MATCHES)
    def matches(texts: pd.Series) -> pd.Series:
        return pd.Series([index.value.find(t, min_coverage) for t in texts], dtype=object)

    return matches(F.col(text))


def find_contamination(
    df: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
    item_id: str = "item_id", item_text: str = "text", min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """One row for each document and benchmark item it contains.

    Returns ``<key>, item_id, coverage, tiles``.  Clean documents have no row.
    """
    found = [
        df.select(F.col(key), F.explode(_matches(df, text, items, min_coverage)).alias("m")).select(key, "m.*")
        for items in _blocks(benchmark, item_id, item_text)
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionAll(more)
    return out


def drop_contaminated(
    df: DataFrame, benchmark: DataFrame, text: str = "text",
    item_id: str = "item_id", item_text: str = "text", min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """The rows of ``df`` that contain no benchmark item, with their columns as they are."""
    for k, items in enumerate(_blocks(benchmark, item_id, item_text)):
        df = written(df, "decontaminate") if k else df
        df = df.where(F.size(_matches(df, text, items, min_coverage)) == 0)
    return df
