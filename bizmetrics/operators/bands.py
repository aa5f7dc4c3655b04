"""Value bands that best separate two outcomes.

Edges are round numbers (at most two significant digits), so all that matters
is how many values, and how many good ones, lie between neighbouring round
numbers.  From that small table the best edges are found exactly: the cheapest
way to cut the values from some point on into a number of bands is worked out
for one band, then for two, and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Losses that differ by no more than this are equal.
EQUAL = 1e-9


def _step(whole: Column) -> Column:
    """The distance of round numbers at a whole number: 1 up to 99, 10 up to 999, and so on."""
    digits = F.length(whole.cast("string"))
    return F.pow(F.lit(10.0), F.greatest(digits - 2, F.lit(0))).cast("long")


def _loss(n: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Negative log-likelihood of bands with ``n`` values, ``good`` of them good."""
    part = lambda k: k * np.log(np.where(k > 0, k, 1) / np.where(n > 0, n, 1))
    return -part(good) - part(n - good)


def best_cuts(count: np.ndarray, good: np.ndarray, bands: int, least: float) -> list[int] | None:
    """Positions where to cut a histogram into ``bands`` with at least ``least`` values each.

    The cuts have the least loss; of equal ones the first cut is the lowest,
    then the second, and so on.  None if there is no such way.
    """
    size = len(count)
    n, g = np.r_[0, np.cumsum(count)], np.r_[0, np.cumsum(good)]
    between_n, between_g = n[None, :] - n[:, None], g[None, :] - g[:, None]
    cost = np.where(between_n >= least, _loss(np.maximum(between_n, 0), between_g), np.inf)
    cost[np.tril_indices(size + 1)] = np.inf
    rest = [np.where(np.arange(size + 1) == size, 0.0, np.inf)]  # nothing may be left after the last band
    for _ in range(bands):
        rest.append((cost + rest[-1][None, :]).min(axis=1))
    best, spent, at, cuts = rest[bands][0], 0.0, 0, []
    if not np.isfinite(best):
        return None
    for left in range(bands - 1, 0, -1):
        at_next = int(np.flatnonzero(spent + cost[at] + rest[left] <= best + EQUAL)[0])
        spent, at = spent + cost[at, at_next], at_next
        cuts.append(at)
    return cuts


def separating_bands(df: DataFrame, value: str, good: Column, bands: int = 5, least_share: float = 0.1) -> DataFrame:
    """Bands ``band, low, high, known, good`` of a non-negative value; no rows if there are too few values.

    Each band is ``[low, high)`` and holds at least ``least_share`` of the
    values; the open ends are null.  NULL values don't count.
    """
    whole = F.floor(value).cast("long")
    low = (F.floor(whole / _step(whole)) * _step(whole)).cast("long")
    cells = df.where(F.col(value).isNotNull()).groupBy(low.alias("low"), (low + _step(whole)).alias("next")).agg(
        F.count("*").alias("known"), F.count_if(good).alias("good")
    )

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = pd.concat([*parts, pd.DataFrame({"low": [], "next": [], "known": [], "good": []})]).sort_values("low")
        count, fine = found["known"].to_numpy(np.int64), found["good"].to_numpy(np.int64)
        cuts = best_cuts(count, fine, bands, least_share * count.sum() - EQUAL) if len(count) else None
        if cuts is None:
            return
        starts, stops = [0, *cuts], [*cuts, len(count)]
        # the lowest round number above all values of the band before
        edges = [None, *(float(found["next"].iloc[c - 1]) for c in cuts), None]
        yield pd.DataFrame({
            "band": range(bands), "low": pd.Series(edges[:-1], dtype=object), "high": pd.Series(edges[1:], dtype=object),
            "known": [int(count[a:b].sum()) for a, b in zip(starts, stops)], "good": [int(fine[a:b].sum()) for a, b in zip(starts, stops)],
        })

    # 90 cells for each power of ten at most
    return cells.coalesce(1).mapInPandas(find, "band int, low double, high double, known bigint, good bigint")
