"""When a series of daily counts moved to a lasting new level.

A series is cut into periods of steady counts.  A period costs less the better
its mean explains its days (the deviance of Poisson counts), and each cut costs
``PENALTY``, so that chance ups and downs don't make periods of their own.  The
cheapest way to cut is found exactly, from the last day backwards.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Cost of a cut.
PENALTY = 25.0


def steady_periods(counts: np.ndarray, penalty: float = PENALTY) -> list[tuple[int, int]]:
    """First and last position of each period, in order.

    Of equally cheap ways to cut, that with fewer cuts wins, then the one that
    cuts earlier.
    """
    days, total = len(counts), np.r_[0, np.cumsum(counts)].astype(float)
    cost, cuts, stop = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    for start in range(days - 1, -1, -1):
        ends = np.arange(start + 1, days + 1)
        sold = total[ends] - total[start]
        own = -2 * sold * np.log(np.where(sold > 0, sold, 1) / (ends - start), where=sold > 0, out=np.zeros(len(ends)))
        later = ends < days
        tried = own + cost[ends] + penalty * later
        with_cuts = cuts[ends] + later
        near = np.flatnonzero(tried <= tried.min() + 1e-9 * (1 + abs(tried.min())))
        best = near[np.argmin(with_cuts[near])]
        cost[start], cuts[start], stop[start] = tried[best], with_cuts[best], ends[best]
    out, at = [], 0
    while at < days:
        out.append((at, int(stop[at]) - 1))
        at = int(stop[at])
    return out


def periods(counts: Column, penalty: float = PENALTY) -> Column:
    """``steady_periods`` of an array column, as an array of ``first, last``."""

    @F.pandas_udf("array<struct<first: int, last: int>>")
    def cut(series: pd.Series) -> pd.Series:
        return pd.Series([[{"first": a, "last": b} for a, b in steady_periods(np.asarray(s), penalty)] for s in series], dtype=object)

    return cut(counts)
