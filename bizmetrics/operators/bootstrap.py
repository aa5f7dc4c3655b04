"""Poisson bootstrap of group means, computed inside partitions.

Each unit gets, in every replicate, an independent Poisson(1) weight
derived from a hash of (unit key, replicate, seed), so the weights do not
depend on how rows are partitioned and a retried task reproduces them.
Each task turns its batch of units into weighted sums per (replicate,
group) with NumPy; only those partial sums are shuffled, never units times
replicates rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)
# Cumulative Poisson(1) probabilities P(W <= k) for k = 0..9.
_POISSON1_CDF = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1)) for k in range(10)])


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser: a well-spread 64-bit hash of each element."""
    with np.errstate(over="ignore"):
        x = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK
        x = ((x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK
        x = ((x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK
        return x ^ (x >> np.uint64(31))


def poisson_weights(keys: np.ndarray, replicates: int, seed: int) -> np.ndarray:
    """Matrix (units x replicates) of Poisson(1) weights, a pure function of the inputs."""
    k = _mix(keys.astype(np.int64).view(np.uint64) ^ np.uint64(seed))
    r = np.arange(replicates, dtype=np.uint64)
    with np.errstate(over="ignore"):
        h = _mix(k[:, None] ^ _mix(r[None, :] + np.uint64(seed)))
    u = (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)
    return np.searchsorted(_POISSON1_CDF, u, side="right").astype(np.float64)


def bootstrap_sums(
    units: DataFrame, key: str, group: str, value: str, replicates: int = 1000,
    seed: int = 20190501, batch: int = 2048,
) -> DataFrame:
    """Per (replicate, group): sum of weights and of weight * value over all units."""
    df = units.select(F.col(key).cast("long").alias("k"), F.col(group).cast("string").alias("g"),
                      F.col(value).cast("double").alias("v"))

    def partial(batches):
        acc: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for pdf in batches:
            for start in range(0, len(pdf), batch):
                part = pdf.iloc[start:start + batch]
                w = poisson_weights(part["k"].to_numpy(), replicates, seed)
                vals = part["v"].fillna(0.0).to_numpy()
                for g, idx in part.groupby("g", dropna=False).indices.items():
                    g = None if (isinstance(g, float) and np.isnan(g)) else g
                    sw, swv = w[idx].sum(axis=0), (w[idx] * vals[idx, None]).sum(axis=0)
                    if g in acc:
                        acc[g] = (acc[g][0] + sw, acc[g][1] + swv)
                    else:
                        acc[g] = (sw, swv)
        for g, (sw, swv) in acc.items():
            yield pd.DataFrame({"replicate": np.arange(replicates, dtype=np.int32), "group": g,
                                "weight": sw, "weighted": swv})

    parts = df.mapInPandas(partial, "replicate int, group string, weight double, weighted double")
    return parts.groupBy("replicate", "group").agg(
        F.sum("weight").alias("weight"), F.sum("weighted").alias("weighted")
    )
