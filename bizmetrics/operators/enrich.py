"""Row-level enrichment: ratios, calendar fields, bands and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import dates
from ..functions.stats import ratio


def add_ratios(df: DataFrame, ratios: dict[str, tuple[str, str]]) -> DataFrame:
    """Add named ratios ``name -> (numerator, denominator)``; NULL on a zero denominator."""
    return df.withColumns({name: ratio(num, den) for name, (num, den) in ratios.items()})


def add_calendar(df: DataFrame, day: str, prefix: str = "") -> DataFrame:
    """Add year, quarter, month, Monday week start and ISO weekday of a date column."""
    d = F.col(day)
    return df.withColumns(
        {
            f"{prefix}year": F.year(d),
            f"{prefix}quarter": F.quarter(d),
            f"{prefix}month": F.month(d),
            f"{prefix}week_start": dates.week_start(d),
            f"{prefix}iso_weekday": dates.iso_weekday(d),
        }
    )


def band_of(col: str | Column, edges: Sequence[float]) -> Column:
    """Index of the [low, high) band holding the value: 0 below the first edge."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, edge in enumerate(edges):
        cond = c < F.lit(edge)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        expr.otherwise(F.lit(len(edges)))
    ).cast("int")


def add_bands(
    df: DataFrame, col: str, edges: Sequence[float], name: str = "band"
) -> DataFrame:
    """Add band index and its bounds; open ends and NULL values give NULL bounds."""
    b = band_of(col, edges)
    lows = F.array(F.lit(None).cast("double"), *[F.lit(float(e)) for e in edges])
    highs = F.array(*[F.lit(float(e)) for e in edges], F.lit(None).cast("double"))
    return df.withColumn(name, b).withColumns(
        {
            f"{name}_low": F.when(F.col(name).isNotNull(), F.get(lows, F.col(name))),
            f"{name}_high": F.when(F.col(name).isNotNull(), F.get(highs, F.col(name))),
        }
    )


def attach_dimension(
    df: DataFrame, dim: DataFrame, on: str, cols: Sequence[str], flag: str = "matched"
) -> DataFrame:
    """Left-join lookup columns from ``dim`` (unique on ``on``) and flag matches.

    Every row of ``df`` is kept exactly once.  Spark picks the join: AQE
    broadcasts the lookup when its measured size is small and otherwise
    shuffles both sides, splitting skewed keys.
    """
    right = dim.select(F.col(on).alias("_dim_key"), *cols, F.lit(True).alias("_dim_hit"))
    out = df.join(right, df[on] == right["_dim_key"], "left")
    return out.withColumn(flag, F.coalesce(F.col("_dim_hit"), F.lit(False))).drop(
        "_dim_key", "_dim_hit"
    )
