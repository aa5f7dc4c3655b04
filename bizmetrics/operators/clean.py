"""Preprocessing operators: profiling, deduplication, filling and trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import quantiles


def profile_columns(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, NULL count, NULL share and distinct non-NULL values.

    One aggregation pass over the table; the wide result row is turned
    into one row per column with ``stack``.
    """
    cols = list(cols or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    pieces = ", ".join(f"'{c}', _n{i}, _d{i}" for i, c in enumerate(cols))
    long = wide.select(
        "_rows",
        F.expr(f"stack({len(cols)}, {pieces}) as (column_name, nulls, distinct_values)"),
    )
    return long.select(
        "column_name",
        F.col("_rows").cast("long").alias("rows"),
        F.col("nulls").cast("long").alias("nulls"),
        F.try_divide(F.col("nulls").cast("double"), F.nullif(F.col("_rows"), F.lit(0)).cast("double")).alias("null_share"),
        F.col("distinct_values").cast("long").alias("distinct_values"),
    )


def deduplicate(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per key under a total order."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def join_group_stats(df: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    """Left-join per-group statistics back to rows; NULL keys match NULL keys."""
    if not by:
        return df.crossJoin(F.broadcast(stats))  # one row of totals
    renamed = stats.select(*[F.col(k).alias(f"_k_{k}") for k in by],
                           *[c for c in stats.columns if c not in by])
    cond = [df[k].eqNullSafe(renamed[f"_k_{k}"]) for k in by]
    return df.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in by])


def fill_missing(df: DataFrame, col: str, by: Sequence[str], flag: str = "filled") -> DataFrame:
    """Fill NULLs with the group median, else the overall median; flag filled rows."""
    grp = quantiles.summarise(df, by, _gmed=(col, 0.5))
    tot = quantiles.summarise(df, [], _omed=(col, 0.5))
    out = join_group_stats(join_group_stats(df, grp, by), tot, [])
    return out.withColumns(
        {
            flag: F.col(col).isNull(),
            col: F.coalesce(F.col(col).cast("double"), F.col("_gmed"), F.col("_omed")),
        }
    ).drop("_gmed", "_omed")


def trim_outliers(
    df: DataFrame, col: str, by: Sequence[str], low: float = 0.01, high: float = 0.99
) -> DataFrame:
    """Keep rows within the group's [low, high] quantiles, inclusive; NULL values are kept."""
    bounds = quantiles.summarise(df, by, _lo=(col, low), _hi=(col, high))
    out = join_group_stats(df, bounds, by)
    keep = F.col(col).isNull() | F.col(col).between(F.col("_lo"), F.col("_hi"))
    return out.where(keep).drop("_lo", "_hi")
