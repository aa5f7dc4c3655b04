"""The data behind charts: histograms, box plots, scatter plots, time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import quantiles
from .clean import join_group_stats


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins over the overall range, empty bins kept.

    The last bin includes the maximum; a constant column gives one bin 0.
    Only the one-row range and the per-bin counts meet the bin grid, so
    nothing row-sized is joined.
    """
    vals = df.select(F.col(col).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    rng = vals.agg(F.min("_v").alias("lo"), F.max("_v").alias("hi"), F.count("*").alias("total"))
    rng = rng.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    binned = vals.crossJoin(F.broadcast(rng)).select(
        F.when(F.col("w") > 0, F.least(F.floor((F.col("_v") - F.col("lo")) / F.col("w")), F.lit(bins - 1)))
        .otherwise(F.lit(0)).cast("int").alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count("*").alias("listings"))
    grid = rng.where(F.col("total") > 0).select(
        "lo", "w", "total",
        F.explode(F.when(F.col("w") > 0, F.sequence(F.lit(0), F.lit(bins - 1))).otherwise(F.array(F.lit(0)))).alias("bin"),
    )
    out = grid.join(counts, "bin", "left")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_low"),
        F.when(F.col("w") > 0, F.col("lo") + (F.col("bin") + 1) * F.col("w")).otherwise(F.col("lo")).alias("bin_high"),
        F.coalesce(F.col("listings"), F.lit(0)).cast("long").alias("listings"),
        (F.coalesce(F.col("listings"), F.lit(0)) / F.col("total").cast("double")).alias("share"),
    )


def boxplot(df: DataFrame, col: str, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, Tukey fences, whiskers (extreme values inside the fences) and outliers."""
    by = list(by)
    v = F.col(col).cast("double")
    q = quantiles.summarise(
        df, by, listings=F.count(F.lit(1)), q1=(col, 0.25), median=(col, 0.5), q3=(col, 0.75)
    ).withColumns({
        "_flo": F.col("q1") - k * (F.col("q3") - F.col("q1")),
        "_fhi": F.col("q3") + k * (F.col("q3") - F.col("q1")),
    })
    rows = join_group_stats(df.select(*by, v.alias("_v")), q.select(*by, "_flo", "_fhi"), by)
    inside = F.col("_v").between(F.col("_flo"), F.col("_fhi"))
    w = rows.groupBy(*by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("whisker_low"),
        F.max(F.when(inside, F.col("_v"))).alias("whisker_high"),
        F.count_if(F.col("_v").isNotNull() & ~inside).alias("outliers"),
    )
    out = join_group_stats(q, w, by)
    return out.select(*by, "listings", "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.col("outliers").cast("long").alias("outliers"))


def linear_fit(df: DataFrame, x: str, y: str) -> DataFrame:
    """One row: Pearson correlation, slope and intercept of y on x over complete pairs."""
    pairs = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    s = pairs.agg(
        F.count("*").alias("n"),
        F.avg("x").alias("mx"), F.avg("y").alias("my"),
        F.var_samp("x").alias("vx"), F.var_samp("y").alias("vy"),
        F.covar_samp("x", "y").alias("cxy"),
    )
    ok_x = (F.col("n") > 1) & (F.col("vx") > 0)
    slope = F.when(ok_x, F.col("cxy") / F.col("vx"))
    return s.select(
        F.when(ok_x & (F.col("vy") > 0), F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy"))).alias("correlation"),
        slope.alias("slope"),
        F.when(ok_x, F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def hash_sample(df: DataFrame, key: str, n: int) -> DataFrame:
    """A repeatable sample: the ``n`` rows with the smallest MD5 of the key text.

    Runs as a global top-k (each partition keeps its best ``n``), so only
    ``n`` rows per partition reach the final merge.
    """
    return df.withColumn("_h", F.md5(F.col(key).cast("string"))).orderBy("_h", key).limit(n).drop("_h")


def day_grid(bounds: DataFrame, start: str, end: str) -> DataFrame:
    """One row per date from ``start`` to ``end`` of each bounds row (gap-free axis)."""
    return bounds.select(
        *[c for c in bounds.columns if c not in (start, end)],
        F.explode(F.sequence(F.col(start), F.col(end), F.expr("interval 1 day"))).alias("day"),
    )
