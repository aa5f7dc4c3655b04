"""Exact and approximate quantiles per group.

Exact quantiles interpolate linearly between neighbouring values (the
``quantile_cont`` definition).  Three plans are offered:

* ``percentile`` aggregates: one pass, partial aggregation on the map
  side, but the final buffer of one group holds its distinct values.
* ``ranked`` selection for very large or skewed groups: rows are range
  partitioned and sorted on (group, value), per-partition counts turn
  positions into ranks, and only rows at the wanted ranks are picked.  No
  task ever holds a whole group, so a key with a third of all rows is
  split like any other.
* ``summarise`` for several quantiles beside other aggregates: a sketch gives
  narrow bounds around each wanted rank, and only the values between them are
  gathered.  That is two map-side combined aggregations, however skewed the
  groups are, and no task holds a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import session


def exact(col: str | Column, p: float) -> Column:
    """Exact, linearly interpolated quantile of a column with few distinct values, as an aggregate."""
    c = F.col(col) if isinstance(col, str) else col
    return F.percentile(c.cast("double"), F.lit(float(p)))


def approx(col: str | Column, p: float | Sequence[float], accuracy: int = 10000) -> Column:
    """Approximate quantile(s) from a mergeable sketch, rank error about 1/accuracy."""
    c = F.col(col) if isinstance(col, str) else col
    probs = [float(x) for x in p] if isinstance(p, (list, tuple)) else float(p)
    return F.percentile_approx(c.cast("double"), probs, accuracy)


def ranked_exact(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    probs: dict[str, float],
    partitions: int | None = None,
) -> DataFrame:
    """Exact interpolated quantiles per group without holding any group in one task.

    Rows are range-partitioned and sorted on (group, value), so a hot group
    is spread over many tasks.  Per (partition, group) row counts give each
    row's rank in its group; only rows at the wanted ranks are kept.
    Returns one row per group with a column per entry of ``probs``; NULL
    values are skipped and a group without values is absent.  Groups are
    carried as one struct key, so NULL group values match each other.
    """
    by = list(by)
    spark = df.sparkSession
    session.ensure_checkpoint_dir(spark)
    gkey = F.struct(*[F.col(k) for k in by]) if by else F.struct(F.lit(0).alias("_all"))
    vals = df.select(gkey.alias("_g"), F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull()
    )
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the range layout must be identical for every later use: materialise it once
    ranged = (
        vals.repartitionByRange(n, "_g", "_v")
        .sortWithinPartitions("_g", "_v")
        .select("_g", "_v", F.spark_partition_id().alias("_p"),
                F.monotonically_increasing_id().alias("_m"))
        .checkpoint()
    )
    parts = ranged.groupBy("_g", "_p").agg(F.count("*").alias("_c"), F.min("_m").alias("_m0"))
    before = Window.partitionBy("_g").orderBy("_p")
    parts = parts.withColumns({
        "_before": F.coalesce(F.sum("_c").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_n": F.sum("_c").over(Window.partitionBy("_g")),
    })
    targets = F.array(*[
        F.struct(F.lit(name).alias("name"), ((F.col("_n") - 1) * F.lit(float(p))).alias("pos"))
        for name, p in probs.items()
    ])
    wanted = parts.where(F.col("_before") == 0).select("_g", F.explode(targets).alias("t")).select(
        "_g", F.col("t.name").alias("name"), (F.col("t.pos") - F.floor("t.pos")).alias("frac"),
        F.explode(F.array_distinct(F.array(
            F.floor("t.pos").cast("long"), F.ceil("t.pos").cast("long")))).alias("rank"),
    )
    located = wanted.join(parts, "_g").where(
        (F.col("rank") >= F.col("_before")) & (F.col("rank") < F.col("_before") + F.col("_c"))
    ).select("_g", "name", "frac", "rank", "_p", (F.col("_m0") + F.col("rank") - F.col("_before")).alias("_m"))
    picked = located.join(ranged.select("_p", "_m", "_v"), ["_p", "_m"])
    lohi = picked.groupBy("_g", "name").agg(
        F.min_by("_v", "rank").alias("_lo"),
        F.max_by("_v", "rank").alias("_hi"),
        F.first("frac").alias("_f"),
    ).withColumn("_q", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_f"))
    wide = lohi.groupBy("_g").pivot("name", list(probs)).agg(F.first("_q"))
    return wide.select(*[F.col(f"_g.{k}").alias(k) for k in by], *list(probs))


#: Accuracy of the sketch that ``summarise`` starts with.  About four of so many values are gathered.
ACCURACY = 10_000


def _around(v: str, low: str, high: str) -> str:
    """SQL of an aggregate with what is needed to find the values of ranks near the bounds.

    Values equal to a bound are only counted, as there may be many.
    """
    return f"""struct(
        count({v}) AS n, max({low}) AS low, max({high}) AS high,
        count_if({v} < {low}) AS below, max(CASE WHEN {v} < {low} THEN {v} END) AS previous,
        count_if({v} = {low}) AS at_low,
        sort_array(collect_list(CASE WHEN {v} > {low} AND {v} < {high} THEN {v} END)) AS inside,
        count_if({v} = {high} AND {high} > {low}) AS at_high, min(CASE WHEN {v} > {high} THEN {v} END) AS next)"""


def _interpolated(near: str, p: float) -> str:
    """SQL of the exact quantile from what ``_around`` gathered."""
    position = f"(({near}.n - 1) * {float(p)}D)"

    def value(rank: str) -> str:
        after_low = f"{near}.below + {near}.at_low"
        return f"""CASE WHEN {rank} < {near}.below THEN {near}.previous
            WHEN {rank} < {after_low} THEN {near}.low
            WHEN {rank} < {after_low} + size({near}.inside) THEN get({near}.inside, int({rank} - ({after_low})))
            WHEN {rank} < {after_low} + size({near}.inside) + {near}.at_high THEN {near}.high
            ELSE {near}.next END"""

    low, high, part = value(f"floor({position})"), value(f"ceil({position})"), f"({position} - floor({position}))"
    return f"CASE WHEN {near}.n > 0 THEN CASE WHEN {part} = 0 THEN {low} ELSE {low} + ({high} - {low}) * {part} END END"


def summarise(
    df: DataFrame, by: Sequence[str], write_bounds: bool = False, **columns: Column | tuple[str | Column, float]
) -> DataFrame:
    """Group ``df`` and return ``by`` and the named columns, in the order given.

    A column is an aggregate, or ``(value, p)`` for an exact interpolated
    quantile.  Quantiles skip NULL values and are NULL for a group without
    any.  Without ``by`` the result is one row.

    ``write_bounds`` writes the groups' bounds before the rows are joined to
    them.  Spark then knows their size, and broadcasts those of a few large
    groups instead of sorting each group's rows in one task.  It suits a ``df``
    that is read from a table, as its plan runs twice.
    """
    by = list(by)
    wanted = {name: c for name, c in columns.items() if isinstance(c, tuple)}
    value = lambda source: (F.col(source) if isinstance(source, str) else source).cast("double")
    group = F.struct(*[F.col(k) for k in by], F.lit(0).alias("_all")).alias("_g")

    # one sketch for each value gives the bounds of all its quantiles, which lie at most one rank off
    sources = {str(source): value(source) for source, _ in wanted.values()}
    number = {source: i for i, source in enumerate(sources)}
    near_ranks: dict[str, list[float]] = {source: [] for source in sources}
    bounds: dict[str, tuple[str, str, str]] = {}
    for name, (source, p) in wanted.items():
        i, found = number[str(source)], near_ranks[str(source)]
        bounds[name] = (f"_v{i}", f"_b{i}[{len(found)}]", f"_b{i}[{len(found) + 1}]")
        found += [max(p - 2 / ACCURACY, 0.0), min(p + 2 / ACCURACY, 1.0)]
    first = [F.percentile_approx(v, near_ranks[source], ACCURACY).alias(f"_b{number[source]}") for source, v in sources.items()]
    kept = [c.alias(name) for name, c in columns.items() if name not in wanted]
    groups = df.groupBy(group).agg(*first, *kept) if by else df.agg(*first, *kept)  # also an empty table gives a row
    if write_bounds:
        groups = session.written(groups, "bounds")

    rows = df.select(group, *(v.alias(f"_v{number[source]}") for source, v in sources.items()))
    near = [F.expr(_around(*bounds[name])).alias(f"_n{k}") for k, name in enumerate(wanted)]
    others = [name for name in columns if name not in wanted]
    if by:
        found = rows.join(groups, "_g").groupBy("_g").agg(*near, *(F.first(name).alias(name) for name in others))
    else:  # one row each
        found = rows.crossJoin(F.broadcast(groups.drop(*others))).agg(*near).crossJoin(groups.select(*others))
    quantile = {name: F.expr(_interpolated(f"_n{k}", p)) for k, (name, (_, p)) in enumerate(wanted.items())}
    return found.select(*[F.col(f"_g.{k}").alias(k) for k in by], *(quantile.get(name, F.col(name)).alias(name) for name in columns))
