"""What users do between visits: which channels lead to orders and win users back.

Sessions and paid orders are those of :mod:`marketing`.  An order's visits are
all sessions of its user up to the moment of the order.  Orders are never
joined with their visits one by one: each visit is counted towards the first
order after it, and running sums over a user's orders do the rest.

Functions named like the reports take ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions.stats import ratio
from . import marketing

#: Channel of sessions without one and of orders without visits.
UNKNOWN = "unknown"
#: Share of all paid orders that a path must lead to.
MIN_SUPPORT = 0.001
#: Days without a session after which a user counts as won back.
AWAY_DAYS = 30


def _visits(spark: SparkSession, root: str) -> DataFrame:
    sessions = marketing.sessions(spark, root)
    return sessions.select("user_id", "session_start", F.coalesce("channel", F.lit(UNKNOWN)).alias("channel"))


# ---------------------------------------------------------------- attribution


def attribute(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Credit orders and their revenue to the channels of their visits.

    ``visits`` has ``user_id, session_start, channel``, at most one row for a
    user and start; ``orders`` has ``user_id, ordered_at, revenue``.  Each order
    is credited to its first visit's channel, to its last one's, and in equal
    parts to those of all.  Orders without visits go to ``unknown``.
    """
    moments = session.written(orders.groupBy("user_id", F.col("ordered_at").alias("at")).agg(
        F.count("*").alias("orders"), F.sum("revenue").alias("revenue")
    ), "attribution")
    times = moments.groupBy("user_id").agg(F.sort_array(F.collect_list("at")).alias("times"))
    # a visit belongs to the first order at or after it, if there is one
    next_order = F.get(F.filter("times", lambda t: t >= F.col("session_start")), F.lit(0))
    seen = visits.join(times, "user_id").select("user_id", "session_start", "channel", next_order.alias("at")).where("at is not null")
    seen = session.written(seen.groupBy("user_id", "at", "channel").agg(
        F.count("*").alias("visits"), F.min("session_start").alias("first"), F.max("session_start").alias("last")
    ), "attribution")
    between = seen.groupBy("user_id", "at").agg(
        F.sum("visits").alias("visits"), F.min_by("channel", "first").alias("first"), F.max_by("channel", "last").alias("last")
    )

    user = Window.partitionBy("user_id").orderBy("at")
    so_far = user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    from_here = user.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    line = moments.join(between, ["user_id", "at"], "left").withColumns({
        "visits": F.sum("visits").over(so_far),
        "first": F.coalesce(F.first("first", ignorenulls=True).over(so_far), F.lit(UNKNOWN)),
        "last": F.coalesce(F.last("last", ignorenulls=True).over(so_far), F.lit(UNKNOWN)),
    })
    # a visit gets a part of each order from its own on
    parts = line.select(
        "user_id", "at",
        F.sum(ratio("orders", "visits")).over(from_here).alias("order_part"),
        F.sum(ratio("revenue", "visits")).over(from_here).alias("revenue_part"),
    )
    even = seen.join(parts, ["user_id", "at"]).groupBy("channel").agg(
        F.sum(F.col("visits") * F.col("order_part")).alias("even_orders"),
        F.sum(F.col("visits") * F.col("revenue_part")).alias("even_revenue"),
    )
    unseen = line.where("visits is null").groupBy(F.lit(UNKNOWN).alias("channel")).agg(
        F.sum("orders").cast("double").alias("even_orders"), F.sum("revenue").alias("even_revenue")
    )
    whole = [
        line.groupBy(F.col(side).alias("channel")).agg(F.sum("orders").alias(f"{side}_orders"), F.sum("revenue").alias(f"{side}_revenue"))
        for side in ("first", "last")
    ]
    found = whole[0]
    for more in (whole[1], even, unseen):
        found = found.unionByName(more, allowMissingColumns=True)
    measures = ["first_orders", "first_revenue", "last_orders", "last_revenue", "even_orders", "even_revenue"]
    return found.groupBy("channel").agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures))


def channel_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders credited to traffic channels by first visit, last visit and equal shares; written as a report table."""
    report = attribute(_visits(spark, root), marketing.paid_orders(spark, root))
    return session.written(report, "channel_attribution")


# ---------------------------------------------------------------- paths


def routes(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """For each order the channels that its user came through before it, in order of their first visit."""
    first = visits.groupBy("user_id", "channel").agg(F.min("session_start").alias("start"))
    # a user has at most one entry for each channel
    met = first.join(orders.select("user_id").distinct(), "user_id", "left_semi").groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "channel"))).alias("met")
    )
    before = F.filter("met", lambda m: m["start"] <= F.col("ordered_at"))
    found = orders.join(met, "user_id", "left")
    return found.select(F.coalesce(F.transform(before, lambda m: m["channel"]), F.array().cast("array<string>")).alias("route"))


def purchase_channel_paths(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of channels that often precede a paid order, whatever stands between them."""
    found = session.written(routes(_visits(spark, root), marketing.paid_orders(spark, root)), "routes")
    total = found.count()
    steps = found.select(F.transform("route", lambda channel: F.array(channel)).alias("sequence"))
    # rounding must not lose a path that just reaches the share
    miner = PrefixSpan(minSupport=MIN_SUPPORT * (1 - 1e-9), maxPatternLength=1000)
    paths = miner.findFrequentSequentialPatterns(steps)
    return paths.where(F.col("freq") >= MIN_SUPPORT * (1 - 1e-9) * total).select(
        F.array_join(F.flatten("sequence"), " > ").alias("path"), F.size("sequence").alias("steps"),
        F.col("freq").alias("orders"), (F.col("freq") / F.lit(total)).alias("share"),
    )


# ---------------------------------------------------------------- users won back


def reactivated_users(spark: SparkSession, root: str) -> DataFrame:
    """Per month and channel, active users and those who came back after 30 days without a session."""
    visits = _visits(spark, root)
    days = session.written(visits.groupBy("user_id", F.to_date("session_start").alias("day"), "channel").agg(
        F.min("session_start").alias("start")
    ), "channel_days")
    month = F.trunc("day", "month").alias("month")
    active = days.select("user_id", month, "channel").distinct().groupBy("month", "channel").agg(F.count("*").alias("active_users"))
    first = days.groupBy("user_id", "day").agg(F.min_by("channel", "start").alias("channel"))
    away = F.date_diff("day", F.lag("day").over(Window.partitionBy("user_id").orderBy("day")))
    back = first.withColumn("away", away).where(F.col("away") > AWAY_DAYS)
    back = back.groupBy(month, "channel").agg(F.count("*").alias("reactivated_users"))
    found = active.join(back, ["month", "channel"], "left").withColumn("reactivated_users", F.coalesce("reactivated_users", F.lit(0).cast("long")))
    return found.withColumn("share", F.col("reactivated_users") / F.col("active_users"))


QUERIES = ["channel_attribution", "purchase_channel_paths", "reactivated_users"]
