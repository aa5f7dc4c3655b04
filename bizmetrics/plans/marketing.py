"""Marketing, product and e-commerce metrics of an online ticketing service.

Three raw feeds are cleaned first:

* sessions (:func:`merge_sessions`): copies of one (user, session start)
  merge, labels are trimmed and lower-cased, durations are checked;
* current orders (:func:`current_orders`): the change feed reduced to the
  latest version of each order;
* daily costs (:func:`daily_costs`): one row per campaign and day.

User profiles (:func:`profiles`) then fix each user's first visit,
acquisition channel, device and region, whether they pay and what their
acquisition cost was.  They come from visitor days (:func:`visitor_days`), one
row per user and active day, which a report writes once: it reads the session
log a single time, and even a crawler with a tenth of all sessions is only a
few hundred rows in every join that follows.

Functions named like the reports take ``(spark, root)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session
from ..functions import dates, text
from ..functions.stats import ratio
from ..operators import quantiles, ranks, tables
from ..sources import read_table

LABELS = ["region", "device", "channel"]
COHORT_AGES = 6          # cohort tables cover months of age 0 to 5
WINDOW_DAYS = 14         # two-week value, conversion and retention windows


# ---------------------------------------------------------------- clean feeds


def normalise_visits(visits: DataFrame) -> DataFrame:
    """Raw session rows with trimmed, lower-cased labels (blank becomes NULL)."""
    return visits.withColumns({c: text.label(c) for c in LABELS})


def merge_sessions(visits: DataFrame) -> DataFrame:
    """One row per (user_id, session_start); copies merge column by column.

    Each column takes its largest non-NULL value across copies, so the
    result does not depend on which copy arrived first.
    """
    # copies are few, so combining them before the shuffle would only sort every row once more
    v = normalise_visits(visits).repartition("user_id", "session_start")
    merged = v.groupBy("user_id", "session_start").agg(
        F.max("session_end").alias("session_end"),
        *[F.max(c).alias(c) for c in LABELS],
        F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    duration = F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end"))
    return merged.select(
        "user_id", "session_start", "session_end", duration.alias("duration_s"),
        "region", "device", "channel", "received_at", "copies",
        (duration.isNotNull() & (duration >= 0)).alias("valid"),
    )


def sessions(spark: SparkSession, root: str) -> DataFrame:
    return merge_sessions(read_table(spark, root, "site_visits"))


def current_orders(orders: DataFrame) -> DataFrame:
    """Latest version of each order: latest updated_at, then highest revenue, then last status."""
    o = orders.withColumn("status", F.lower(F.trim("status")))
    g = o.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "revenue", "status", "user_id", "ordered_at")).alias("_v"),
        F.count_distinct("updated_at").alias("versions"),
    )
    cur = g.select(
        "order_id", "_v.user_id", "_v.ordered_at", "_v.revenue", "_v.status", "_v.updated_at",
        "versions",
    )
    paid = (F.col("status") == "paid") & F.col("revenue").isNotNull()
    return cur.withColumn("paid_revenue", F.when(paid, F.col("revenue")).otherwise(F.lit(0.0)))


def paid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Current versions with status paid and a revenue."""
    cur = current_orders(read_table(spark, root, "web_orders"))
    return cur.where((F.col("status") == "paid") & F.col("revenue").isNotNull()).select(
        "order_id", "user_id", "ordered_at", "revenue"
    )


def daily_costs(costs: DataFrame) -> DataFrame:
    """One row per (campaign_id, day): largest cost of the repeats, NULL as 0."""
    return costs.groupBy("campaign_id", "day").agg(
        F.max(text.label("channel")).alias("channel"),
        F.max(F.coalesce("costs", F.lit(0.0))).alias("costs"),
    )


def costs(spark: SparkSession, root: str) -> DataFrame:
    return daily_costs(read_table(spark, root, "ad_costs"))


def channel_day_costs(spark: SparkSession, root: str) -> DataFrame:
    return costs(spark, root).groupBy("channel", "day").agg(F.sum("costs").alias("spend"))


def visitor_days(sess: DataFrame) -> DataFrame:
    """One row per user and active day: the day's first session with its labels, and the number of sessions."""
    return sess.groupBy("user_id", F.to_date("session_start").alias("day")).agg(
        F.min(F.struct("session_start", *LABELS)).alias("start"), F.count(F.lit(1)).alias("sessions")
    )


def written_days(spark: SparkSession, root: str) -> DataFrame:
    """The visitor days of all sessions, written so that a report can use them several times."""
    return session.written(visitor_days(sessions(spark, root)), "visitor_days")


def as_of(days: DataFrame) -> DataFrame:
    """One row: the latest day with a session."""
    return days.agg(F.max("day").alias("as_of"))


# ---------------------------------------------------------------- profiles


def profiles_from(days: DataFrame, paid: DataFrame, day_costs: DataFrame) -> DataFrame:
    """One row per user with first visit, acquisition labels, payer flag and acquisition cost."""
    first = days.groupBy("user_id").agg(F.min("start").alias("_f")).select(
        "user_id",
        F.col("_f.session_start").alias("first_ts"),
        F.to_date("_f.session_start").alias("first_day"),
        *[F.coalesce(F.col(f"_f.{c}"), F.lit("unknown")).alias(c) for c in ["channel", "device", "region"]],
    )
    buyers = paid.groupBy("user_id").agg(F.min("ordered_at").alias("first_order_ts"))
    prof = first.join(buyers, "user_id", "left").withColumn(
        "payer", F.col("first_order_ts").isNotNull()
    )
    # cost of a channel's day, shared by the users it brought that day
    new = prof.groupBy("channel", "first_day").agg(F.count(F.lit(1)).alias("_new"))
    spend = day_costs.select("channel", F.col("day").alias("first_day"), "spend")
    unit = new.join(spend, ["channel", "first_day"], "left").select(
        "channel", "first_day",
        F.coalesce(F.col("spend") / F.col("_new"), F.lit(0.0)).alias("acquisition_cost"),
    )
    return prof.join(unit, ["channel", "first_day"], "left").select(
        "user_id", "first_ts", "first_day", "channel", "device", "region", "payer",
        "first_order_ts", "acquisition_cost",
    )


def profiles(spark: SparkSession, root: str, days: DataFrame | None = None) -> DataFrame:
    """Profiles of all users, from ``days`` if the report has written them already."""
    days = written_days(spark, root) if days is None else days
    return profiles_from(days, paid_orders(spark, root), channel_day_costs(spark, root))


def user_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles(spark, root)


def _mature(spark: SparkSession, root: str, days: DataFrame) -> DataFrame:
    """Profiles whose two-week window has fully happened by the last day with a session."""
    p = profiles(spark, root, days)
    cut = as_of(days).select(F.date_sub("as_of", WINDOW_DAYS - 1).alias("_cut"))
    return p.crossJoin(F.broadcast(cut)).where(F.col("first_day") <= F.col("_cut")).drop("_cut")


def _two_week_revenue(mature: DataFrame, paid: DataFrame) -> DataFrame:
    """Per mature user: paid revenue with ordered_at before first_day + 14 days."""
    spend = paid.join(mature.select("user_id", "first_day"), "user_id").where(
        F.col("ordered_at") < F.date_add("first_day", WINDOW_DAYS).cast("timestamp_ntz")
    ).groupBy("user_id").agg(F.sum("revenue").alias("revenue14"))
    return mature.join(spend, "user_id", "left").withColumn(
        "revenue14", F.coalesce("revenue14", F.lit(0.0))
    )


# ---------------------------------------------------------------- acquisition cost and value


def channel_cac(spark: SparkSession, root: str) -> DataFrame:
    spend = costs(spark, root).groupBy("channel", dates.month_start("day").alias("month")).agg(
        F.sum("costs").alias("spend")
    )
    new = profiles(spark, root).groupBy("channel", dates.month_start("first_day").alias("month")).agg(
        F.count(F.lit(1)).alias("new_users")
    )
    df = new.join(spend, ["channel", "month"], "full")
    return df.select(
        "channel", "month",
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
        ratio(F.coalesce("spend", F.lit(0.0)), F.col("new_users")).alias("cac"),
    )


def _cohort_grid(prof: DataFrame, by: list[str], stop: DataFrame) -> DataFrame:
    """Cohort sizes and spend with one row per age 0..5 that starts on or before as_of."""
    cohorts = prof.groupBy(*by, dates.month_start("first_day").alias("cohort")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("acquisition_cost").alias("spend")
    )
    grid = cohorts.crossJoin(F.broadcast(stop)).select(
        *by, "cohort", "users", "spend", F.explode(F.sequence(F.lit(0), F.lit(COHORT_AGES - 1))).alias("age"),
        "as_of",
    )
    return grid.where(F.add_months("cohort", F.col("age")) <= F.col("as_of")).drop("as_of")


def _cohort_revenue(prof: DataFrame, paid: DataFrame, by: list[str]) -> DataFrame:
    per_user_month = paid.groupBy("user_id", dates.month_index("ordered_at").alias("_mi")).agg(
        F.sum("revenue").alias("revenue")
    )
    df = per_user_month.join(
        prof.select("user_id", *by, dates.month_start("first_day").alias("cohort")), "user_id"
    ).withColumn("age", (F.col("_mi") - dates.month_index("cohort")).cast("int"))
    return df.where(F.col("age").between(0, COHORT_AGES - 1)).groupBy(*by, "cohort", "age").agg(
        F.sum("revenue").alias("revenue")
    )


def _ltv_table(spark: SparkSession, root: str, by: list[str]) -> DataFrame:
    days = written_days(spark, root)
    prof = profiles(spark, root, days)
    grid = _cohort_grid(prof, by, as_of(days))
    rev = _cohort_revenue(prof, paid_orders(spark, root), by)
    df = grid.join(rev, [*by, "cohort", "age"], "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0.0))
    )
    w = Window.partitionBy(*by, "cohort").orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("cum_revenue", F.sum("revenue").over(w)).withColumn(
        "ltv", ratio("cum_revenue", "users")
    ).withColumn("age", F.col("age").cast("int"))


def cohort_ltv(spark: SparkSession, root: str) -> DataFrame:
    return _ltv_table(spark, root, []).select("cohort", "age", "users", "revenue", "cum_revenue", "ltv")


def cohort_roi(spark: SparkSession, root: str) -> DataFrame:
    df = _ltv_table(spark, root, ["channel"]).withColumn(
        "roi", ratio(F.col("cum_revenue") - F.col("spend"), F.col("spend"))
    )
    payback = F.min(F.when(F.col("roi") >= 0, F.col("age"))).over(Window.partitionBy("channel", "cohort"))
    return df.select(
        "channel", "cohort", "age", "users", "spend", "cum_revenue", "ltv", "roi",
        payback.cast("int").alias("payback_age"),
    )


def retention(spark: SparkSession, root: str) -> DataFrame:
    days = written_days(spark, root)
    prof = profiles(spark, root, days)
    grid = _cohort_grid(prof, [], as_of(days))
    active_months = days.select("user_id", dates.month_index("day").alias("_mi")).distinct()
    act = active_months.join(
        prof.select("user_id", dates.month_start("first_day").alias("cohort")), "user_id"
    ).withColumn("age", (F.col("_mi") - dates.month_index("cohort")).cast("int")).groupBy(
        "cohort", "age"
    ).agg(F.count(F.lit(1)).alias("active"))
    df = grid.join(act, ["cohort", "age"], "left")
    return df.select(
        "cohort", F.col("age").cast("int").alias("age"), "users",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        ratio(F.coalesce("active", F.lit(0)), F.col("users")).alias("retention"),
    )


def roi_dynamics(spark: SparkSession, root: str) -> DataFrame:
    users = _two_week_revenue(_mature(spark, root, written_days(spark, root)), paid_orders(spark, root))
    g = users.groupBy("channel", dates.week_start("first_day").alias("week_start")).agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("acquisition_cost").alias("cac"),
        F.sum("revenue14").alias("_rev"),
    )
    ltv = ratio("_rev", "users")
    return g.select(
        "channel", "week_start", "users", "cac", ltv.alias("ltv"),
        ratio(ltv - F.col("cac"), F.col("cac")).alias("roi"),
    )


DIMENSIONS = ["channel", "device", "region"]


def _by_dimension(users: DataFrame, aggs: list[Column]) -> DataFrame:
    """Aggregate users once per profile dimension value, stacked into (dimension, value)."""
    pieces = ", ".join(f"'{d}', {d}" for d in DIMENSIONS)
    long = users.select("*", F.expr(f"stack({len(DIMENSIONS)}, {pieces}) as (dimension, value)"))
    return long.groupBy("dimension", "value").agg(*aggs)


def payer_conversion_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    users = _two_week_revenue(_mature(spark, root, written_days(spark, root)), paid_orders(spark, root))
    # a user converts with any paid order before first_day + 14 days
    conv = paid_orders(spark, root).join(users.select("user_id", "first_day"), "user_id").where(
        F.col("ordered_at") < F.date_add("first_day", WINDOW_DAYS).cast("timestamp_ntz")
    ).select("user_id").distinct().withColumn("_conv", F.lit(True))
    users = users.join(conv, "user_id", "left")
    g = _by_dimension(users, [
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("_conv").isNotNull()).alias("converted"),
    ])
    return g.withColumn("conversion", ratio("converted", "users"))


def ltv_roi_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    users = _two_week_revenue(_mature(spark, root, written_days(spark, root)), paid_orders(spark, root))
    g = _by_dimension(users, [
        F.count(F.lit(1)).alias("users"),
        F.sum("revenue14").alias("_rev"),
        F.avg("acquisition_cost").alias("cac"),
    ])
    ltv = ratio("_rev", "users")
    return g.select("dimension", "value", "users", ltv.alias("ltv"), "cac",
                    ratio(ltv - F.col("cac"), F.col("cac")).alias("roi"))


def retention_by_payer(spark: SparkSession, root: str) -> DataFrame:
    days = written_days(spark, root)
    users = _mature(spark, root, days).select("user_id", "payer", "first_day")
    act = days.select("user_id", "day").join(users, "user_id").withColumn(
        "age", F.datediff("day", "first_day")
    ).where(F.col("age").between(0, WINDOW_DAYS - 1)).groupBy("payer", "age").agg(
        F.count(F.lit(1)).alias("active")
    )
    sizes = users.groupBy("payer").agg(F.count(F.lit(1)).alias("users"))
    grid = sizes.select("payer", "users", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_DAYS - 1))).alias("age"))
    df = grid.join(act, ["payer", "age"], "left")
    return df.select(
        "payer", F.col("age").cast("int").alias("age"), "users",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        ratio(F.coalesce("active", F.lit(0)), F.col("users")).alias("retention"),
    )


# ---------------------------------------------------------------- product metrics


def active_users(spark: SparkSession, root: str) -> DataFrame:
    visits = read_table(spark, root, "site_visits")
    ud = session.written(visits.select("user_id", F.to_date("session_start").alias("day")).distinct(), "active_users")
    daily = ud.groupBy("day").agg(F.count(F.lit(1)).alias("dau"))
    weekly = ud.groupBy(dates.week_start("day").alias("_w")).agg(F.count_distinct("user_id").alias("wau"))
    monthly = ud.groupBy(dates.month_start("day").alias("_m")).agg(F.count_distinct("user_id").alias("mau"))
    df = daily.withColumns({"_w": dates.week_start("day"), "_m": dates.month_start("day")})
    df = df.join(weekly, "_w").join(monthly, "_m")
    return df.select("day", "dau", "wau", "mau", ratio("dau", "mau").alias("sticky"))


def approx_daily_users(spark: SparkSession, root: str) -> DataFrame:
    v = read_table(spark, root, "site_visits").select("user_id", F.to_date("session_start").alias("day"))
    daily = v.groupBy(F.col("day").alias("period")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", 0.005).alias("approx_users"),
    ).withColumn("grain", F.lit("day"))
    monthly = v.groupBy(dates.month_start("day").alias("period")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.approx_count_distinct("user_id", 0.005).alias("approx_users"),
    ).withColumn("grain", F.lit("month"))
    return daily.unionByName(monthly).select("grain", "period", "sessions", "approx_users")


def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users at each step: a first visit, a second within two weeks of it, then an order in the same two weeks."""
    # Spark keeps only each user's first two sessions before it shuffles them
    turn = F.row_number().over(Window.partitionBy("user_id").orderBy("session_start"))
    early = sessions(spark, root).select("user_id", "session_start", turn.alias("turn")).where("turn <= 2")
    nth = lambda n: F.max(F.when(F.col("turn") == n, F.col("session_start")))
    limit = F.col("first_ts") + F.expr(f"interval {WINDOW_DAYS} days")
    users = early.groupBy("user_id").agg(nth(1).alias("first_ts"), nth(2).alias("second_ts")).select(
        "user_id", limit.alias("limit"), F.when(F.col("second_ts") <= limit, F.col("second_ts")).alias("repeat_ts")
    )
    bought = (F.col("ordered_at") > F.col("repeat_ts")) & (F.col("ordered_at") <= F.col("limit"))
    steps = users.join(paid_orders(spark, root).select("user_id", "ordered_at"), "user_id", "left").groupBy(
        "user_id", "repeat_ts"
    ).agg(F.coalesce(F.bool_or(bought), F.lit(False)).alias("bought"))
    counts = steps.agg(
        F.count(F.lit(1)).alias("visited"), F.count("repeat_ts").alias("returned"), F.count_if("bought").alias("ordered")
    ).select(F.expr("stack(3, 1, 'first_visit', visited, 2, 'repeat_visit', returned, 3, 'order', ordered) as (step, step_name, n)"))
    w = Window.orderBy("step")  # three rows
    return counts.select(
        "step", "step_name", F.col("n").alias("users"),
        F.coalesce(ratio(F.col("n"), F.lag("n").over(w)), F.when(F.col("step") == 1, F.lit(1.0))).alias("step_conversion"),
        ratio(F.col("n"), F.first("n").over(w.rowsBetween(Window.unboundedPreceding, 0))).alias("overall_conversion"),
    )


def session_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    s = sessions(spark, root).withColumn("device", F.coalesce("device", F.lit("unknown")))
    d = F.when(F.col("valid"), F.col("duration_s"))
    return s.groupBy("device").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.avg(d).alias("mean_s"),
        quantiles.exact(d, 0.5).alias("median_s"),
        quantiles.exact(d, 0.95).alias("p95_s"),
    )


# ---------------------------------------------------------------- e-commerce


def ecommerce_kpis(spark: SparkSession, root: str) -> DataFrame:
    g = paid_orders(spark, root).groupBy(dates.month_start(F.to_date("ordered_at")).alias("month")).agg(
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
    )
    return g.select(
        "month", "revenue", "orders", "buyers",
        ratio("revenue", "orders").alias("aov"),
        ratio("orders", "buyers").alias("orders_per_buyer"),
        ratio("revenue", "buyers").alias("revenue_per_buyer"),
    )


def _orders_with_channel(spark: SparkSession, root: str) -> DataFrame:
    chan = profiles(spark, root).select("user_id", "channel")
    return paid_orders(spark, root).join(chan, "user_id", "left").withColumn(
        "channel", F.coalesce("channel", F.lit("unknown"))
    )


def kpi_mart(spark: SparkSession, root: str) -> DataFrame:
    o = _orders_with_channel(spark, root).withColumn("month", dates.month_start(F.to_date("ordered_at")))
    g = o.groupingSets([["month", "channel"], ["month"], ["channel"], []], "month", "channel").agg(
        F.grouping_id().cast("int").alias("level"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("user_id").alias("buyers"),
    )
    return g.select("level", "month", "channel", "revenue", "orders", "buyers",
                    ratio("revenue", "orders").alias("aov"))


def revenue_time_series(spark: SparkSession, root: str) -> DataFrame:
    o = _orders_with_channel(spark, root).withColumn("day", F.to_date("ordered_at"))
    daily = o.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    chans = daily.select("channel").distinct()
    grid = chans.crossJoin(F.broadcast(span)).select(  # one row of bounds
        "channel", F.explode(F.sequence("lo", "hi")).alias("day")
    )
    df = grid.join(daily, ["day", "channel"], "left").select(
        "day", "channel",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )
    w = Window.partitionBy("channel").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn("running_revenue", F.sum("revenue").over(w))


def channel_effectiveness(spark: SparkSession, root: str) -> DataFrame:
    prof = profiles(spark, root)
    rev = paid_orders(spark, root).groupBy("user_id").agg(F.sum("revenue").alias("_rev"))
    users = prof.join(rev, "user_id", "left").groupBy("channel").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if("payer").alias("payers"),
        F.coalesce(F.sum("_rev"), F.lit(0.0)).alias("revenue"),
    )
    spend = costs(spark, root).groupBy("channel").agg(F.sum("costs").alias("spend"))
    df = users.join(spend, "channel", "full").select(
        "channel",
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("payers", F.lit(0)).cast("long").alias("payers"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
    ).withColumns({
        "conversion": ratio("payers", "users"),
        "cac": ratio("spend", "users"),
        "roi": ratio(F.col("revenue") - F.col("spend"), F.col("spend")),
    })
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last("roi")))
    return df.withColumn("roi_rank", F.when(F.col("roi").isNotNull(), rank).cast("int")).select(
        "channel", "users", "payers", "conversion", "revenue", "spend", "cac", "roi", "roi_rank"
    )


def cost_dynamics(spark: SparkSession, root: str) -> DataFrame:
    c = costs(spark, root).withColumn("week_start", dates.week_start("day"))
    weekly = c.groupBy("channel", "week_start").agg(
        F.sum("costs").alias("spend"), F.count_distinct("campaign_id").alias("campaigns")
    )
    span = c.agg(dates.week_start(F.min("day")).alias("lo"), dates.week_start(F.max("day")).alias("hi"))
    chans = c.select("channel").distinct()
    grid = chans.crossJoin(F.broadcast(span)).select(  # one row of bounds
        "channel", F.explode(F.sequence("lo", "hi", F.expr("interval 7 days"))).alias("week_start")
    )
    df = grid.join(weekly, ["channel", "week_start"], "left").select(
        "channel", "week_start",
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
        F.coalesce("campaigns", F.lit(0)).cast("long").alias("campaigns"),
    )
    prev = F.lag("spend").over(Window.partitionBy("channel").orderBy("week_start"))
    return df.withColumn("change", ratio(F.col("spend"), prev) - 1)


# ---------------------------------------------------------------- loads and dashboard


def marketing_load(spark: SparkSession, root: str) -> DataFrame:
    """Write clean sessions (invalid ones also quarantined), current orders and daily costs."""
    s = sessions(spark, root)
    out = session.fresh_dir(spark, "marketing_load")
    s.write.mode("overwrite").parquet(f"{out}/sessions")
    s = spark.read.schema(s.schema).parquet(f"{out}/sessions")
    s.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine_sessions")
    current_orders(read_table(spark, root, "web_orders")).write.mode("overwrite").parquet(f"{out}/orders")
    costs(spark, root).write.mode("overwrite").parquet(f"{out}/costs")
    return s


def orders_change_merge(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the order change feed into the current-orders table by order_id."""
    table = f"{session.fresh_dir(spark, 'orders_change_merge')}/orders"
    apply_order_changes(spark, table, read_table(spark, root, "web_orders"))
    return tables.read_latest(spark, table).drop("seen_updates")


def apply_order_changes(spark: SparkSession, table: str, changes: DataFrame) -> int:
    """Merge a batch of order versions into the current-orders table.

    The batch's versions are pooled with the table's current version of
    the same orders and the latest one wins, so an older version never
    replaces a newer one and re-applying a batch changes nothing.  The
    table keeps the distinct update times seen per order (a few per
    order), so the version count stays exact across batches.
    """
    batch = changes.select(
        "order_id", "user_id", "ordered_at", "revenue", F.lower(F.trim("status")).alias("status"),
        "updated_at", F.array("updated_at").alias("seen_updates"),
    )
    current = tables.read_touched(spark, table, batch, ["order_id"])
    if current is not None:
        touched = current.join(batch.select("order_id").distinct(), "order_id", "left_semi")
        batch = batch.unionByName(touched.select(*batch.columns))
    g = batch.groupBy("order_id").agg(
        F.max(F.struct("updated_at", "revenue", "status", "user_id", "ordered_at")).alias("_v"),
        F.array_distinct(F.flatten(F.collect_list("seen_updates"))).alias("seen_updates"),
    )
    merged = g.select(
        "order_id", "_v.user_id", "_v.ordered_at", "_v.revenue", "_v.status", "_v.updated_at",
        F.size(F.array_compact("seen_updates")).cast("long").alias("versions"),
        F.when((F.col("_v.status") == "paid") & F.col("_v.revenue").isNotNull(), F.col("_v.revenue"))
        .otherwise(F.lit(0.0)).alias("paid_revenue"),
        F.array_sort(F.array_compact("seen_updates")).alias("seen_updates"),
    )
    return tables.upsert(spark, table, merged, ["order_id"])


def marketing_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Daily dashboard per channel, written partitioned by month."""
    sess = session.written(sessions(spark, root), "sessions")
    out = session.fresh_dir(spark, "marketing_dashboard")
    sess.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out}/quarantine_sessions")
    paid = paid_orders(spark, root)
    days = session.written(visitor_days(sess), "visitor_days")
    prof = profiles_from(days, paid, channel_day_costs(spark, root)).select("user_id", "first_day", "channel")
    prof = session.written(prof, "profiles")  # three measures need it
    chan = prof.select("user_id", "channel")
    new = prof.groupBy(F.col("first_day").alias("day"), "channel").agg(F.count(F.lit(1)).alias("new_users"))
    active = days.join(chan, "user_id").groupBy("day", "channel").agg(F.count(F.lit(1)).alias("active_users"))
    orders = paid.join(chan, "user_id", "left").withColumn(
        "channel", F.coalesce("channel", F.lit("unknown"))
    ).groupBy(F.to_date("ordered_at").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    spend = channel_day_costs(spark, root)
    df = new.join(active, ["day", "channel"], "full").join(orders, ["day", "channel"], "full").join(
        spend, ["day", "channel"], "full"
    ).select(
        "day", "channel",
        F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"),
        F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("spend", F.lit(0.0)).alias("spend"),
    ).where(
        (F.col("new_users") != 0) | (F.col("active_users") != 0) | (F.col("orders") != 0)
        | (F.col("revenue") != 0) | (F.col("spend") != 0)
    )
    df.withColumn("month", dates.month_start("day")).write.mode("overwrite").partitionBy("month").parquet(
        f"{out}/dashboard"
    )
    return spark.read.parquet(f"{out}/dashboard").select(
        "day", "channel", "new_users", "active_users", "orders", "revenue", "spend"
    )


def session_depth_by_channel(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Sessions per user in the first ``days`` days, by acquisition channel and device."""
    daily = written_days(spark, root)
    user = Window.partitionBy("user_id")
    early = daily.withColumns({"start": F.min("start").over(user), "first_day": F.min("day").over(user)}).where(
        F.col("day") < F.date_add("first_day", days)
    )
    label = lambda name: F.coalesce(F.first(f"start.{name}"), F.lit("unknown")).alias(name)
    users = early.groupBy("user_id", "first_day").agg(label("channel"), label("device"), F.sum("sessions").alias("depth"))
    users = users.crossJoin(F.broadcast(as_of(daily)))  # one row
    return users.where(F.col("first_day") <= F.date_sub("as_of", days - 1)).groupBy("channel", "device").agg(
        F.count(F.lit(1)).alias("users"), F.sum("depth").alias("sessions"),
        F.avg("depth").alias("sessions_per_user"), quantiles.exact("depth", 0.5).alias("median_sessions"),
    )


def session_duration_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per device and length; each bin is twice as wide as the one before."""
    seconds = F.col("duration_s")
    valid = sessions(spark, root).where("valid").select(
        F.coalesce("device", F.lit("unknown")).alias("device"),
        # the number of binary digits of the length
        F.when(seconds < 1, 0).otherwise(F.length(F.bin(seconds))).alias("bin"),
    )
    counts = valid.groupBy("device", "bin").agg(F.count(F.lit(1)).alias("n"))
    highest = counts.agg(F.max("bin").alias("highest"))  # one row
    grid = counts.groupBy("device").agg(F.sum("n").alias("total")).crossJoin(F.broadcast(highest)).select(
        "device", "total", F.explode(F.sequence(F.lit(0), "highest")).alias("bin")
    )
    n, low = F.coalesce("n", F.lit(0)), F.expr("shiftleft(1L, bin - 1)")
    return grid.join(counts, ["device", "bin"], "left").select(
        "device", "bin", F.when(F.col("bin") == 0, 0).otherwise(low).cast("long").alias("bin_low"),
        F.when(F.col("bin") == 0, 1).otherwise(2 * low).cast("long").alias("bin_high"),
        n.cast("long").alias("sessions"), (n / F.col("total")).alias("share"),
    )


def channel_payback_curve(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, the share of monthly cohorts that have paid back their advertising by each month of age."""
    cohorts = cohort_roi(spark, root).where("spend > 0")
    back = F.col("payback_age").isNotNull() & (F.col("payback_age") <= F.col("age"))
    found = cohorts.groupBy("channel", "age").agg(F.count("*").alias("cohorts"), F.count_if(back).alias("paid_back"))
    return found.withColumn("share", F.col("paid_back") / F.col("cohorts"))


def spend_response_scatter(spark: SparkSession, root: str) -> DataFrame:
    """Daily advertising spend and new users per channel, with the line fitted through them."""
    new = profiles(spark, root).groupBy("channel", F.col("first_day").alias("day")).agg(F.count("*").alias("new_users"))
    points = channel_day_costs(spark, root).join(new, ["channel", "day"], "left").withColumn(
        "new_users", F.coalesce("new_users", F.lit(0)).cast("long")
    )
    x, y, channel = F.col("spend"), F.col("new_users").cast("double"), Window.partitionBy("channel")
    spread_x, spread_y, both = (f.over(channel) for f in (F.var_pop(x), F.var_pop(y), F.covar_pop(x, y)))
    # a constant column may show a tiny variance from rounding
    varies = F.min(x).over(channel) < F.max(x).over(channel)
    answers = F.min(y).over(channel) < F.max(y).over(channel)
    slope = both / spread_x
    return points.select(
        "channel", "day", "spend", "new_users",
        F.when(varies & answers, both / F.sqrt(spread_x * spread_y)).alias("correlation"),
        F.when(varies, slope).alias("slope"),
        F.when(varies, F.avg(y).over(channel) - slope * F.avg(x).over(channel)).alias("intercept"),
    )


def robot_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Per channel, how much of its traffic automated visitors made up; sessions without them are written as a table.

    A robot has at least 100 valid sessions with a median length below 10 seconds.
    """
    out = session.fresh_dir(spark, "robot_traffic")
    sess = session.written(sessions(spark, root), "sessions").withColumn("channel", F.coalesce("channel", F.lit("unknown")))
    valid = F.when(F.col("valid"), F.col("duration_s"))
    # lengths are whole seconds, so a few counts tell on which side of the limit the median lies
    short, long = F.when(valid < 10, valid), F.when(valid >= 10, valid)
    users = sess.groupBy("user_id").agg(
        F.count(valid).alias("n"), F.count(short).alias("short"), F.max(short).alias("last"), F.min(long).alias("next")
    )
    half = 2 * F.col("short") == F.col("n")  # the median lies between the two middle lengths
    below = (2 * F.col("short") > F.col("n")) | (half & (F.col("last") + F.col("next") < 2 * 10))
    users.where((F.col("n") >= 100) & below).select("user_id").write.parquet(f"{out}/robots")
    robots = spark.read.parquet(f"{out}/robots").withColumn("robot", F.lit(True))
    marked = sess.join(robots, "user_id", "left").withColumn("robot", F.coalesce("robot", F.lit(False)))
    marked.where(~F.col("robot")).drop("robot").write.parquet(f"{out}/sessions")
    found = quantiles.summarise(
        marked, ["channel"], write_bounds=True,
        sessions=F.count("*"),
        robot_sessions=F.count_if("robot"),
        robot_share=F.count_if("robot") / F.count("*"),
        median_s=(valid, 0.5),
        human_median_s=(F.when(~F.col("robot"), valid), 0.5),
    )
    return found


def buyer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Buyers scored from 1 to 5 by how recently, how often and for how much they buy; written as a table."""
    buyers = session.written(paid_orders(spark, root).groupBy("user_id").agg(
        F.to_date(F.max("ordered_at")).alias("last_order"), F.count("*").alias("orders"), F.round(F.sum("revenue"), 2).alias("revenue"),
    ), "buyers")
    total = buyers.agg(F.count("*").alias("buyers"))
    scored = buyers
    for column, score in (("last_order", "recency_score"), ("orders", "frequency_score"), ("revenue", "revenue_score")):
        worse = ranks.running_total(buyers.groupBy(column).agg(F.count("*").alias("n")), column, "n", "worse")
        points = (1 + F.floor(5 * F.col("worse") / F.col("buyers"))).cast("int").alias(score)
        scored = scored.join(worse.crossJoin(F.broadcast(total)).select(column, points), column)
    names = ["user_id", "last_order", "orders", "revenue", "recency_score", "frequency_score", "revenue_score"]
    return session.written(scored.select(names), "buyer_segments")


QUERIES = [
    "channel_payback_curve", "spend_response_scatter", "robot_traffic", "buyer_segments",
    "marketing_load", "orders_change_merge", "user_profiles", "channel_cac", "cohort_ltv",
    "cohort_roi", "retention", "roi_dynamics", "payer_conversion_by_dimension",
    "ltv_roi_by_dimension", "retention_by_payer", "active_users", "approx_daily_users",
    "conversion_funnel", "session_duration_stats", "ecommerce_kpis", "kpi_mart",
    "revenue_time_series", "channel_effectiveness", "cost_dynamics", "marketing_dashboard",
    "session_depth_by_channel",
    "session_duration_histogram",
]
