"""Structured Streaming jobs over the raw feeds.

Each job reads a folder of arriving Parquet files as a stream (a glob
picks the feed's files), keeps its progress and operator state in a
checkpoint folder and writes a table that readers query at any time.
Every sink is replay-safe: Spark's file sink commits each micro-batch
exactly once, and ``foreachBatch`` sinks either replace rows by key with
full state values or overwrite a folder named after the batch id, so a
batch re-run after a failure rewrites the same result.

All jobs run with ``availableNow`` by default, which processes what has
arrived and stops; a scheduler restarts them with the same checkpoint to
continue where they left off.  Pass ``trigger={"processingTime": ...}``
to run continuously instead.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates, text
from ..sources import SCHEMAS

EXTREME_AMOUNT = 100000.0


def read_feed(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` arriving in ``folder``.

    Files and folders of part files count alike if their name starts with the
    table's and ends in ``.parquet``.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{table}*.parquet")


def _run(writer, trigger: dict | None, name: str):
    writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    if not trigger or trigger.get("availableNow"):
        query.awaitTermination()
        if query.exception():
            raise query.exception()
    return query


def _store_by_day(spark: SparkSession, rows: DataFrame, path: str, batch_id: int) -> list[date]:
    """Add one micro-batch's rows to ``path``, in a folder for each day; returns the days.

    The batch is written once as it comes and dealt over the days from there,
    so that it is computed only once and a large day is split over as many
    tasks as its size needs.  A repeated batch replaces its own folders.
    """
    staged = f"{path}_staged/batch={batch_id}"
    rows.write.mode("overwrite").parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged).withColumn("batch", F.lit(batch_id))
    (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "batch").parquet(path))
    return [r.day for r in rows.select("day").distinct().collect()]


def _read_days(spark: SparkSession, path: str, days: list[date], schema: str) -> DataFrame:
    """Rows of the given days from all batches; the folders of other days are not listed or read."""
    reader = spark.read.option("basePath", path).schema(f"{schema}, day date, batch bigint")
    return reader.parquet(*(f"{path}/day={day}" for day in days))


def _replace_days(df: DataFrame, path: str) -> None:
    """Write ``df``, a few rows for each day, in place of the same days in ``path``."""
    (df.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


# ---------------------------------------------------------------- purchase alerts


def purchase_alert_rows(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Alert rows for suspicious purchases: first matching reason wins."""
    known = items.select("item_code", F.lit(True).alias("_known"))
    df = purchases.join(known, "item_code", "left")
    amt = F.col("amount")
    reason = (
        F.when(amt.isNull(), "missing")
        .when(amt <= 0, "non_positive")
        .when(amt > EXTREME_AMOUNT, "extreme")
        .when(F.col("_known").isNull(), "unknown_item")
    )
    return df.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "transaction_id", "player_id", "item_code", "amount", "reason"
    )


def run_purchase_alerts(spark: SparkSession, source: str, items_path: str, out: str,
                        checkpoint: str, trigger: dict | None = None, files_per_batch: int | None = None):
    """Append one alert per suspicious purchase to ``out`` (exactly once via the file sink)."""
    items = spark.read.schema(SCHEMAS["game_items"]).parquet(items_path)
    alerts = purchase_alert_rows(read_feed(spark, source, "item_purchases", files_per_batch), items)
    writer = alerts.writeStream.format("parquet").option("path", out).option(
        "checkpointLocation", checkpoint).outputMode("append")
    return _run(writer, trigger, "purchase_alerts")


# ---------------------------------------------------------------- sessions


#: How copies of a session are merged.  Merging merged rows again gives the same.
_SESSION = {"session_end": F.max, "region": F.max, "device": F.max, "channel": F.max, "first_received_at": F.min, "copies": F.sum}


def merge_sessions(rows: DataFrame) -> DataFrame:
    """One row for each user and start; ``rows`` are copies or already merged."""
    merged = [merge(name).alias(name) for name, merge in _SESSION.items()]
    return rows.groupBy("user_id", "session_start").agg(*merged)


def run_visits_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                      trigger: dict | None = None, files_per_batch: int | None = None):
    """Add each batch's merged sessions to ``table``, which ``read_sessions`` reads.

    Batches are merged only when they are read, so the job keeps no state and
    takes sessions of any age in any order.  Each batch goes to a folder of its
    own.  Nothing that is already there is rewritten, so a write that dies
    halfway loses nothing, and the restarted batch replaces its own folder.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        merge_sessions(batch).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")

    visits = read_feed(spark, source, "site_visits", files_per_batch)
    visits = visits.withColumns({c: text.label(c) for c in ("region", "device", "channel")})
    visits = visits.withColumns({"first_received_at": F.col("received_at"), "copies": F.lit(1).cast("long")})
    writer = visits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append)
    return _run(writer, trigger, "visits_ingest")


def read_sessions(spark: SparkSession, table: str) -> DataFrame:
    """All sessions that ``run_visits_ingest`` has taken in, each merged from the batches that held it."""
    schema = (
        "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, region string, device string, "
        "channel string, first_received_at timestamp_ntz, copies bigint"
    )
    return merge_sessions(spark.read.schema(schema).parquet(table))


# ---------------------------------------------------------------- daily active users


def run_daily_active_users(spark: SparkSession, source: str, table: str, checkpoint: str,
                           trigger: dict | None = None, files_per_batch: int | None = None):
    """Keep ``table`` (day, dau, sessions) current as sessions arrive, however late.

    Each batch's distinct sessions are kept by day beside ``table``.  Then the
    days that the batch touches are counted anew from all their sessions; other
    days are not read.
    """
    stored = f"{table}_sessions"

    def update(batch: DataFrame, batch_id: int) -> None:
        sessions = batch.distinct().withColumn("day", F.to_date("session_start")).where("day is not null")
        days = _store_by_day(spark, sessions, stored, batch_id)
        if not days:
            return
        seen = _read_days(spark, stored, days, "user_id bigint, session_start timestamp_ntz")
        users = seen.groupBy("day", "user_id").agg(F.count_distinct("session_start").alias("sessions"))
        daily = users.groupBy("day").agg(F.count("*").alias("dau"), F.sum("sessions").alias("sessions"))
        _replace_days(daily, table)

    visits = read_feed(spark, source, "site_visits", files_per_batch).select("user_id", "session_start")
    writer = visits.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return _run(writer, trigger, "daily_active_users")


# ---------------------------------------------------------------- live hourly revenue

#: An order's version, with its parts in the order in which versions are compared.
_VERSION = "updated_at: timestamp_ntz, revenue: double, status: string, user_id: bigint, ordered_at: timestamp_ntz"


def hourly_revenue(versions: DataFrame) -> DataFrame:
    """``day, hour, orders, revenue`` of the paid orders among ``day, order_id, version``.

    Only an order's latest version counts, and only if it was ordered on that
    day.  A day whose orders have all left it keeps an hour with no orders.
    """
    latest = versions.groupBy("day", "order_id").agg(F.max("version").alias("v")).select("day", "v.*")
    here = F.to_date("ordered_at") == F.col("day")
    paid = here & (F.col("status") == "paid") & F.col("revenue").isNotNull()
    hour = F.when(here, dates.hour_start("ordered_at")).otherwise(F.col("day").cast("timestamp_ntz"))
    return latest.groupBy("day", hour.alias("hour")).agg(
        F.count_if(paid).alias("orders"), F.coalesce(F.sum(F.when(paid, F.col("revenue"))), F.lit(0.0)).alias("revenue")
    )


def run_live_hourly_revenue(spark: SparkSession, source: str, table: str, checkpoint: str,
                            trigger: dict | None = None, files_per_batch: int | None = None):
    """Keep ``table`` (hour, orders, revenue) equal to the paid current versions.

    Streaming state holds each order's latest version and the days that it was
    ever placed on.  A changed order is stored with all these days, so that a
    day which it has left learns of it.  Then the days that the batch touches
    are summed anew; other days are not read.
    """
    stored = f"{table}_versions"
    names = [part.split(":")[0] for part in _VERSION.split(", ")]
    orders = read_feed(spark, source, "web_orders", files_per_batch).withColumn("status", F.lower(F.trim("status")))
    latest = orders.select("order_id", F.struct(*names).alias("version")).groupBy("order_id").agg(
        F.max("version").alias("version"), F.collect_set(F.to_date("version.ordered_at")).alias("days")
    )

    def update(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select("order_id", "version", F.explode("days").alias("day"))
        days = _store_by_day(spark, changed, stored, batch_id)
        if days:
            versions = _read_days(spark, stored, days, f"order_id bigint, version struct<{_VERSION}>")
            _replace_days(hourly_revenue(versions), table)

    writer = latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(update)
    return _run(writer, trigger, "live_hourly_revenue")
