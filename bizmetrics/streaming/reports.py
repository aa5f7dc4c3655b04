"""Streaming reports as callable jobs: run the stream over a folder, return its table.

Each call uses a fresh output and checkpoint folder under the shared work
folder, processes every file present and returns the table it wrote.
Functions take ``(spark, root)``, where ``root`` is the folder the feed's
Parquet files arrive in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources import table_path
from . import jobs


def streaming_purchase_alerts(spark: SparkSession, root: str) -> DataFrame:
    base = session.fresh_dir(spark, "purchase_alerts")
    jobs.run_purchase_alerts(spark, root, table_path(root, "game_items"), f"{base}/alerts", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/alerts")


def visits_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    base = session.fresh_dir(spark, "visits_ingest")
    jobs.run_visits_ingest(spark, root, f"{base}/sessions", f"{base}/checkpoint")
    return jobs.read_sessions(spark, f"{base}/sessions")


def streaming_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    base = session.fresh_dir(spark, "daily_active_users")
    jobs.run_daily_active_users(spark, root, f"{base}/daily", f"{base}/checkpoint")
    return spark.read.parquet(f"{base}/daily").select("day", "dau", "sessions")


def live_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    base = session.fresh_dir(spark, "live_hourly_revenue")
    jobs.run_live_hourly_revenue(spark, root, f"{base}/hourly", f"{base}/checkpoint")
    return read_hourly(spark, f"{base}/hourly")


def read_hourly(spark: SparkSession, path: str) -> DataFrame:
    """Hours that hold paid orders in the current state."""
    return spark.read.parquet(path).where(F.col("orders") > 0).select("hour", "orders", "revenue")


QUERIES = [
    "streaming_purchase_alerts", "visits_stream_ingest", "streaming_daily_active_users",
    "live_hourly_revenue",
]
