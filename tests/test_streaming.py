"""Streaming jobs: restart and replay give the same table as one batch computation.

Each feed is split into files in arrival order.  The job first sees half
of them, stops, and is restarted with the same checkpoint after the rest
arrive; one committed batch is then replayed.  The final table must equal
the same computation on the whole table.
"""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from bizmetrics.plans import game, marketing
from bizmetrics.sources import SCHEMAS
from bizmetrics.streaming import jobs, reports

PARTS = 4


def split_feed(src_root: str, table: str, order: str, dst: str, direction: str = "ascending") -> list[str]:
    data = pq.read_table(os.path.join(src_root, f"{table}.parquet"))
    data = data.take(pc.sort_indices(data, sort_keys=[(order, direction)]))
    step = -(-data.num_rows // PARTS)
    paths = []
    for i in range(PARTS):
        path = os.path.join(dst, f"{table}_{i:03d}.parquet.staged")
        pq.write_table(data.slice(i * step, step), path)
        paths.append(path)
    return paths


def arrive(paths):
    for p in paths:
        os.replace(p, p[: -len(".staged")])


def forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit marker so the next start re-runs that batch."""
    commits = os.path.join(checkpoint, "commits")
    last = max((f for f in os.listdir(commits) if f.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    # the local file system keeps a checksum file beside each marker
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def feed_root(tables_root):
    return os.path.join(tables_root, "sf0.01")


def run_twice(run, paths):
    arrive(paths[: PARTS // 2])
    run()
    arrive(paths[PARTS // 2:])
    run()


@pytest.mark.parametrize("direction", ["ascending", "descending"])
def test_visits_ingest_restart_and_replay(spark, feed_root, scratch_dir, direction):
    """A backlog that is read newest first gives the same sessions, too."""
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    paths = split_feed(feed_root, "site_visits", "received_at", src, direction)
    table, ck = os.path.join(scratch_dir, "sessions"), os.path.join(scratch_dir, "ck")

    def run():
        jobs.run_visits_ingest(spark, src, table, ck, files_per_batch=1)

    run_twice(run, paths)
    forget_last_commit(ck)
    run()
    cols = ["user_id", "session_start", "session_end", "region", "device", "channel", "first_received_at", "copies"]
    visits = spark.read.schema(SCHEMAS["site_visits"]).parquet(os.path.join(feed_root, "site_visits.parquet"))
    want = marketing.normalise_visits(visits).groupBy("user_id", "session_start").agg(
        F.max("session_end").alias("session_end"), F.max("region").alias("region"),
        F.max("device").alias("device"), F.max("channel").alias("channel"),
        F.min("received_at").alias("first_received_at"), F.count(F.lit(1)).alias("copies"),
    )
    assert rows(jobs.read_sessions(spark, table), cols) == rows(want, cols)

    # the last batch dies while it writes: its folder is half gone and the batch is not committed
    forget_last_commit(ck)
    last = max((f for f in os.listdir(table) if f.startswith("batch=")), key=lambda f: int(f[6:]))
    for name in os.listdir(os.path.join(table, last))[::2]:
        os.remove(os.path.join(table, last, name))
    run()
    assert rows(jobs.read_sessions(spark, table), cols) == rows(want, cols)


@pytest.mark.parametrize("name", reports.QUERIES)
def test_folder_tables_give_the_same_result(spark, feed_root, scratch_dir, name):
    """Tables stored as folders of part files stream like single files."""
    for table in ("site_visits", "web_orders", "item_purchases", "game_items"):
        parts = spark.read.parquet(os.path.join(feed_root, f"{table}.parquet")).repartition(3)
        parts.write.parquet(os.path.join(scratch_dir, f"{table}.parquet"))
    query = getattr(reports, name)
    one, many = query(spark, feed_root), query(spark, scratch_dir)
    assert one.count() == many.count() > 0
    keys = [c for c, kind in one.dtypes if kind != "double"]
    assert one.select(keys).exceptAll(many.select(keys)).isEmpty()


@pytest.mark.parametrize("direction", ["ascending", "descending"])
def test_daily_active_users_restart(spark, feed_root, scratch_dir, direction):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    paths = split_feed(feed_root, "site_visits", "received_at", src, direction)
    table, ck = os.path.join(scratch_dir, "daily"), os.path.join(scratch_dir, "ck")
    run_twice(lambda: jobs.run_daily_active_users(spark, src, table, ck, files_per_batch=1), paths)
    visits = spark.read.parquet(os.path.join(feed_root, "site_visits.parquet"))
    want = visits.groupBy(F.to_date("session_start").alias("day")).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count_distinct("user_id", "session_start").alias("sessions"),
    )
    cols = ["day", "dau", "sessions"]
    assert rows(spark.read.parquet(table), cols) == rows(want, cols)


def test_live_hourly_revenue_restart_and_replay(spark, feed_root, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    paths = split_feed(feed_root, "web_orders", "updated_at", src)
    table, ck = os.path.join(scratch_dir, "hourly"), os.path.join(scratch_dir, "ck")

    def run():
        jobs.run_live_hourly_revenue(spark, src, table, ck, files_per_batch=1)

    run_twice(run, paths)
    forget_last_commit(ck)
    run()
    paid = marketing.paid_orders(spark, feed_root)
    want = paid.groupBy(F.date_trunc("hour", "ordered_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    got = {r.hour: (r.orders, r.revenue) for r in reports.read_hourly(spark, table).collect()}
    exp = {r.hour: (r.orders, r.revenue) for r in want.collect()}
    assert got.keys() == exp.keys()
    for h in exp:
        assert got[h][0] == exp[h][0] and got[h][1] == pytest.approx(exp[h][1], rel=1e-9)


def test_purchase_alerts_exactly_once(spark, feed_root, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    paths = split_feed(feed_root, "item_purchases", "transaction_id", src)
    out, ck = os.path.join(scratch_dir, "alerts"), os.path.join(scratch_dir, "ck")
    items = os.path.join(feed_root, "game_items.parquet")

    def run():
        jobs.run_purchase_alerts(spark, src, items, out, ck, files_per_batch=1)

    run_twice(run, paths)
    forget_last_commit(ck)
    run()
    got = spark.read.parquet(out)
    assert got.count() == got.select("transaction_id").distinct().count()
    purchases = spark.read.parquet(os.path.join(feed_root, "item_purchases.parquet"))
    want = jobs.purchase_alert_rows(purchases, game.read_table(spark, feed_root, "game_items"))
    cols = ["transaction_id", "reason"]
    assert rows(got, cols) == rows(want, cols)
