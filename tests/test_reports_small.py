"""Reports on small hand-made tables whose answers are known."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import DataFrameWriter

from bizmetrics.operators import tables as versioned
from bizmetrics.plans import funding, game, marketing
from bizmetrics.plans import property as prop
from bizmetrics.sources import SCHEMAS
from bizmetrics.streaming import jobs
from bizmetrics.streaming import reports as stream_reports
from tables import day, ts, write_tables


def test_payer_share_overall(spark, scratch_dir):
    gamers = [dict(player_id=i, nickname=f"p{i}", race="Elf", server="s1", registered_at=ts("2023-01-01"),
                   payer=int(i == 1)) for i in range(1, 5)]
    root = write_tables(spark, scratch_dir, {"gamers": gamers})
    rows = {r.level: r for r in game.payer_share(spark, root).collect()}
    assert rows[3].players == 4 and rows[3].payers == 1 and rows[3].payer_share == 0.25


def test_purchase_anomalies_fences_and_reasons(spark, scratch_dir):
    amounts = [None, 0.0, 1.0, 2.0, 3.0, 4.0, 100.0]
    purchases = [dict(transaction_id=i, player_id=1, item_code=7, purchase_date="2023-02-01", amount=a)
                 for i, a in enumerate(amounts)]
    root = write_tables(spark, scratch_dir, {"item_purchases": purchases})
    got = {r.transaction_id: (r.reason, r.fence_low, r.fence_high) for r in game.purchase_anomalies(spark, root).collect()}
    assert got == {0: ("missing", None, None), 1: ("non_positive", None, None), 6: ("high", -1.0, 7.0)}


def test_game_dates_in_both_formats(spark, scratch_dir):
    purchases = [
        dict(transaction_id=1, player_id=1, item_code=1, purchase_date="2023-02-01", purchase_time="10:00:00", amount=5.0),
        dict(transaction_id=2, player_id=1, item_code=1, purchase_date=" 03.02.2023", purchase_time="25:00:00", amount=5.0),
        dict(transaction_id=3, player_id=1, item_code=1, purchase_date="31.02.2023", amount=5.0),
        dict(transaction_id=4, player_id=1, item_code=1, purchase_date="soon", amount=5.0),
    ]
    root = write_tables(spark, scratch_dir, {"item_purchases": purchases})
    got = {r.transaction_id: (r.purchased_on, r.purchased_at) for r in game.game_db_load(spark, root).collect()}
    assert got == {1: (day("2023-02-01"), ts("2023-02-01 10:00:00")), 2: (day("2023-02-03"), None)}
    daily = game.game_daily_sales(spark, root).orderBy("day").collect()
    assert [(r.day, r.purchases) for r in daily] == [
        (day("2023-02-01"), 1), (day("2023-02-02"), 0), (day("2023-02-03"), 1)]


def test_funding_dynamics_fills_years_and_growth(spark, scratch_dir):
    companies = [dict(company_id=1, name="a", status="operating")]
    rounds = [dict(round_id=i, company_id=1, funded_at=day(d), round_type="seed", raised_amount=v,
                   pre_money_valuation=0.0)
              for i, (d, v) in enumerate([("2000-05-01", 100.0), ("2001-05-01", 150.0), ("2003-05-01", 60.0)])]
    # entered twice under a new id: counted once
    rounds.append(dict(round_id=99, company_id=1, funded_at=day("2003-05-01"), round_type="seed",
                       raised_amount=60.0, pre_money_valuation=0.0))
    root = write_tables(spark, scratch_dir, {"companies": companies, "funding_rounds": rounds})
    rows = funding.funding_dynamics(spark, root).orderBy("year").collect()
    assert [r.total for r in rows] == [100.0, 150.0, 0.0, 60.0]
    assert [r.growth for r in rows] == [None, 0.5, -1.0, None]
    assert [r.running_total for r in rows] == [100.0, 250.0, 250.0, 310.0]


def _sessions(user, starts, device="PC", channel="ads"):
    return [dict(user_id=user, region="R", device=device, channel=channel, session_start=ts(s),
                 session_end=ts(s), received_at=ts(s)) for s in starts]


def test_copies_of_a_session_merge_with_one_sort(spark, scratch_dir):
    start, other = ts("2019-05-01 10:00:00"), ts("2019-05-01 11:00:00")
    copy = lambda user, begun, end, **labels: dict(user_id=user, session_start=begun, session_end=end, received_at=other, **labels)
    visits = [copy(1, start, None, channel=" Ads", device="mac"), copy(1, start, start, channel=None, device="PC "), copy(1, other, start),
              copy(None, start, other, region="x"), copy(None, start, other, region="y"), copy(None, None, other), copy(None, None, None)]
    merged = marketing.sessions(spark, write_tables(spark, scratch_dir, {"site_visits": visits}))
    assert merged._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1
    found = {(r.user_id, r.session_start): (r.duration_s, r.region, r.device, r.channel, r.copies, r.valid) for r in merged.collect()}
    assert found == {
        (1, start): (0, None, "pc", "ads", 2, True), (1, other): (-3600, None, None, None, 1, False),
        (None, start): (3600, "y", None, None, 2, True), (None, None): (None, None, None, None, 2, False),
    }


def test_cohort_ltv_and_roi_payback(spark, scratch_dir):
    visits = _sessions(1, ["2019-01-10 10:00:00"]) + _sessions(2, ["2019-01-12 10:00:00"])
    visits += _sessions(3, ["2019-03-31 10:00:00"], channel="organic")  # sets as_of
    orders = [dict(order_id=i, user_id=1, ordered_at=ts(t), revenue=r, status="paid", updated_at=ts(t))
              for i, (t, r) in enumerate([("2019-01-20 00:00:00", 60.0), ("2019-03-05 00:00:00", 90.0)])]
    costs = [dict(campaign_id=1, day=day("2019-01-10"), channel=" ADS", costs=50.0),
             dict(campaign_id=1, day=day("2019-01-12"), channel="ads", costs=50.0)]
    root = write_tables(spark, scratch_dir, {"site_visits": visits, "web_orders": orders, "ad_costs": costs})
    roi = [r for r in marketing.cohort_roi(spark, root).orderBy("age").collect() if r.channel == "ads"]
    assert [r.age for r in roi] == [0, 1, 2]
    assert [r.spend for r in roi] == [100.0] * 3
    assert [r.ltv for r in roi] == [30.0, 30.0, 75.0]
    assert [r.roi for r in roi] == pytest.approx([-0.4, -0.4, 0.5])
    assert {r.payback_age for r in roi} == {2}


def test_dashboard_finds_first_visits_once(spark, scratch_dir, monkeypatch):
    visits = _sessions(1, ["2019-05-01 10:00:00", "2019-05-01 12:00:00", "2019-05-02 10:00:00"]) + _sessions(2, ["2019-05-02 10:00:00"], channel=None)
    visits += _sessions(None, ["2019-05-02 09:00:00"])  # new, but not known to be active
    order = lambda number, user: dict(order_id=number, user_id=user, ordered_at=ts("2019-05-02 11:00:00"), revenue=5.0, status="paid", updated_at=ts("2019-05-02 11:00:00"))
    costs = [dict(campaign_id=1, day=day("2019-05-03"), channel=" ADS", costs=7.0)]
    root = write_tables(spark, scratch_dir, {"site_visits": visits + visits[:2], "web_orders": [order(1, 1), order(2, 9), order(3, None)], "ad_costs": costs})
    plans, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *a, **b: plans.append(self._df._jdf.queryExecution().optimizedPlan().toString()) or write(self, *a, **b))
    found = sorted(tuple(r) for r in marketing.marketing_dashboard(spark, root).collect())
    assert found == [
        (day("2019-05-01"), "ads", 1, 1, 0, 0.0, 0.0), (day("2019-05-02"), "ads", 1, 1, 1, 5.0, 0.0),
        (day("2019-05-02"), "unknown", 1, 1, 2, 10.0, 0.0), (day("2019-05-03"), "ads", 0, 0, 0, 0.0, 7.0),
    ]
    assert sum(plan.count("min(start") for plan in plans) == 1


def test_conversion_funnel_needs_strict_order(spark, scratch_dir):
    visits = _sessions(1, ["2019-05-01 10:00:00", "2019-05-01 10:10:00"])
    visits += _sessions(2, ["2019-05-01 10:00:00", "2019-05-01 10:30:00"])
    orders = [dict(order_id=1, user_id=1, ordered_at=ts("2019-05-01 10:20:00"), revenue=5.0, status="paid",
                   updated_at=ts("2019-05-01 10:20:00")),
              dict(order_id=2, user_id=2, ordered_at=ts("2019-05-01 10:20:00"), revenue=5.0, status="paid",
                   updated_at=ts("2019-05-01 10:20:00"))]
    root = write_tables(spark, scratch_dir, {"site_visits": visits, "web_orders": orders})
    got = [r.users for r in marketing.conversion_funnel(spark, root).orderBy("step").collect()]
    assert got == [2, 2, 1]


def test_monthly_retention_skips_future_ages(spark, scratch_dir):
    visits = _sessions(1, ["2019-01-31 10:00:00", "2019-03-01 10:00:00"]) + _sessions(2, ["2019-01-05 10:00:00"])
    visits += _sessions(3, ["2019-03-31 23:00:00"])
    root = write_tables(spark, scratch_dir, {"site_visits": visits})
    rows = [r for r in marketing.retention(spark, root).orderBy("age").collect() if str(r.cohort) == "2019-01-01"]
    assert [r.retention for r in rows] == [1.0, 0.0, 0.5]


def test_order_feed_applied_twice_or_reordered_gives_same_table(spark, scratch_dir):
    feed = [
        dict(order_id=1, user_id=1, ordered_at=ts("2019-05-01 10:00:00"), revenue=5.0, status="paid",
             updated_at=ts("2019-05-01 10:00:00")),
        dict(order_id=1, user_id=1, ordered_at=ts("2019-05-01 10:00:00"), revenue=5.0, status=" Refunded",
             updated_at=ts("2019-05-03 10:00:00")),
        dict(order_id=2, user_id=2, ordered_at=ts("2019-05-02 10:00:00"), revenue=None, status="paid",
             updated_at=ts("2019-05-02 10:00:00")),
        dict(order_id=2, user_id=2, ordered_at=ts("2019-05-02 10:00:00"), revenue=7.0, status="paid",
             updated_at=ts("2019-05-02 10:00:00")),
    ]
    root = write_tables(spark, os.path.join(scratch_dir, "raw"), {"web_orders": feed})
    orders = spark.read.parquet(os.path.join(root, "web_orders.parquet"))
    table = os.path.join(scratch_dir, "current")
    marketing.apply_order_changes(spark, table, orders.where("updated_at > '2019-05-02 12:00:00'"))
    marketing.apply_order_changes(spark, table, orders)
    marketing.apply_order_changes(spark, table, orders)
    got = {r.order_id: (r.status, r.revenue, r.versions, r.paid_revenue)
           for r in versioned.read_latest(spark, table).collect()}
    assert got == {1: ("refunded", 5.0, 2, 0.0), 2: ("paid", 7.0, 1, 7.0)}


def test_locality_spellings_collapse(spark, scratch_dir):
    # made-up spellings of one settlement: case, spaces, ё/е, decomposed ё, settlement kinds
    names = ["посёлок Ёлкино", "поселок  Елкино ", "ДЕРЕВНЯ ЕЛКИНО", "городской посёлок Елкино",
             "посе\u0308лок Е\u0308лкино", "поселок городского типа Елкино", "  ", None]
    flats = [dict(listing_id=i, total_images=1, last_price=1e6, total_area=50.0, first_day_exposition="2018-01-01T00:00:00",
                  rooms=1, floor=1, studio=False, open_plan=False, locality_name=n) for i, n in enumerate(names)]
    root = write_tables(spark, scratch_dir, {"flat_listings": flats})
    got = {r.raw_name: r.locality for r in prop.listing_normalize(spark, root).collect()}
    assert set(v for k, v in got.items() if k and k.strip()) == {"елкино"}
    assert got["  "] is None and got[None] is None


def test_listings_merge_twice_changes_nothing(spark, tables_root, scratch_dir):
    root = os.path.join(tables_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(root, "flat_listings.parquet"))
    table = os.path.join(scratch_dir, "listings")
    first, _ = prop.ingest_listings(raw.where("first_day_exposition < '2018-01-01'"))
    versioned.write_version(first, table, ["listing_id"])
    prop.merge_listings(spark, table, raw)
    once = sorted(map(tuple, versioned.read_latest(spark, table).select(*prop.CLEAN_COLUMNS).collect()), key=str)
    prop.merge_listings(spark, table, raw)
    twice = sorted(map(tuple, versioned.read_latest(spark, table).select(*prop.CLEAN_COLUMNS).collect()), key=str)
    assert once == twice
    assert len({r[0] for r in twice}) == len(twice)


def test_merge_rewrites_only_touched_buckets(spark, scratch_dir):
    table = os.path.join(scratch_dir, "merged")
    files = lambda: set(versioned.read_latest(spark, table).inputFiles())
    rows = lambda: {r.k: r.v for r in versioned.read_latest(spark, table).collect()}
    versioned.write_version(spark.range(200).selectExpr("id as k", "'old' as v"), table, ["k"])
    before, batch = files(), spark.createDataFrame([(7, "new"), (500, "new")], "k bigint, v string")
    versioned.upsert(spark, table, batch, ["k"])
    want = {k: "old" for k in range(200)} | {7: "new", 500: "new"}
    assert rows() == want and 0 < len(before - files()) <= len(before) / 4
    versioned.upsert(spark, table, batch, ["k"])
    assert rows() == want
    # a write that died before its commit leaves the table as it was
    os.makedirs(os.path.join(table, "version=4"))
    assert rows() == want
    versioned.upsert(spark, table, batch.limit(0), ["k"])
    assert rows() == want


def test_price_drivers_keep_a_factor_without_values(spark, scratch_dir):
    flats = [dict(listing_id=i, first_day_exposition="2018-01-01T00:00:00", floor=1, last_price=1e6 * i, total_area=10.0 * i,
                  rooms=i, open_plan=False, studio=False, total_images=0, locality_name="x", kitchen_area=None) for i in range(3, 8)]
    root = write_tables(spark, scratch_dir, {"flat_listings": flats})
    got = {r.factor: (r.pairs, r.correlation) for r in prop.price_drivers(spark, root).collect()}
    assert set(got) == set(prop.PRICE_FACTORS) and got["kitchen_area"] == (0, None)
    assert got["total_area"] == (5, pytest.approx(1.0))


def test_price_dynamics_compare_neighbouring_months(spark, scratch_dir):
    flat = dict(floor=1, total_area=10.0, rooms=1, open_plan=False, studio=False, total_images=0, locality_name="x")
    days = [("2018-01-05", 100.0), ("2018-01-09", 300.0), ("2018-02-01", 400.0), ("2018-04-01", 100.0)]
    flats = [dict(flat, listing_id=i, first_day_exposition=f"{d}T00:00:00", last_price=p) for i, (d, p) in enumerate(days)]
    root = write_tables(spark, scratch_dir, {"flat_listings": flats})
    got = [(str(r.month), r.listings, r.median_price_per_m2, r.change) for r in prop.listing_price_dynamics(spark, root).orderBy("month").collect()]
    assert got == [("2018-01-01", 2, 20.0, None), ("2018-02-01", 1, 40.0, 1.0), ("2018-04-01", 1, 10.0, None)]


def test_repeat_purchases_within_thirty_days(spark, scratch_dir):
    bought = [(1, "2023-02-01"), (1, "2023-02-01"), (2, "2023-02-01"), (2, "2023-03-03"), (3, "2023-02-01"), (3, "2023-03-04"), (4, "2023-03-20"), (5, "2023-03-25")]
    purchases = [dict(transaction_id=i, player_id=p, item_code=7, purchase_date=d, amount=1.0) for i, (p, d) in enumerate(bought)]
    root = write_tables(spark, scratch_dir, {"item_purchases": purchases, "game_items": [dict(item_code=7, item_name="axe")]})
    assert [tuple(r) for r in game.item_repeat_purchase(spark, root).collect()] == [(7, "axe", 5, 3, 2, pytest.approx(2 / 3))]


def test_round_gaps_use_the_latest_earlier_day(spark, scratch_dir):
    dates = ["2010-01-01", "2010-01-11", "2010-01-11", "2010-01-31"]
    rounds = [dict(round_id=i, company_id=1, funded_at=day(d), round_type=t, raised_amount=float(i))
              for i, (d, t) in enumerate(zip(dates, ["seed", "a", " A", "a"]))]
    root = write_tables(spark, scratch_dir, {"companies": [dict(company_id=1, status="operating")], "funding_rounds": rounds})
    got = {r.round_type: (r.rounds, r.follow_ups, r.median_days) for r in funding.funding_round_gaps(spark, root).collect()}
    assert got == {"seed": (1, 0, None), "a": (3, 3, 10.0)}


def test_session_depth_and_durations(spark, scratch_dir):
    visit = lambda user, start, end: dict(user_id=user, device=" Mac", channel="organic", session_start=ts(start), session_end=ts(end), received_at=ts(end))
    visits = [visit(1, "2019-05-01 10:00:00", "2019-05-01 10:00:00"), visit(1, "2019-05-30 10:00:00", "2019-05-30 10:00:05"),
              visit(1, "2019-05-31 00:00:00", "2019-05-31 00:00:04"), visit(2, "2019-06-20 00:00:00", "2019-06-19 00:00:00")]
    root = write_tables(spark, scratch_dir, {"site_visits": visits + visits[:1]})
    assert [tuple(r)[2:] for r in marketing.session_depth_by_channel(spark, root).collect()] == [(1, 2, 2.0, 2.0)]
    bins = marketing.session_duration_histogram(spark, root).orderBy("bin").collect()
    assert [tuple(r)[1:5] for r in bins] == [(0, 0, 1, 1), (1, 1, 2, 0), (2, 2, 4, 0), (3, 4, 8, 2)]
    assert sum(r.share for r in bins) == pytest.approx(1)


def test_live_revenue_follows_orders_to_other_days(spark, scratch_dir):
    version = lambda order, at, updated, amount, status="paid": dict(
        order_id=order, user_id=1, ordered_at=ts(at), updated_at=ts(updated), revenue=amount, status=status)
    feed, table = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "hourly")
    batches = [
        [version(1, "2023-03-01 10:20:00", "2023-03-01 11:00:00", 5.0), version(2, "2023-03-02 09:59:59", "2023-03-02 10:00:00", 7.0)],
        [version(1, "2023-03-03 08:00:00", "2023-03-03 09:00:00", 6.0)],  # moves and leaves its first day empty
        [version(2, "2023-03-02 09:59:59", "2023-03-04 10:00:00", 7.0, "refunded"), version(3, "2023-03-03 08:30:00", "2023-03-04 10:00:00", None)],
        [version(1, "2023-03-01 10:20:00", "2023-03-01 12:00:00", 99.0)],  # an old version that arrives late
    ]
    want = [{"2023-03-01 10:00:00": 5.0, "2023-03-02 09:00:00": 7.0}, {"2023-03-02 09:00:00": 7.0, "2023-03-03 08:00:00": 6.0},
            {"2023-03-03 08:00:00": 6.0}, {"2023-03-03 08:00:00": 6.0}]
    for k, (rows, hours) in enumerate(zip(batches, want)):
        data = [tuple(r.get(f.name) for f in SCHEMAS["web_orders"].fields) for r in rows]
        spark.createDataFrame(data, SCHEMAS["web_orders"]).write.parquet(os.path.join(feed, f"web_orders_{k}.parquet"))
        jobs.run_live_hourly_revenue(spark, feed, table, os.path.join(scratch_dir, "checkpoint"))
        found = stream_reports.read_hourly(spark, table).collect()
        assert {str(r.hour): r.revenue for r in found} == hours and all(r.orders == 1 for r in found)
