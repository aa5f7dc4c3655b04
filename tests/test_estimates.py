"""Reports without a fixed SQL answer, checked against brute force on the tables.

Approximate distinct counts and quantiles must stay within their stated
error of the exact answer; the A/B tests must equal the textbook formulas
computed in NumPy from the same experiment units; the bootstrap must not
depend on how rows are partitioned.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from bizmetrics.plans import game, marketing
from bizmetrics.plans import property as prop


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, tables_root):
    return os.path.join(tables_root, request.param)


def test_approx_daily_users_within_three_percent(spark, root):
    got = marketing.approx_daily_users(spark, root).toPandas().set_index(["grain", "period"])
    visits = spark.read.parquet(os.path.join(root, "site_visits.parquet")).where(
        F.col("session_start").isNotNull()
    ).withColumn("day", F.to_date("session_start"))
    exact = pd.concat([
        visits.groupBy(F.lit("day").alias("grain"), F.col("day").alias("period")).agg(
            F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users")).toPandas(),
        visits.groupBy(F.lit("month").alias("grain"), F.trunc("day", "month").alias("period")).agg(
            F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("users")).toPandas(),
    ]).set_index(["grain", "period"])
    assert sorted(got.index) == sorted(exact.index)
    both = exact.join(got, rsuffix="_got")
    assert (both["sessions"] == both["sessions_got"]).all()
    allowed = np.maximum(0.03 * both["users"], 3)
    assert ((both["approx_users"] - both["users"]).abs() <= allowed).all()


def test_approx_item_reach_within_five_percent(spark, root):
    got = game.approx_item_reach(spark, root).toPandas().set_index("item_code")
    valid = spark.read.parquet(os.path.join(root, "item_purchases.parquet")).where(
        F.col("amount").isNotNull() & (F.col("amount") > 0)
    )
    exact = valid.groupBy("item_code").agg(
        F.count(F.lit(1)).alias("sales"), F.count_distinct("player_id").alias("buyers")
    ).toPandas().set_index("item_code")
    assert sorted(got.index) == sorted(exact.index)
    both = exact.join(got, rsuffix="_got")
    assert (both["sales"] == both["sales_got"]).all()
    allowed = np.where(both["buyers"] >= 1000, 0.05 * both["buyers"], np.maximum(0.05 * both["buyers"], 2))
    assert ((both["approx_buyers"] - both["buyers"]).abs() <= allowed).all()


def test_approx_price_deciles_within_one_percent_of_rank(spark, root):
    got = prop.approx_price_quantiles(spark, root).toPandas()
    values = prop.clean_listings(spark, root).select("flat_type", "price_per_m2").toPandas()
    for flat_type, rows in got.groupby("flat_type"):
        v = np.sort(values.loc[values["flat_type"] == flat_type, "price_per_m2"].dropna().to_numpy())
        n = len(v)
        assert (rows["listings"] == (values["flat_type"] == flat_type).sum()).all()
        assert sorted(rows["q"].round(6)) == [round(0.1 * k, 6) for k in range(1, 10)]
        for q, value in zip(rows["q"], rows["value"]):
            below, upto = np.searchsorted(v, value, "left"), np.searchsorted(v, value, "right")
            # some position the value takes in the sorted list is near q * n
            assert below - 0.01 * n <= q * n <= upto + 0.01 * n, (flat_type, q, value)


def _student_two_sided(t: float, df: float) -> float:
    # 2 * upper tail of Student's t by numerical integration of its density
    x = np.abs(t) + np.expm1(np.linspace(0.0, math.log1p(1e6), 400001))
    log_c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    pdf = np.exp(log_c - (df + 1) / 2 * np.log1p(x * x / df))
    return float(2 * np.trapezoid(pdf, x))
