"""Small cases with answers worked out by hand or from textbook formulas."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizmetrics.functions.stats import wilson_lower
from bizmetrics.operators import chains, charts, clean, enrich, quantiles


def approx(x, rel=1e-6):
    return pytest.approx(x, rel=rel, abs=1e-9)


def test_fill_missing_uses_group_then_overall_median(spark):
    df = spark.createDataFrame(
        [(1, "a", 10.0), (2, "a", 20.0), (3, "a", None), (4, "b", None), (5, "c", 100.0), (6, None, None)],
        "id int, g string, v double",
    )
    out = {r.id: (r.v, r.filled) for r in clean.fill_missing(df, "v", ["g"]).collect()}
    assert out[3] == (15.0, True)
    assert out[4] == (20.0, True)  # group b has no value: overall median of 10, 20, 100
    assert out[6] == (20.0, True)  # NULL group is a group of its own, also empty
    assert out[1] == (10.0, False)


def test_bands_are_half_open_and_keep_null(spark):
    df = spark.createDataFrame([(2.0,), (3.0,), (10.0,), (None,)], "x double")
    got = [r.b for r in df.select(enrich.band_of("x", [3, 10]).alias("b")).collect()]
    assert got == [0, 1, 2, None]
    bounds = enrich.add_bands(df, "x", [3, 10]).collect()
    assert (bounds[0].band_low, bounds[0].band_high) == (None, 3.0)
    assert (bounds[2].band_low, bounds[2].band_high) == (10.0, None)


def test_mode_prefers_lowest_on_tie(spark):
    df = spark.createDataFrame([(2,), (2,), (1,), (1,)], "rooms int")
    assert df.agg(F.mode("rooms", True)).first()[0] == 1


def test_wilson_lower_bounds(spark):
    df = spark.createDataFrame([(2, 2), (80, 100), (0, 0)], "v long, n long")
    got = [r.w for r in df.select(wilson_lower(F.col("v"), F.col("n")).alias("w")).collect()]
    assert got[0] == approx(0.342372, 1e-5) and got[1] == approx(0.711169, 1e-5) and got[2] is None


def test_histogram_keeps_empty_bins_and_the_maximum(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (2.0,), (10.0,)], "v double")
    rows = charts.histogram(df, "v", 5).orderBy("bin").collect()
    assert [r.listings for r in rows] == [2, 1, 0, 0, 1]
    assert sum(r.share for r in rows) == approx(1.0)


def test_histogram_of_constant_column_has_one_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = charts.histogram(df, "v", 20).collect()
    assert [(r.bin, r.bin_low, r.bin_high, r.listings) for r in rows] == [(0, 3.0, 3.0, 2)]


def test_boxplot_whiskers_and_outliers(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,)], "v double")
    r = charts.boxplot(df, "v", []).first()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.whisker_low, r.whisker_high, r.outliers) == (1.0, 4.0, 1)


def test_linear_fit(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 9.0)], "x double, y double")
    r = charts.linear_fit(df, "x", "y").first()
    assert r.correlation == approx(0.964764, 1e-5)
    assert r.slope == approx(2.2) and r.intercept == approx(-0.5)


def test_linear_fit_of_constant_x_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 4.0)], "x double, y double")
    r = charts.linear_fit(df, "x", "y").first()
    assert (r.correlation, r.slope, r.intercept) == (None, None, None)


SAMPLE_A = [1, 2, 2, 3, 5]
SAMPLE_B = [2, 4, 5, 6, 8, 11]


@pytest.fixture()
def two_samples(spark):
    rows = [(i, "A", float(v)) for i, v in enumerate(SAMPLE_A)] + [
        (100 + i, "B", float(v)) for i, v in enumerate(SAMPLE_B)
    ]
    return spark.createDataFrame(rows, "id int, arm string, m double")


def test_ranked_quantiles_equal_percentile_on_skewed_groups(spark):
    rnd = random.Random(7)
    rows = [("hot", float(rnd.randint(0, 50))) for _ in range(3000)]  # one group holds most rows
    rows += [(g, rnd.random() * 10) for g in ("a", "b", None) for _ in range(rnd.randint(1, 40))]
    rows += [("a", None), ("solo", 4.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = {"q1": 0.25, "med": 0.5, "p99": 0.99}
    got = {r.g: (r.q1, r.med, r.p99) for r in quantiles.ranked_exact(df, "v", ["g"], probs).collect()}
    want = {
        r.g: (r.q1, r.med, r.p99)
        for r in df.groupBy("g").agg(
            *[quantiles.exact("v", p).alias(n) for n, p in probs.items()]
        ).collect()
    }
    assert got.keys() == want.keys()
    for g in want:
        assert got[g] == pytest.approx(want[g]), g


def test_follow_to_root_with_chains_and_cycles(spark):
    # 1 -> 2 -> 3 (root); 4 -> 4 (self); 5 -> 6 -> 5 (cycle); 7 -> 5 (into the cycle)
    owners = spark.createDataFrame([(1, 2), (2, 3), (4, 4), (5, 6), (6, 5), (7, 5)], "node long, owner long")
    got = {r.node: (r.root, r.steps, r.in_cycle) for r in chains.follow_to_root(owners).collect()}
    assert got[1] == (3, 2, False) and got[2] == (3, 1, False)
    for n in (4, 5, 6, 7):
        assert got[n] == (None, None, True)


def test_long_chain_resolves_in_few_passes(spark):
    n = 300
    owners = spark.createDataFrame([(i, i + 1) for i in range(n)], "node long, owner long")
    got = {r.node: (r.root, r.steps) for r in chains.follow_to_root(owners).collect()}
    assert all(got[i] == (n, n - i) for i in range(n))


def test_profile_counts_nulls_and_distinct_values(spark):
    df = spark.createDataFrame([(1, "a", 0.0), (2, None, -0.0), (3, "a", None)], "id int, s string, d double")
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in clean.profile_columns(df).collect()}
    assert got == {"id": (3, 0, 3), "s": (3, 1, 1), "d": (3, 1, 1)}


def test_trim_outliers_keeps_single_listing_groups(spark):
    df = spark.createDataFrame([(1, "x", 5.0)] + [(i, "y", float(i)) for i in range(2, 103)], "id int, g string, v double")
    kept = {r.id for r in clean.trim_outliers(df, "v", ["g"]).collect()}
    assert 1 in kept and 2 not in kept and 102 not in kept and 50 in kept


def test_summarise_matches_sorted_values(spark):
    import numpy as np

    rng = np.random.default_rng(5)
    rows = [(g, float(v), w) for g, n in (("a", 400), (None, 31), ("b", 1)) for v, w in zip(rng.normal(0, 9, n).round(1), rng.integers(-3, 4, n).tolist())]
    rows += [("a", None, 2), ("c", None, None), ("a", 0.0, 0), ("a", 1e-300, 1), ("a", -1e300, 1)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    got = quantiles.summarise(df, ["g"], low=("v", 0.1), n=F.count(F.lit(1)), mid=("w", 0.5), top=("v", 0.99))
    assert got.columns == ["g", "low", "n", "mid", "top"]
    found = {r.g: r for r in got.collect()}
    for g in ("a", None, "b", "c"):
        v, w = [x for k, x, _ in rows if k == g and x is not None], [x for k, _, x in rows if k == g and x is not None]
        assert found[g].n == sum(k == g for k, _, _ in rows)
        for name, values, p in (("low", v, 0.1), ("mid", w, 0.5), ("top", v, 0.99)):
            assert found[g][name] == (pytest.approx(np.quantile(values, p)) if values else None)
    everything = [w for _, _, w in rows if w is not None]
    assert [tuple(r) for r in quantiles.summarise(df, [], mid=("w", 0.5)).collect()] == [(np.median(everything),)]


def test_rows_of_a_few_groups_are_not_shuffled_to_their_bounds(spark, scratch_dir):
    rows = [(g, float(i % 7) if i % 5 else None) for i in range(300) for g in ("a", "a", "b", None)] + [("c", None)]
    spark.createDataFrame(rows, "g string, v double").write.parquet(f"{scratch_dir}/table")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")  # small, so that the table itself is never broadcast
    try:
        df = spark.read.parquet(f"{scratch_dir}/table")
        plain, quick = (quantiles.summarise(df, ["g"], write_bounds=w, n=F.count("*"), mid=("v", 0.5)) for w in (False, True))
        assert sorted(map(str, plain.collect())) == sorted(map(str, quick.collect())) and quick.count() == 4
        plan = quick._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("accuracy", [10, 1000])
def test_summarise_is_exact_beyond_the_sketch(spark, monkeypatch, accuracy):
    """Groups with far more values than the sketch keeps, and one value with a third of a group."""
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    rng = np.random.default_rng(accuracy)
    rows = [(int(g), float(v)) for g, v in zip(rng.integers(0, 2, 9000), np.round(np.exp(rng.normal(3, 2, 9000)), 1))]
    rows += [(0, 7.0)] * 2500
    df = spark.createDataFrame(rows, "g int, v double").repartition(5)
    got = {r.g: tuple(r)[1:] for r in quantiles.summarise(df, ["g"], a=("v", 0.01), b=("v", 0.5), c=("v", 0.99)).collect()}
    for g, found in got.items():
        assert np.allclose(found, np.quantile([v for k, v in rows if k == g], [0.01, 0.5, 0.99]), rtol=1e-12)
