"""Dashboard summaries that grow with each delivery, and the device effect on made-up users."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import pytest
from bizmetrics.plans import property as prop
from bizmetrics.sources import read_table


@pytest.mark.parametrize("deliveries", [1, 3])
def test_summaries_give_medians_within_one_percent(spark, tables_root, scratch_dir, deliveries):
    root, path = f"{tables_root}/sf0.01", f"{scratch_dir}/summaries"
    raw = read_table(spark, root, "flat_listings")
    for k in range(deliveries):
        before = {f: os.path.getmtime(f"{path}/{f}") for f in os.listdir(path) if f.startswith("part-")} if k else {}
        prop.add_to_summaries(raw.where(f"pmod(listing_id, {deliveries}) = {k}"), path)
        assert all(os.path.getmtime(f"{path}/{f}") == t for f, t in before.items())
    rows = prop.value_by_period(spark.read.parquet(path)).collect()
    clean = prop.clean_listings(spark, root).selectExpr(
        "cast(trunc(published_on, 'quarter') as date) quarter", "locality", "flat_type", "price_per_m2", "last_price",
        "case when city_centers_nearest < 3000 then 0 when city_centers_nearest < 10000 then 1 when city_centers_nearest < 20000 then 2 "
        "when city_centers_nearest is not null then 3 end band",
    ).collect()
    groups = defaultdict(list)
    for r in clean:
        for level in range(16):
            key = [None if level >> (3 - k) & 1 else r[c] for k, c in enumerate(prop.PERIOD_FILTERS)]
            groups[level, *key].append((r.price_per_m2, r.last_price))
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[r.level, r.quarter, r.locality, r.flat_type, r.band]
        assert r.listings == len(values)
        for k, median in enumerate((r.market_value, r.median_price)):
            assert sum(v[k] < median for v in values) <= 0.51 * len(values) and sum(v[k] > median for v in values) <= 0.51 * len(values)
