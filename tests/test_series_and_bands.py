"""Shifts, value bands, survival and common owners against exhaustive search."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations
from math import log

import numpy as np
import pytest

from bizmetrics.operators import bands, baskets, shifts
from bizmetrics.plans import game
from tables import day, write_tables


def test_periods_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(60):
        counts = [rng.choice((0, 2, 9)) for _ in range(rng.randint(1, 9))]
        ways = [cuts for n in range(len(counts)) for cuts in combinations(range(1, len(counts)), n)]

        def cost(cuts):
            total = 5 * len(cuts)
            for a, b in zip((0, *cuts), (*cuts, len(counts))):
                sold = sum(counts[a:b])
                total += -2 * sold * log(sold / (b - a)) if sold else 0
            return round(total, 7), len(cuts), cuts

        best = min(ways, key=cost)
        found = shifts.steady_periods(np.array(counts), 5)
        assert found == list(zip((0, *best), (b - 1 for b in (*best, len(counts)))))


def test_planted_shifts_are_found_and_steady_sales_have_none(spark, scratch_dir):
    sales = {1: [3] * 28, 2: [2] * 14 + [12] * 14}
    rows = [
        dict(transaction_id=n, player_id=n, item_code=item, purchase_date=f"2023-02-{d + 1:02}", amount=1.0)
        for item, days in sales.items() for d, k in enumerate(days) for n in range(k)
    ]
    root = write_tables(spark, scratch_dir, {"item_purchases": rows})
    found = {(r.item_code, r.period): (r.first_day, r.last_day, r.purchases, r.change) for r in game.item_sales_shifts(spark, root).collect()}
    assert found == {
        (1, 1): (day("2023-02-01"), day("2023-02-28"), 84, None),
        (2, 1): (day("2023-02-01"), day("2023-02-14"), 28, None), (2, 2): (day("2023-02-15"), day("2023-02-28"), 168, 5.0),
    }


def test_value_bands_equal_exhaustive_search(spark):
    rng = random.Random(9)
    for size in (30, 45):
        values = [(float(rng.choice((5, 40, 120, 999, 1000, 2300.5, 2400, 31_000, 870_000))), rng.random() < 0.6) for _ in range(size)]
        rows = {r.band: r for r in bands.separating_bands(spark.createDataFrame(values, "v double, ok boolean"), "v", bands.F.col("ok")).collect()}
        kinds = sorted({v for v, _ in values})

        def loss(cuts):
            total = 0.0
            for a, b in zip((0, *cuts), (*cuts, 1e99)):
                inside = [ok for v, ok in values if a <= v < b]
                if len(inside) < size / 10:
                    return 1e99, cuts
                total -= sum(k * log(k / len(inside)) for k in (sum(inside), len(inside) - sum(inside)) if k)
            return round(total, 8), cuts

        # bands that start at a value hold the same as those that start at a round number before it
        best = min(combinations(kinds[1:], 4), key=loss)
        assert [(rows[k].known, rows[k].good) for k in range(5)] == [
            (sum(a <= v < b for v, _ in values), sum(a <= v < b and ok for v, ok in values)) for a, b in zip((0, *best), (*best, 1e99))
        ]
        edges = [rows[k].low for k in range(1, 5)]
        below = [max(v for v in kinds if v < b) for b in best]
        assert all(b < e <= v and len(str(int(e)).rstrip("0")) <= 2 for b, e, v in zip(below, edges, best))
        assert rows[0].low is None and rows[4].high is None and [rows[k].high for k in range(4)] == edges
    assert bands.separating_bands(spark.createDataFrame([], "v double, ok boolean"), "v", bands.F.col("ok")).collect() == []


@pytest.mark.parametrize("many, cells", [(0, 50), (3, 200), (32, 16_000_000)])
def test_common_owners_equal_a_count_of_all_pairs(spark, monkeypatch, many, cells):
    monkeypatch.setattr(baskets, "CELLS", cells)
    rng = random.Random(many)
    rows = [(rng.randint(1, 30), rng.randint(1, 12)) for _ in range(200)] + [(99, k) for k in range(40)] + [(None, 1), (1, None)]
    owned: dict[int, set[int]] = {}
    for owner, thing in rows:
        if owner is not None and thing is not None:
            owned.setdefault(owner, set()).add(thing)
    owners, pairs = baskets.common_owners(spark.createDataFrame(rows, "o int, t int"), "o", "t", many)
    assert {(r.a, r.b): r.common for r in pairs.collect()} == Counter(p for things in owned.values() for p in combinations(sorted(things), 2))
    assert {r.thing: r.owners for r in owners.collect()} == Counter(t for things in owned.values() for t in things)
