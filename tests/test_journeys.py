"""Channels before orders, on small tables and against enumeration."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import pytest

from bizmetrics.plans import journeys
from tables import ts, write_tables


def visit(user, start, channel):
    return dict(user_id=user, session_start=ts(start), session_end=ts(start), received_at=ts(start), channel=channel, device="PC", region="x")


def order(number, user, at, revenue):
    return dict(order_id=number, user_id=user, ordered_at=ts(at), revenue=revenue, status="paid", updated_at=ts(at))


def test_attribution_credits_every_order_once(spark, scratch_dir):
    root = write_tables(spark, scratch_dir, {
        "site_visits": [
            visit(1, "2019-05-01", "A"), visit(1, "2019-05-02", " b"), visit(1, "2019-05-02", "B "),
            visit(1, "2019-05-04", "c"), visit(1, "2019-05-09", "a"), visit(2, "2019-06-01", "c"),
        ],
        # the second order stands at the moment of a visit; the last user never came
        "web_orders": [order(1, 1, "2019-05-03", 10.0), order(2, 1, "2019-05-04", 30.0), order(3, 2, "2019-05-20", 5.0), order(4, 3, "2019-05-20", 7.0)],
    })
    rows = {r.channel: tuple(r)[1:] for r in journeys.channel_attribution(spark, root).collect()}
    assert rows["a"] == pytest.approx((2, 40.0, 0, 0.0, 1 / 2 + 1 / 3, 15.0))
    assert rows["b"] == pytest.approx((0, 0.0, 1, 10.0, 1 / 2 + 1 / 3, 15.0))
    assert rows["c"] == pytest.approx((0, 0.0, 1, 30.0, 1 / 3, 10.0))
    assert rows["unknown"] == pytest.approx((2, 12.0, 2, 12.0, 2.0, 12.0))


def test_paths_equal_those_of_all_routes(spark, tables_root):
    from bizmetrics.plans import marketing

    root = f"{tables_root}/sf0.01"
    routes = [r.route for r in journeys.routes(journeys._visits(spark, root), marketing.paid_orders(spark, root)).collect()]
    count = Counter(" > ".join(path) for route in routes for n in range(1, len(route) + 1) for path in set(combinations(route, n)))
    want = {path: n for path, n in count.items() if 1000 * n >= len(routes)}
    found = journeys.purchase_channel_paths(spark, root).collect()
    assert {r.path: r.orders for r in found} == want and len(found) == len(want) > 20
    assert all(r.steps == r.path.count(">") + 1 and r.share == r.orders / len(routes) for r in found)


def test_users_come_back_after_thirty_days(spark, scratch_dir):
    root = write_tables(spark, scratch_dir, {"site_visits": [
        visit(1, "2019-05-01", "a"), visit(1, "2019-06-01 10:00:00", "b"), visit(1, "2019-06-01 09:00:00", "c"),  # 31 days later
        visit(2, "2019-05-01", "a"), visit(2, "2019-05-31", "b"),  # 30 days later
    ]})
    rows = {(str(r.month), r.channel): (r.active_users, r.reactivated_users) for r in journeys.reactivated_users(spark, root).collect()}
    assert rows == {("2019-05-01", "a"): (2, 0), ("2019-05-01", "b"): (1, 0), ("2019-06-01", "b"): (1, 0), ("2019-06-01", "c"): (1, 1)}
