"""Compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "site_visits", "web_orders", "ad_costs", "flat_listings", "gamers", "game_items",
    "item_purchases", "companies", "funding_rounds", "acquisitions",
]


def duckdb_on(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        v = float(v)
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of_spark(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def rows_of_duckdb(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(row[i] for i in idx) for row in rel.fetchall()]


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=1e-9)
    return x == y


def _sort_key(row):
    return tuple((v is None, str(_norm(v, 5)) if isinstance(v, float) else str(v)) for v in row)


def diff(spark_rows, duck_rows, digits: int = 8, rel: float = 1e-7):
    """Rows only in Spark and rows only in DuckDB, floats equal within ``rel``.

    Rows are matched exactly after rounding floats to ``digits``; what is
    left is paired in sorted order and accepted when every value is close.
    """
    a = Counter(tuple(_norm(v, digits) for v in r) for r in spark_rows)
    b = Counter(tuple(_norm(v, digits) for v in r) for r in duck_rows)
    only_a, only_b = sorted((a - b).elements(), key=_sort_key), sorted((b - a).elements(), key=_sort_key)
    if len(only_a) == len(only_b) and all(
        all(_close(x, y, rel) for x, y in zip(ra, rb)) for ra, rb in zip(only_a, only_b)
    ):
        return [], []
    return only_a, only_b
