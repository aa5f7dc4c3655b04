"""Build small raw tables for a test and write them as ``<root>/<name>.parquet``."""

from __future__ import annotations

import datetime as dt
import os

from bizmetrics.sources import SCHEMAS


def write_tables(spark, root: str, rows: dict[str, list[dict]]) -> str:
    """Write every raw table; tables without rows are written empty."""
    os.makedirs(root, exist_ok=True)
    for name, schema in SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet")
        )
    return root


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)
