"""Reading raw tables and writing results.

Every raw table is one Parquet dataset ``<root>/<name>.parquet`` read with
its explicit schema, so Spark never samples files to infer types and
column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def load_table(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    schema: StructType | str | None = None,
    **options,
) -> DataFrame:
    """Read any source Spark supports: Parquet, CSV with a schema, JDBC.

    For JDBC pass ``url`` and ``dbtable`` (``source`` is ignored), and for
    large tables ``partitionColumn``, ``lowerBound``, ``upperBound`` and
    ``numPartitions`` so the read is split across executors.
    """
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**{k: str(v) for k, v in options.items()})
    if format == "jdbc":
        return reader.load()
    return reader.load(source)


def export_table(
    df: DataFrame,
    path: str,
    format: str = "parquet",
    partition_by: tuple[str, ...] | list[str] = (),
    mode: str = "errorifexists",
) -> str:
    """Write ``df`` for a dashboard or a later job; fails if ``path`` exists by default."""
    writer = df.write.format(format).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if format == "csv":
        writer = writer.option("header", "true")
    writer.save(path)
    return path
