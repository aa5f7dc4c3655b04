"""Written tables that are replaced atomically and merged by key.

A table's rows are dealt over buckets by a hash of their key.  A merge writes
only the buckets that its batch touches, to a folder of its own, and then a
small ``version=N`` table that lists each bucket's folder.  A version counts
once Spark's commit has left its ``_SUCCESS`` marker, and readers take the
highest one, so a failed or half-done write never hides the previous table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .. import session

#: Buckets of a new table; a table of many terabytes wants more.
BUCKETS = 16


def _folders(spark: SparkSession, path: str, prefix: str) -> dict[int, bool]:
    """Numbers of the sub-folders named ``<prefix>N``, and whether Spark committed each."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return {}
    found = [s.getPath() for s in fs.listStatus(root) if s.isDirectory() and s.getPath().getName().startswith(prefix)]
    return {int(p.getName()[len(prefix):]): fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")) for p in found}


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(n for n, committed in _folders(spark, path, "version=").items() if committed)


def _latest(spark: SparkSession, path: str) -> Row | None:
    """The newest version's only row: ``schema``, number of ``buckets``, and ``folders`` by bucket."""
    versions = committed_versions(spark, path)
    return spark.read.parquet(f"{path}/version={versions[-1]}").first() if versions else None


def _bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, path: str, latest: Row, only: set[int] | None = None) -> DataFrame:
    schema = StructType.fromJson(json.loads(latest.schema))
    paths = [f"{path}/{folder}/_bucket={b}" for b, folder in latest.folders.items() if only is None or b in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _touched(batch: DataFrame, keys: Sequence[str], buckets: int) -> set[int]:
    return {r.b for r in batch.select(_bucket(keys, buckets).alias("b")).distinct().collect()}


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The latest committed version, or None when the table has none yet."""
    latest = _latest(spark, path)
    return None if latest is None else _read(spark, path, latest)


def read_touched(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """The rows of the buckets that hold the keys of ``batch``, or None for a new table."""
    latest = _latest(spark, path)
    return None if latest is None else _read(spark, path, latest, _touched(batch, keys, latest.buckets))


def _commit(df: DataFrame, path: str, keys: Sequence[str], buckets: int, kept: dict[int, str]) -> int:
    """Write the buckets of ``df`` and a version that has them beside the ``kept`` ones."""
    spark, folder = df.sparkSession, f"data/{uuid.uuid4().hex}"
    # gathers each bucket in few files, and splits one that is too large for a task
    dealt = df.withColumn("_bucket", _bucket(keys, buckets)).hint("rebalance", "_bucket")
    dealt.write.partitionBy("_bucket").parquet(f"{path}/{folder}")
    folders = kept | dict.fromkeys(_folders(spark, f"{path}/{folder}", "_bucket="), folder)
    version = max(_folders(spark, path, "version="), default=0) + 1
    listing = spark.createDataFrame([(df.schema.json(), buckets, folders)], "schema string, buckets int, folders map<int, string>")
    listing.write.parquet(f"{path}/version={version}")
    return version


def write_version(df: DataFrame, path: str, keys: Sequence[str], buckets: int = BUCKETS) -> int:
    """Write ``df`` as the whole table's new version and return its number."""
    return _commit(df, path, keys, buckets, {})


def merge_by_key(current: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` replace rows of ``current`` with the same key; new keys are added.

    ``batch`` must hold at most one row per key.  Merging the same batch
    twice gives the same table, and no row is ever deleted.
    """
    kept = current.join(batch.select(*keys), on=list(keys), how="left_anti")
    return kept.select(*current.columns).unionByName(batch.select(*current.columns))


def upsert(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str]) -> int:
    """Merge ``batch`` into the table at ``path`` by ``keys``, the same as in earlier writes."""
    latest = _latest(spark, path)
    if latest is None:
        return write_version(batch, path, keys)
    batch = session.written(batch, "merge")
    touched = _touched(batch, keys, latest.buckets)
    merged = merge_by_key(_read(spark, path, latest, touched), batch, keys)
    return _commit(merged, path, keys, latest.buckets, {b: f for b, f in latest.folders.items() if b not in touched})
