"""Where jobs keep the files they write.

Jobs that write tables, checkpoints or streaming state put them under the
shared folder named by ``spark.checkpoint.dir``.  On a cluster that folder
must be visible to every executor, so it is read from the session.  Only a
local-mode session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared work folder of the session, setting one only in local mode."""
    sc = spark.sparkContext
    found = sc.getConf().get("spark.checkpoint.dir", None)
    if not found:
        jdir = sc._jsc.sc().getCheckpointDir()
        found = jdir.get() if jdir.isDefined() else None
    if not found:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder on the cluster"
            )
        found = tempfile.mkdtemp(prefix="bizmetrics-")
        sc.setCheckpointDir(found)
    return found


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder, and return it."""
    sc = spark.sparkContext
    jdir = sc._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    base = shared_dir(spark)
    sc.setCheckpointDir(base)
    return base


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A name for one run's own folder under the shared folder; Spark makes it on the first write."""
    return os.path.join(shared_dir(spark), "bizmetrics", job, uuid.uuid4().hex)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    Cuts the lineage, so that several consumers read the rows instead of
    computing them again, and a lost executor costs only a read.  The table is
    deleted when the application ends.
    """
    path = os.path.join(fresh_dir(df.sparkSession, job), "table")
    df.write.parquet(path)
    sc = df.sparkSession.sparkContext
    folder = sc._jvm.org.apache.hadoop.fs.Path(os.path.dirname(path))
    folder.getFileSystem(sc._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return df.sparkSession.read.schema(df.schema).parquet(path)
