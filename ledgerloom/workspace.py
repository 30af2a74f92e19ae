"""Where jobs put the tables they write, and how they read the source tables.

Jobs that write output (Parquet conversions, CSV, extracts, streaming state)
need a folder every executor can reach.  The session's checkpoint folder
(``spark.checkpoint.dir``) is that shared place; each run gets its own fresh
subfolder there.  Only a local-mode session may fall back to a private
temporary folder, because there the one machine is the whole cluster.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger("ledgerloom")


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as a URI or path."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name`` under the shared root."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """A ``file:`` URI as a path Python can open."""
    if uri.startswith("file://"):
        return uri[len("file://") :] if uri.startswith("file:///") else uri[len("file:") :]
    if uri.startswith("file:"):
        return uri[len("file:") :]
    return uri


def ensure_local_folder(uri: str) -> str:
    path = local_path(uri)
    os.makedirs(path, exist_ok=True)
    return path


def source_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read source table ``name`` from the folder ``tables`` (``<tables>/<name>.parquet``)."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back, so that whatever uses it next doesn't compute it again."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def written_by(df: DataFrame, folder: str, column: str) -> DataFrame:
    """As :func:`written`, in one subfolder per value of ``column``, so that readers of one value open only its files."""
    df.write.mode("overwrite").partitionBy(column).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
