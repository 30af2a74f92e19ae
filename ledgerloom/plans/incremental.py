"""Re-runnable batch loading of extract files.

Each run converts only files it has not loaded successfully before and is
safe to stop at any point and run again:

1. new files = the listing minus the paths in the load log;
2. their records go to a fresh ``data/load_id=<id>`` folder, and files that are
   not a whole number of records to ``rejected/load_id=<id>``;
3. only then are the loaded paths appended to the log ``loaded/`` with the
   same load id.

A run stopped before step 3 leaves a data folder whose load id is not in the
log; :func:`read_loaded` ignores it and the next run loads those files again.
Nothing is ever deleted or rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..copybook import Layout
from ..sources.extracts import read_extract
from ..sources.landing import rejected_files


def _log(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table}/loaded")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def load_new_files(
    files: DataFrame,
    layout: Layout,
    table: str,
    before_commit: Callable[[str], None] | None = None,
) -> str:
    """Convert the files not loaded before into ``table``; return this run's load id.

    ``before_commit`` is called after the records are written and before the
    load is logged (a hook for monitoring, or for exercising a stop there).
    """
    spark = files.sparkSession
    # A letter first, so partition discovery always reads the id as text.
    load_id = f"L{uuid.uuid4().hex}"
    log = _log(spark, table)
    if log is not None:
        files = files.join(log.select(F.col("file").alias("path")), "path", "left_anti")
    # The listing is fixed when the DataFrame is planned, so the three writes
    # below see the same files; only the first reads their content.
    read_extract(files, layout).write.mode("errorifexists").parquet(f"{table}/data/load_id={load_id}")
    rejected_files(files, layout.length).write.mode("errorifexists").parquet(f"{table}/rejected/load_id={load_id}")
    if before_commit is not None:
        before_commit(load_id)
    loaded = files.where((F.col("length") % layout.length) == 0).select(
        F.col("path").alias("file"), F.lit(load_id).alias("load_id"), F.current_timestamp().alias("loaded_at")
    )
    loaded.write.mode("append").parquet(f"{table}/loaded")
    return load_id


def read_loaded(spark: SparkSession, table: str) -> DataFrame:
    """The committed rows of an incrementally loaded table."""
    log = _log(spark, table)
    data = spark.read.parquet(f"{table}/data")
    if log is None:
        return data.where(F.lit(False)).drop("load_id")
    committed = log.select("load_id").distinct()
    return data.join(committed, "load_id", "left_semi").drop("load_id")
