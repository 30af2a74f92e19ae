"""A table that keeps the latest record of every key while extract files keep landing.

Each run reads only the files that no earlier run merged and stores the latest
record of every key in them, with the number of records it stands for.
Reading the table takes the latest over all runs, so files can come in any
order and in any number of runs.  :func:`compact` turns many runs into one.

A run counts from the moment its single commit row is written, its last step.
What a stopped run leaves behind is never read.  Only one run at a time may change a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..copybook import Layout
from ..operators.decode import layout_columns
from ..sources.extracts import encoding_flag
from ..sources.landing import cut_records, rejected_files

COMMIT = "run string, replaces array<string>"


def live_runs(spark: SparkSession, table: str) -> list[str]:
    """The committed runs that no compaction replaced; a new table has none."""
    try:
        commits = spark.read.schema(COMMIT).parquet(f"{table}/commits").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    replaced = {run for commit in commits for run in commit.replaces}
    return sorted(commit.run for commit in commits if commit.run not in replaced)


def _commit(spark: SparkSession, table: str, run: str, replaces: list[str]) -> None:
    spark.createDataFrame([(run, replaces)], COMMIT).coalesce(1).write.mode("append").parquet(f"{table}/commits")


def _parts(spark: SparkSession, table: str, part: str, runs: list[str]) -> DataFrame:
    """The rows that these runs wrote to one part of the table."""
    return reduce(DataFrame.unionByName, [spark.read.parquet(f"{table}/{run}/{part}") for run in runs])


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """``key, latest, versions`` for every key: the greatest ``latest`` and the sum of ``versions``."""
    return rows.groupBy(key).agg(F.max("latest").alias("latest"), F.sum("versions").alias("versions"))


def merge_files(
    files: DataFrame, layout: Layout, key: str, table: str, encoding: str | None = None, before_commit: Callable[[], None] | None = None
) -> None:
    """Merge landed ``files`` into ``table``; those merged before (by path) change nothing.

    The latest record of a key is that of the file landed last, then of the greater path, then the later one in the file.
    Records with a blank ``key`` and ragged files are set aside: see :func:`read_set_aside`.
    ``before_commit`` is called when all is written and nothing counts yet.
    """
    spark = files.sparkSession
    run = f"run-{uuid.uuid4().hex}"
    folder = f"{table}/{run}"
    earlier = live_runs(spark, table)
    if earlier:
        files = files.join(_parts(spark, table, "files", earlier).select("path"), "path", "left_anti")
    # The list of files is written first and decides what this run reads, also if more files land meanwhile.
    files.select("path", "modified", "length").write.parquet(f"{folder}/files")
    files = files.join(spark.read.parquet(f"{folder}/files").select("path"), "path", "left_semi")
    columns = layout_columns(layout, F.col("record"), encoding_flag(encoding))
    names = [node.name for node in layout.children if not node.filler and node.name != key]
    records = cut_records(files, layout.length, keep=("modified",)).select("modified", "file", "record_no", "record", *columns)
    blank = F.coalesce(F.col(key).cast("string"), F.lit("")) == ""
    latest: Column = F.struct("modified", "file", "record_no", *names)
    _latest(records.where(~blank).select(key, latest.alias("latest"), F.lit(1).cast("bigint").alias("versions")), key).write.parquet(f"{folder}/latest")
    records.where(blank).select("file", "record_no", "record").write.parquet(f"{folder}/rejects")
    rejected_files(files, layout.length).write.parquet(f"{folder}/ragged")
    if before_commit:
        before_commit()
    _commit(spark, table, run, [])


def read_merged(spark: SparkSession, table: str, key: str) -> DataFrame:
    """``key``, the other fields of its latest record, that record's ``file`` and ``versions``, the records with that key."""
    merged = _latest(_parts(spark, table, "latest", live_runs(spark, table)), key)
    fields = [name for name in merged.schema["latest"].dataType.names if name not in ("modified", "file", "record_no")]
    return merged.select(key, *[F.col("latest")[name].alias(name) for name in fields], F.col("latest")["file"].alias("file"), "versions")


def read_set_aside(spark: SparkSession, table: str, part: str) -> DataFrame:
    """The ``rejects`` (records without a key, as bytes) or the ``ragged`` files of all runs."""
    return _parts(spark, table, part, live_runs(spark, table))


def compact(spark: SparkSession, table: str, key: str) -> None:
    """Put all runs into one, so that reading the table has less to merge.  What it holds stays the same."""
    runs = live_runs(spark, table)
    if len(runs) > 1:
        run = f"run-{uuid.uuid4().hex}"
        _latest(_parts(spark, table, "latest", runs), key).write.parquet(f"{table}/{run}/latest")
        for part in ("files", "rejects", "ragged"):
            _parts(spark, table, part, runs).write.parquet(f"{table}/{run}/{part}")
        _commit(spark, table, run, runs)
