"""Merge extract files of either encoding into one sorted EBCDIC extract.

Spark sorts the records by key ranges and writes them once.  A record's place
in the whole follows from its row number in its sorted file and the sizes of the
files before it, so no task sees more than its own range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..copybook import Layout
from ..layouts import ledger_layout
from ..operators.transcode import transcode_bytes
from ..sources.extracts import TASK_RECORDS, write_extract
from ..sources.landing import cut_records, is_ebcdic_path, rejected_files
from ..workspace import run_folder, written
from .extracts import landed
from .statements import BOOKINGS


def sort_extracts(sources: Sequence[DataFrame], layout: Layout, by: Sequence[str], folder: str, file_records: int = TASK_RECORDS) -> DataFrame:
    """Write all records of ``sources`` (tables of landed files) to ``folder``, sorted by the bytes of the fields ``by``.

    Equal records keep the order of ``sources``, then of paths, then of the file.
    The extract's files hold ``file_records`` each and sort by name.  Returns
    ``position, file, record_no, record``.  Ragged files are listed in ``<folder>_rejected``.
    """
    spark = sources[0].sparkSession
    record = F.when(is_ebcdic_path(F.col("file")), F.col("record")).otherwise(transcode_bytes(F.col("record"), layout, "ascii", "ebcdic"))
    cut = [cut_records(files, layout.length).select(F.lit(i).alias("source"), "file", "record_no", record.alias("record")) for i, files in enumerate(sources)]
    fields = [layout.find(name) for name in by]
    keys = [F.substring("record", field.offset + 1, field.size) for field in fields]
    # Stored before sorting: the sort reads its input twice, once to find the ranges.
    encoded = written(reduce(DataFrame.union, cut), f"{folder}_encoded")
    encoded.orderBy(*keys, "source", "file", "record_no").select("file", "record_no", "record").write.mode("overwrite").parquet(f"{folder}_sorted")

    ranges = spark.read.parquet(f"{folder}_sorted").select("*", F.col("_metadata.file_name").alias("part"), F.col("_metadata.row_index").alias("row"))
    number = F.regexp_extract("part", "^part-([0-9]+)", 1).cast("int")
    before = Window.orderBy(number, "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part").agg(F.count("*").alias("records")).select("part", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("start"))
    placed = ranges.join(starts, "part").select((F.col("start") + F.col("row")).alias("position"), "file", "record_no", "record")
    target = F.format_string("sorted-%012d.dat", F.floor(F.col("position") / file_records))
    write_extract(
        placed.select("record", target.alias("target"), (F.col("position") % file_records).alias("place")), folder, layout.length, target_col="target", position_col="place"
    )
    reduce(DataFrame.union, [rejected_files(files, layout.length) for files in sources]).write.mode("overwrite").parquet(f"{folder}_rejected")
    return placed


def ledger_extract_sort(spark: SparkSession, tables: str) -> DataFrame:
    """All ledger and booking records in one EBCDIC extract, by account and posting time."""
    sources = [landed(spark, tables, name) for name in ("ledger_extract", BOOKINGS)]
    return sort_extracts(sources, ledger_layout(), ["acct_id", "post_date", "post_time"], run_folder(spark, "ledger_sorted"))
