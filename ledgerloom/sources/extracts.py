"""Typed reads and binary writes of fixed-length extracts.

``read_extract`` is the copybook scan: landed files, cut into records and
decoded with a layout in one projection.  ``write_extract`` writes a table of
encoded records as an extract folder through the ``fixedlength`` sink, and
``read_extract_folder`` lists what such a folder currently holds.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..copybook import Layout
from ..operators.decode import layout_columns
from . import extract_sink
from .landing import LISTING_SCHEMA, cut_records, is_ebcdic_path


# Records of one target file that one task writes.
TASK_RECORDS = 1 << 20


def resolve_record_length(layout: Layout, record_length: int | None) -> int:
    """The physical record length: the layout's, or a longer override (trailing padding)."""
    if record_length is None:
        return layout.length
    if record_length < layout.length:
        raise ValueError(f"record length {record_length} is shorter than the {layout.length}-byte layout")
    return record_length


def encoding_flag(encoding: str | None) -> Column | str:
    """``None`` reads the encoding from each file's folder; otherwise a code page name."""
    return is_ebcdic_path(F.col("file")) if encoding is None else encoding


def read_extract(
    files: DataFrame,
    layout: Layout,
    encoding: str | None = None,
    record_length: int | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decode every record of the accepted files: ``(file, record_no, *fields, *keep)``."""
    length = resolve_record_length(layout, record_length)
    raw = cut_records(files, length, keep=keep)
    fields = layout_columns(layout, F.col("record"), encoding_flag(encoding))
    return raw.select("file", "record_no", *fields, *keep)


def write_extract(
    records: DataFrame,
    folder: str,
    record_length: int,
    mode: str = "overwrite",
    target_col: str | None = None,
    order_col: str | None = None,
    position_col: str | None = None,
) -> None:
    """Write the binary ``record`` column as an undelimited extract folder.

    With ``target_col`` every distinct value becomes one file (a relative
    path), written by one task in ``order_col`` order.  If ``position_col``
    numbers each file's records from 0 instead, a large file is written by
    several tasks, ``TASK_RECORDS`` records each.  ``mode`` is ``overwrite`` or
    ``append``; anything else is rejected rather than guessed.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unknown write mode {mode!r}: use 'overwrite' or 'append'")
    spark = records.sparkSession
    extract_sink.register(spark)
    extract_sink.mounted_path(folder)
    target = F.col(target_col).cast("string") if target_col else F.lit(None).cast("string")
    rows = records.withColumn("target", target)
    if position_col:
        rows = rows.withColumn("position", F.col(position_col).cast("bigint"))
        rows = rows.select("target", "position", "record").repartition("target", F.floor(F.col("position") / TASK_RECORDS))
        rows = rows.sortWithinPartitions("target", "position")
    else:
        order = [order_col] if order_col else []
        rows = rows.select("target", "record", *order)
        if target_col:
            rows = rows.repartition("target").sortWithinPartitions("target", *order)
        rows = rows.select("target", "record")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    generation = f"gen-{stamp}-{uuid.uuid4().hex[:8]}"
    (
        rows.write.format("fixedlength")
        .mode(mode)
        .option("path", folder)
        .option("record_length", str(record_length))
        .option("generation", generation)
        .option("placed", "true" if position_col else "false")
        .save()
    )


def read_fixed_length(
    spark: SparkSession,
    location: str | list[tuple[str, int]],
    record_length: int,
    split_bytes: int | None = None,
    opener: str = "",
) -> DataFrame:
    """``(file, record_no, record)`` of every file under ``location``, read in byte ranges.

    ``location`` is a folder or file on any storage, or a list of files with their
    sizes.  Each task reads about ``split_bytes`` (128 MB by default): a piece of a large
    file or many small ones.  Files that are not a whole number of records are
    skipped; audit lengths with :func:`ledgerloom.sources.landing.file_length_audit`.
    ``opener`` is explained at :func:`ledgerloom.sources.extract_sink.storage`.
    """
    extract_sink.register(spark)
    reader = spark.read.format("fixedlength").option("record_length", str(record_length)).option("opener", opener)
    if split_bytes:
        reader = reader.option("split_bytes", str(split_bytes))
    if isinstance(location, str):
        return reader.option("path", location).load()
    return reader.option("files", json.dumps(location)).load()


def list_files(spark: SparkSession, folder: str, opener: str = "") -> DataFrame:
    """``path, modified, length`` of the files under ``folder``, empty ones included, on any storage."""
    files = extract_sink.source_files(folder, opener)
    listed = spark.createDataFrame([(path, at // 1000, size) for path, size, at in files], "path string, at bigint, length bigint")
    return listed.select("path", F.timestamp_micros("at").alias("modified"), "length")


def read_extract_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The files an extract folder currently holds, as a landed-file table."""
    files = extract_sink.live_files(folder)
    if not files:
        return spark.createDataFrame([], LISTING_SCHEMA)
    return (
        spark.read.format("binaryFile")
        .load(files)
        .select(F.col("path"), F.col("modificationTime").alias("modified"), F.col("length"), F.col("content"))
    )
