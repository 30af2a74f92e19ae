"""Landed extract files: listing, length audit and cutting into records.

A landed file is one row of ``(path, modified, length, content)``, the shape
Spark's ``binaryFile`` source gives (with ``modificationTime`` renamed).  The
extract tables hold such listings, and :func:`read_landed_files` reads the same
shape from a folder of real files.

Cutting works on the listing, in the task that reads each file: the file's
bytes are viewed as fixed-size Arrow records without copying and handed back
in bounded batches.  Record numbers are exact 0-based file positions and do
not depend on how the work is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import arrow_cut

FILE_COLUMNS = ("path", "modified", "length", "content")

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modified", T.TimestampType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), True),
    ]
)

# Records per Arrow batch handed back to Spark when cutting files.
DEFAULT_BATCH_RECORDS = 65536


def read_landed_files(spark: SparkSession, location: str, pattern: str | None = None) -> DataFrame:
    """List and read every file under ``location`` as a landed-file table."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(location).select(
        F.col("path"), F.col("modificationTime").alias("modified"), F.col("length"), F.col("content")
    )


def read_listing_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored landed-file table (Parquet) in the listing shape."""
    return spark.read.parquet(path).select(*FILE_COLUMNS)


def path_encoding(path: Column) -> Column:
    """The encoding folder of a landing path: ``/landing/<layout>/<encoding>/<name>``."""
    return F.lower(F.regexp_extract(path, r"([^/]+)/[^/]*$", 1))


def is_ebcdic_path(path: Column) -> Column:
    return path_encoding(path) == F.lit("ebcdic")


def file_length_audit(files: DataFrame, record_length: int | Column) -> DataFrame:
    """Per file: bytes, record count, leftover bytes and pass/fail.

    Reads only the listing columns, never the file content.
    """
    rl = record_length if isinstance(record_length, Column) else F.lit(record_length)
    return files.select(
        F.col("path").alias("file"),
        F.col("length"),
        rl.cast("int").alias("record_length"),
        (F.col("length") / rl).cast("bigint").alias("record_count"),
        (F.col("length") % rl).cast("int").alias("leftover_bytes"),
        ((F.col("length") % rl) == 0).alias("passed"),
    )


def rejected_files(files: DataFrame, record_length: int) -> DataFrame:
    """Files whose length is not a whole number of records, with the reason."""
    return (
        files.where(F.col("length") % record_length != 0)
        .select(
            F.col("path").alias("file"),
            F.col("length"),
            F.format_string(
                "length %d is not a multiple of the record length %d (%d bytes left over)",
                F.col("length"),
                F.lit(record_length),
                F.col("length") % record_length,
            ).alias("reason"),
        )
    )


def accepted_files(files: DataFrame, record_length: int) -> DataFrame:
    """Non-empty files that hold a whole number of records."""
    return files.where((F.col("length") > 0) & (F.col("length") % record_length == 0))


def cut_records(
    files: DataFrame,
    record_length: int,
    keep: tuple[str, ...] = (),
    batch_records: int = DEFAULT_BATCH_RECORDS,
    partitions: int | None = None,
) -> DataFrame:
    """Cut accepted files into ``(file, record_no, record, *keep)`` rows.

    Files whose length is not a multiple of ``record_length`` and empty files
    yield nothing; report them with :func:`rejected_files`.  Each file is cut
    where it is read, as zero-copy Arrow slices of at most ``batch_records``
    records; the decoding that follows is built-in expressions again.

    Files stay in the tasks that read them.  ``partitions`` deals them out anew,
    contents included, which pays for a few large files in one table partition.
    """
    arrow_cut.ship_by_value()
    listing = accepted_files(files, record_length).select("path", "content", *keep)
    if partitions:
        listing = listing.repartition(partitions, "path")
    out_schema = T.StructType(
        [
            T.StructField("file", T.StringType(), False),
            T.StructField("record_no", T.LongType(), False),
            T.StructField("record", T.BinaryType(), False),
            *[listing.schema[name] for name in keep],
        ]
    )
    return listing.mapInArrow(arrow_cut.cutter(record_length, tuple(keep), batch_records), out_schema)
