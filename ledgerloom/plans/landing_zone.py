"""Load a landing zone: several folders of extract files, each layout by its own copybook, into typed tables.

All tables of a load are published together.  They are written to a new folder
below the output, and only when all are complete does the pointer file
``_current.json`` name that folder.  A load that stops midway leaves the earlier
tables as they were, and a rerun loads everything anew.

A file that was sent again is loaded once.  Files are compared by a digest of
their bytes, put together from digests of fixed-size blocks, so that a very
large file is read by many tasks.  Only files of equal length are read for it.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..copybook import Layout
from ..functions.codepage import bytes_to_text, bytes_to_text_by_flag
from ..operators.decode import layout_columns
from ..sources.extract_sink import storage
from ..sources.extracts import encoding_flag, list_files, read_fixed_length
from ..workspace import written

POINTER, REPORT, REJECTS = "_current.json", "report", "rejects"
DIGEST_BLOCK = 64 * 1024 * 1024
#: Bytes of a block that are held at once.
DIGEST_PIECE = 4 * 1024 * 1024


@dataclass(frozen=True)
class LandedLayout:
    """How the files of one folder are read.

    A feed names the ``views`` of its copybook by record type, the first character of each record; every
    view becomes a table of its own, and records of other types are quarantined as ``rejects``.
    ``encoding`` None takes it from the name of the folder that a file is in.
    """

    folder: str
    layout: Layout
    encoding: str | None = None
    views: Mapping[str, str] | None = None


def block_digests(files: DataFrame, block_bytes: int = DIGEST_BLOCK, opener: str = "") -> DataFrame:
    """``path, digest`` for every file of ``files`` (``path, length``), equal for equal bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = []
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                system, name = storage(path, opener)
                with system.open_input_file(name) as source:
                    digest, end = hashlib.sha256(), min((block + 1) * block_bytes, source.size())
                    for at in range(block * block_bytes, end, DIGEST_PIECE):
                        digest.update(source.read_at(min(DIGEST_PIECE, end - at), at))
                    digests.append(digest.digest())
            yield pa.RecordBatch.from_arrays([batch.column("path"), batch.column("block"), pa.array(digests, pa.binary())], names=["path", "block", "digest"])

    last = F.greatest(F.col("length") - 1, F.lit(0)) / block_bytes
    blocks = files.select("path", F.explode(F.sequence(F.lit(0).cast("bigint"), last.cast("bigint"))).alias("block"))
    digests = blocks.repartition("path", "block").mapInArrow(run, "path string, block bigint, digest binary")
    in_order = F.array_sort(F.collect_list(F.struct("block", "digest")))
    return digests.groupBy("path").agg(F.sha2(F.array_join(F.transform(in_order, lambda b: F.hex(b["digest"])), ""), 256).alias("digest"))


def file_statuses(files: DataFrame, record_length: int, opener: str = "") -> DataFrame:
    """``path, length, records, status`` of every file: empty, ragged, resent or loaded.

    Of files with equal bytes the first to land is loaded, of those the one with the smallest path.
    """
    whole = (F.col("length") > 0) & (F.col("length") % record_length == 0)
    repeated = files.where(whole).groupBy("length").count().where("count > 1")
    digests = block_digests(files.join(repeated, "length", "left_semi"), opener=opener)
    copies = files.join(digests, "path").groupBy("length", "digest").agg(
        F.min(F.struct("modified", "path"))["path"].alias("first"), F.collect_list("path").alias("paths")
    )
    resent = copies.select("first", F.explode("paths").alias("path")).where("path != first").select("path", F.lit(True).alias("resent"))
    status = F.when(F.col("length") == 0, "empty").when(~whole, "ragged").when(F.col("resent"), "resent").otherwise("loaded")
    return files.join(resent, "path", "left").select("path", "length", F.expr(f"length div {record_length}").alias("records"), status.alias("status"))


def typed_records(raw: DataFrame, source: LandedLayout) -> DataFrame:
    """Decoded records; those of a feed say in ``view`` which table they belong to and fill only its column."""
    encoding = encoding_flag(source.encoding)
    columns = layout_columns(source.layout, F.col("record"), encoding)
    if not source.views:
        return raw.select("file", "record_no", *columns)
    first = F.substring("record", 1, 1)
    kind = bytes_to_text_by_flag(first, encoding) if isinstance(encoding, Column) else bytes_to_text(first, encoding)
    view = reduce(lambda rest, code: F.when(kind == code, source.views[code]).otherwise(rest), source.views, F.lit(REJECTS))
    typed = raw.select("file", "record_no", "record", *columns).withColumn("view", view)
    own = [F.when(F.col("view") == name, F.col(name)).alias(name) for name in source.views.values()]
    return typed.select("file", "record_no", *own, F.when(F.col("view") == REJECTS, F.col("record")).alias("record"), "view")


def load_landing_zone(spark: SparkSession, sources: Mapping[str, LandedLayout], output: str, opener: str = "") -> DataFrame:
    """Load every source into typed tables below ``output``, replacing the earlier load; report on each file.

    The report has ``layout, file, status, records, loaded, rejected``: whole
    records in the file, and how many of them are in the tables and among the
    rejects.  It is kept beside the tables.  All inputs are listed before anything is written, so a missing folder
    changes nothing.  Inputs and output can be on any storage (see :func:`ledgerloom.sources.extract_sink.storage`);
    Spark must know the output's.  Read the tables with :func:`read_landing_table`.
    """
    listed = {name: list_files(spark, source.folder, opener) for name, source in sources.items()}
    load = f"{output.rstrip('/')}/load-{uuid.uuid4().hex}"
    schemas, reports = {}, []
    for name, source in sources.items():
        statuses = written(file_statuses(listed[name], source.layout.length, opener), f"{load}/files/{name}")
        accepted = [tuple(row) for row in statuses.where("status = 'loaded'").orderBy("path").select("path", "length").toLocalIterator()]
        typed = typed_records(read_fixed_length(spark, accepted, source.layout.length, opener=opener), source)
        schemas[name] = typed.schema.json()
        typed.write.partitionBy(*["view"] * bool(source.views)).parquet(f"{load}/{name}")
        loaded = spark.read.schema(typed.schema).parquet(f"{load}/{name}").select("file", (F.col("view") == REJECTS if source.views else F.lit(False)).alias("reject"))
        per_file = loaded.groupBy(F.col("file").alias("path")).agg(F.count_if(~F.col("reject")).alias("loaded"), F.count_if("reject").alias("rejected"))
        counts = [F.coalesce(column, F.lit(0)).cast("bigint").alias(column) for column in ("loaded", "rejected")]
        reports.append(statuses.join(per_file, "path", "left").select(F.lit(name).alias("layout"), F.col("path").alias("file"), "status", "records", *counts))
    report = reduce(DataFrame.union, reports)
    report.write.parquet(f"{load}/{REPORT}")
    system, path = storage(f"{output.rstrip('/')}/{POINTER}", opener)
    with system.open_output_stream(path) as pointer:
        pointer.write(json.dumps({"load": load, "schemas": schemas | {REPORT: report.schema.json()}}).encode())
    return read_landing_table(spark, output, REPORT, opener=opener)


def read_landing_table(spark: SparkSession, output: str, table: str, view: str | None = None, opener: str = "") -> DataFrame:
    """A table of the last complete load: that of a layout, ``report``, or one ``view`` of a feed.

    The records that a feed's views don't cover are its view ``rejects``, as bytes.
    """
    system, path = storage(f"{output.rstrip('/')}/{POINTER}", opener)
    with system.open_input_file(path) as pointer:
        current = json.loads(pointer.read())
    rows = spark.read.schema(StructType.fromJson(json.loads(current["schemas"][table]))).parquet(f"{current['load']}/{table}")
    if view is None:
        return rows
    return rows.where(F.col("view") == view).select("file", "record_no", "record" if view == REJECTS else f"{view}.*")
