"""Structured Streaming versions of the extract and card jobs.

Every job reads a stream of landed rows: landed-file listings ``(path,
modified, length, content)`` for extracts (Parquet parts dropped into a
landing folder, or raw files through ``binaryFile``), or card rows.  Each keeps
its progress in a checkpoint folder, so a stopped job restarts after the last
committed batch.

Sinks are chosen so that a restart never writes a row twice:

* stateless record ingest uses the Parquet file sink, whose commit log makes
  each batch's files visible exactly once;
* per-file reconciliation and running totals use ``foreachBatch`` and
  write each batch to its own ``batch_id=<n>`` folder in overwrite mode, so a
  replayed batch replaces its own earlier attempt.  A batch holds the counts and
  sums of its own rows only, which :func:`read_totals` adds up, so the stream
  keeps no state however many keys there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..copybook import Layout
from ..functions.dates import card_date
from ..plans.cards import count_by_date_and_merchant
from ..plans.feeds import feed_fields, reconcile
from ..plans.ledger import channel_totals
from ..sources.csv import CARD_TRANSACTION_SCHEMA
from ..sources.extracts import read_extract
from ..sources.landing import LISTING_SCHEMA, rejected_files

BATCH_COLUMN = "batch_id"


def read_listing_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Landed-file listings arriving as Parquet parts in ``landing``."""
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def read_binary_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Raw extract files arriving in ``landing`` (any depth), as listings."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(landing).select(
        F.col("path"), F.col("modificationTime").alias("modified"), F.col("length"), F.col("content")
    )


def read_card_stream(spark: SparkSession, landing: str, fmt: str = "parquet") -> DataFrame:
    """Card transaction rows arriving in ``landing`` (Parquet parts or headered CSV)."""
    reader = spark.readStream.schema(CARD_TRANSACTION_SCHEMA)
    if fmt == "csv":
        return reader.option("header", "true").csv(landing)
    return reader.parquet(landing)


def _run(writer, once: bool) -> StreamingQuery:
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_extracts(
    listings: DataFrame,
    layout: Layout,
    output: str,
    rejects: str,
    checkpoint: str,
    once: bool = True,
) -> list[StreamingQuery]:
    """Decode arriving extract files and append their records to a Parquet table.

    Files that are not a whole number of records are appended to ``rejects``
    instead.  Returns the two running queries.
    """
    records = read_extract(listings, layout)
    main = (
        records.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", f"{checkpoint}/records")
    )
    bad = (
        rejected_files(listings, layout.length)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", rejects)
        .option("checkpointLocation", f"{checkpoint}/rejects")
    )
    return [_run(main, once), _run(bad, once)]


def write_batch_totals(
    rows: DataFrame, totals: Callable[[DataFrame], DataFrame], output: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Write ``totals`` of every batch's rows to a folder of its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        totals(batch).write.mode("overwrite").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")

    return _run(rows.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), once)


def read_totals(spark: SparkSession, output: str, keys: Sequence[str]) -> DataFrame:
    """The totals of every key over all batches written so far."""
    df = spark.read.parquet(output)
    values = [f for f in df.schema if f.name not in keys and f.name != BATCH_COLUMN]
    return df.groupBy(*keys).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in values])


def daily_merchant_counts_stream(cards: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Running per-date, per-merchant counts; rows count however late they are."""
    return write_batch_totals(cards, lambda batch: count_by_date_and_merchant(batch, strict=False), output, checkpoint, once)


def ledger_channel_totals_stream(
    listings: DataFrame, layout: Layout, output: str, checkpoint: str, once: bool = True
) -> StreamingQuery:
    """Running debit and credit totals per posting date, currency and channel."""
    return write_batch_totals(listings, lambda batch: channel_totals(read_extract(batch, layout)), output, checkpoint, once)


def feed_reconciliation_stream(listings: DataFrame, output: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Reconcile each arriving feed file once; a replayed batch replaces its own report."""

    def write(batch: DataFrame, batch_id: int) -> None:
        report = reconcile(feed_fields(batch), batch).select(
            "file",
            "details",
            F.coalesce("detail_total", F.lit(0).cast(T.DecimalType(17, 2))).alias("detail_total"),
            F.col("trailer_count").cast("int").alias("trailer_count"),
            "trailer_total",
            "issues",
        )
        report.write.mode("overwrite").parquet(f"{output}/{BATCH_COLUMN}={batch_id}")

    writer = listings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return _run(writer, once)


def windowed_merchant_counts_stream(
    cards: DataFrame,
    output: str,
    checkpoint: str,
    window: str = "1 hour",
    lateness: str = "2 hours",
    once: bool = True,
) -> StreamingQuery:
    """Counts per merchant and event-time window, emitted once the watermark closes a window.

    Rows whose event time is older than the watermark when they arrive are
    dropped, which is what bounds the state.  Rows without a readable
    date-time cannot be placed in a window and are not counted.
    """
    # Read as UTC, so that windows don't shift with the session's clock changes.
    text = F.regexp_replace(F.col("date"), "T", " ")
    in_utc = F.concat(F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(text), F.lit("Z"))
    timed = cards.select(
        F.when(card_date(F.col("date")).isNotNull(), F.try_to_timestamp(in_utc)).alias("event_time"),
        "merchant_id",
    ).where(F.col("event_time").isNotNull())
    counts = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window), "merchant_id")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "merchant_id",
            "transaction_count",
        )
    )
    writer = (
        counts.writeStream.format("parquet")
        .outputMode("append")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, once)
