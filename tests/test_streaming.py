"""Streaming jobs: stopped and restarted between arrivals, they end equal to the batch jobs."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom.layouts import ledger_layout, trxn_layout
from ledgerloom.plans import cards, extracts, feeds, ledger
from ledgerloom.sources.csv import CARD_TRANSACTION_SCHEMA
from ledgerloom.streaming import jobs

ARRIVALS = 3


def land(df, landing, order_col, after_each):
    """Append ``df`` to ``landing`` in ARRIVALS slices of ``order_col`` and run after each."""
    keys = sorted(r[0] for r in df.select(order_col).distinct().collect())
    cut = [keys[len(keys) * i // ARRIVALS] for i in range(1, ARRIVALS)] + [None]
    low = None
    for high in cut:
        part = df
        if low is not None:
            part = part.where(F.col(order_col) >= low)
        if high is not None:
            part = part.where(F.col(order_col) < high)
        part.write.mode("append").parquet(landing)
        after_each()
        low = high


@pytest.fixture
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_extract_ingest_equals_batch_conversion(spark, tables, tmp_path):
    root = str(tmp_path)

    def run():
        listings = jobs.read_listing_stream(spark, f"{root}/landing", files_per_batch=1)
        for q in jobs.ingest_extracts(listings, trxn_layout(), f"{root}/out", f"{root}/rejects", f"{root}/ck"):
            q.awaitTermination()

    land(extracts.landed(spark, tables, "trxn_extract"), f"{root}/landing", "modified", run)
    run()
    got = Counter(tuple(r) for r in spark.read.parquet(f"{root}/out").collect())
    want = Counter(tuple(r) for r in extracts.trxn_records(spark, tables).collect())
    assert got == want
    rejected = {r.file for r in spark.read.parquet(f"{root}/rejects").collect()}
    assert rejected == {r.path for r in extracts.landed(spark, tables, "trxn_extract").where("length % 24 != 0").collect()}


def test_running_counts_equal_batch_after_restarts(spark, tables, tmp_path):
    root = str(tmp_path)
    rows = cards.cards(spark, tables).withColumn("_order", F.col("id").cast("bigint"))

    def run():
        stream = jobs.read_card_stream(spark, f"{root}/landing")
        jobs.daily_merchant_counts_stream(stream, f"{root}/counts", f"{root}/ck").awaitTermination()

    land(rows, f"{root}/landing", "_order", run)
    run()
    got = Counter(tuple(r) for r in jobs.read_totals(spark, f"{root}/counts", ["transaction_date", "merchant_id"]).collect())
    want = Counter(tuple(r) for r in cards.daily_merchant_counts_lenient(spark, tables).collect())
    assert got == want


def test_ledger_totals_and_feed_reconciliation_streams(spark, tables, tmp_path):
    root = str(tmp_path)

    def run_ledger():
        stream = jobs.read_listing_stream(spark, f"{root}/ledger_landing", files_per_batch=1)
        jobs.ledger_channel_totals_stream(stream, ledger_layout(), f"{root}/totals", f"{root}/ck_ledger").awaitTermination()

    land(extracts.landed(spark, tables, "ledger_extract"), f"{root}/ledger_landing", "modified", run_ledger)
    keys = ["post_date", "currency_code", "channel_code"]
    got = Counter(tuple(r) for r in jobs.read_totals(spark, f"{root}/totals", keys).collect())
    assert got == Counter(tuple(r) for r in ledger.ledger_channel_daily_totals(spark, tables).collect())

    def run_feeds():
        stream = jobs.read_listing_stream(spark, f"{root}/feed_landing", files_per_batch=2)
        jobs.feed_reconciliation_stream(stream, f"{root}/report", f"{root}/ck_feed").awaitTermination()

    land(extracts.landed(spark, tables, "ledger_feed"), f"{root}/feed_landing", "modified", run_feeds)
    report = {r.file: (r.details, r.trailer_count, r.issues) for r in spark.read.parquet(f"{root}/report").collect()}
    batch = {r.file: (r.details, r.trailer_count, r.issues) for r in feeds.feed_reconciliation(spark, tables).collect()}
    assert report == batch


def test_windowed_counts_close_by_watermark(spark, tmp_path):
    root = str(tmp_path)
    # Card rows made up for the test: an hour of traffic, then a row two days late.
    early = [(str(i), f"2025-03-01 10:{i:02d}:00", "1", "1", "$1.00", None, "M1", None, None, None, None, None) for i in range(10)]
    later = [("100", "2025-03-03 12:00:00", "1", "1", "$1.00", None, "M1", None, None, None, None, None)]
    too_late = [("101", "2025-03-01 10:30:00", "1", "1", "$1.00", None, "M1", None, None, None, None, None)]
    closing = [("102", "2025-03-05 12:00:00", "1", "1", "$1.00", None, "M2", None, None, None, None, None)]

    def run():
        stream = jobs.read_card_stream(spark, f"{root}/landing")
        jobs.windowed_merchant_counts_stream(stream, f"{root}/windows", f"{root}/ck").awaitTermination()

    for batch in (early, later, too_late, closing):
        spark.createDataFrame(batch, CARD_TRANSACTION_SCHEMA).write.mode("append").parquet(f"{root}/landing")
        run()
    out = {(str(r.window_start), r.merchant_id): r.transaction_count for r in spark.read.parquet(f"{root}/windows").collect()}
    assert out[("2025-03-01 10:00:00", "M1")] == 10
    assert ("2025-03-03 12:00:00", "M1") in out


def test_ingest_from_raw_files_arriving_in_a_folder(spark, tmp_path):
    root = tmp_path / "raw"
    # Files made up for the test; BAD.dat is one byte longer than a record.
    records = {
        "a/ONE.dat": bytes.fromhex("000000001F") + "20250101120000".encode("cp037") + bytes.fromhex("000000150C"),
        "b/TWO.dat": bytes.fromhex("000000002F") + "20250102130000".encode("cp037") + bytes.fromhex("000000250D"),
        "b/BAD.dat": b"\x00" * 25,
    }
    out = str(tmp_path / "out")

    def run():
        listings = jobs.read_binary_stream(spark, str(root))
        for q in jobs.ingest_extracts(listings, trxn_layout(), out, str(tmp_path / "rej"), str(tmp_path / "ck")):
            q.awaitTermination()

    for rel, content in records.items():
        target = root / "ebcdic" / rel
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
        run()
    got = sorted((r.file.rsplit("/", 1)[-1], r.trxn_id, str(r.trxn_amnt)) for r in spark.read.parquet(out).collect())
    assert got == [("ONE.dat", 1, "1.50"), ("TWO.dat", 2, "-2.50")]
    assert [r.file.rsplit("/", 1)[-1] for r in spark.read.parquet(str(tmp_path / "rej")).collect()] == ["BAD.dat"]
