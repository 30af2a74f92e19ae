"""Outgoing extracts read back: card records with every overflow choice, and feeds that reconcile."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.layouts import trxn_layout
from ledgerloom.plans import exports, feeds, ledger
from ledgerloom.sources.extracts import read_extract, read_extract_folder

# Card rows made up for the test.
ROWS = [
    ("12", "2025-03-01 10:11:12", "$-1.239"),
    ("12", "2025-03-01 10:11:12", "$-1.239"),
    ("3", "2025-03-02", "$-0.001"),
    ("5123456789", None, "$10000002.5"),
    ("4", "soon", "$00000000007"),
    ("x1", "2025-03-01", "$1"),
    (None, "2025-03-01", "1.00"),
]


def test_card_export(spark, tmp_path):
    rows = spark.createDataFrame(ROWS, "id string, date string, amount string")
    folder = str(tmp_path / "cards")
    got = exports.export_card_transactions(rows, folder, "truncate").collect()
    cut = {r.id: r.cut for r in got}
    assert len(got) == len(ROWS) and cut["5123456789"] == ["trxn_amnt", "trxn_id"] and not cut["4"] and not cut["x1"]
    assert {r.id for r in got if r.record is None} == {"x1", None}
    [negative_zero] = [bytes(r.record) for r in got if r.id == "3"]
    assert negative_zero.hex().startswith("000000003f") and negative_zero.hex().endswith("000000000c")
    back = Counter(
        (r.trxn_id, r.trxn_dt, r.trxn_tm, r.trxn_amnt) for r in read_extract(read_extract_folder(spark, folder), trxn_layout(), "ebcdic").collect()
    )
    assert back == Counter(
        {
            (12, "20250301", "101112", Decimal("-1.23")): 2,
            (3, "20250302", "000000", Decimal("0.00")): 1,
            (123456789, "", "", Decimal("2.50")): 1,
            (4, "", "", Decimal("7.00")): 1,
        }
    )
    rejected = exports.export_card_transactions(rows, folder, "reject")
    assert rejected.where("record is null").count() == 3 and rejected.where(F.size("cut") > 0).count() == 0
    with pytest.raises(Exception, match="too large"):
        exports.export_card_transactions(rows, folder)


def test_daily_feeds_reconcile(spark, small, tmp_path):
    folder = str(tmp_path / "feeds")
    written = exports.export_daily_feeds(ledger.ledger_records(spark, small), folder)
    files = read_extract_folder(spark, folder)
    report = feeds.reconcile(feeds.feed_fields(files), files).collect()
    readable = ledger.ledger_records(spark, small).where("post_date is not null and acct_id is not null and trxn_amt is not null")
    expected = {}
    for r in sorted(readable.collect(), key=lambda r: (r.file, r.record_no)):
        expected.setdefault(r.post_date, []).append((r.acct_id, r.channel_code, r.trxn_amt))
    assert {r.bus_date: (r.details, r.detail_total, r.issues) for r in report} == {
        date: (len(rows), sum(row[2] for row in rows), []) for date, rows in expected.items()
    }
    details = feeds.feed_fields(files).where("rec_type = 'D'").collect()
    got = {}
    for r in sorted(details, key=lambda r: (r.file, r.record_no)):
        got.setdefault(int(r.file[-12:-4]), []).append((int(r.acct_id), r.all_codes[0], r.amount))
    assert got == {date: [(int(a), c, v) for a, c, v in rows] for date, rows in expected.items()}
    assert written.count() == sum(len(rows) + 2 for rows in expected.values())
    rejected = spark.read.parquet(f"{folder}_rejected").count()
    assert rejected + readable.count() == ledger.ledger_records(spark, small).count()
