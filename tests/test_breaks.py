"""Matching details with bookings, against a plain record-by-record version."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.plans.breaks import booking_breaks, feed_booking_breaks, match_counts, unmatched

COLUMNS = "side string, file string, record_no bigint, account string, business_date int, amount decimal(9,2)"


def next_day(day):
    try:
        return int((datetime.strptime(str(day), "%Y%m%d") + timedelta(1)).strftime("%Y%m%d"))
    except ValueError:
        return None


def match_one_by_one(details, bookings):
    """``{(account, date): [booked, late, differs, unbooked, unexpected]}`` with lists of records."""
    found = {(r[3], r[4]): [0] * 5 for r in details + bookings}
    details, bookings = list(details), list(bookings)
    rules = [
        lambda d, b: d[5] is not None and d[3:] == b[3:],
        lambda d, b: d[5] is not None and (d[3], d[5]) == (b[3], b[5]) and next_day(d[4]) == b[4],
        lambda d, b: d[3:5] == b[3:5],
    ]
    for place, pairs in enumerate(rules):
        for detail in list(details):
            partner = next((b for b in bookings if None not in (*detail[3:5], *b[3:5]) and pairs(detail, b)), None)
            if partner:
                details.remove(detail)
                bookings.remove(partner)
                found[detail[3:5]][place] += 1
    for place, rest in ((3, details), (4, bookings)):
        for record in rest:
            found[record[3:5]][place] += 1
    return found


def test_rounds_match_like_single_records(spark, tmp_path):
    rng = random.Random(5)
    days = [20250227, 20250228, 20250230, 20250301, 20250302, None]
    items = [
        (rng.choice(["detail", "booking"]), f"F{i % 3}", i, rng.choice(["A", "A", "B", None]), rng.choice(days), rng.choice([Decimal("1.00"), Decimal("2.00"), Decimal("-1.00"), None]))
        for i in range(600)
    ]
    table = spark.createDataFrame(items, COLUMNS)
    side = F.col("side")
    report = booking_breaks(table.where(side == "detail"), table.where(side == "booking"), str(tmp_path / "out"))
    expected = match_one_by_one([i for i in items if i[0] == "detail"], [i for i in items if i[0] == "booking"])
    assert {(r[0], r[1]): list(r[2:]) for r in report.collect()} == expected

    listed = [tuple(r) for r in spark.read.parquet(str(tmp_path / "out" / "unmatched")).collect()]
    assert len(listed) == len(set(listed)) and set(listed) <= set(items)
    sides = Counter((r[0], r[3], r[4]) for r in listed)
    assert sides == Counter({(s, *key): n[place] for key, n in expected.items() for s, place in (("detail", 3), ("booking", 4)) if n[place]})


def test_no_records(spark):
    nothing = spark.createDataFrame([], COLUMNS)
    assert match_counts(nothing).isEmpty() and unmatched(nothing, match_counts(nothing)).isEmpty()


def test_every_detail_and_booking_is_counted_once(spark, small):
    from tests.bruteforce import records, rows

    got = feed_booking_breaks(spark, small).collect()
    feeds = [r for f in rows(small, "ledger_feed") for _, _, r in records(f["path"], f["content"], 80)]
    booked = [r for f in rows(small, "booking_extract") for _, _, r in records(f["path"], f["content"], 77)]
    assert sum(r.booked + r.late + r.differs + r.unbooked for r in got) == sum(r[:1] == b"\xc4" for r in feeds)
    assert sum(r.booked + r.late + r.differs + r.unexpected for r in got) == len(booked)
