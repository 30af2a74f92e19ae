"""Header/detail/trailer feeds: planted faults, reconciliation and rebuilt feeds."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerloom.plans import feeds
from ledgerloom.sources.landing import LISTING_SCHEMA

from . import bruteforce


def packed(value: Decimal, size: int) -> bytes:
    cents = int(abs(value) * 100)
    return bytes.fromhex(f"{cents:0{2 * size - 1}d}" + ("D" if value < 0 else "C"))


def header(name: str, day: str) -> bytes:
    return ("H" + name.ljust(20) + day + "120000").ljust(80).encode("cp037")


def detail(acct: str, codes: list[str], amount: Decimal, count: int | None = None) -> bytes:
    n = len(codes) if count is None else count
    head = ("D" + acct.ljust(12) + str(n) + "".join(c.ljust(3) for c in codes).ljust(15)).encode("cp037")
    return head + packed(amount, 5) + b"\x40" * 46


def trailer(count: int, total: Decimal) -> bytes:
    return ("T" + f"{count:09d}").encode("cp037") + packed(total, 7) + b"\x40" * 63


D1 = detail("000000000001", ["PUR", "ATM"], Decimal("10.50"))
D2 = detail("000000000002", ["DEP"], Decimal("-3.25"))
D3 = detail("000000000001", ["CHQ", "WDL", "INT"], Decimal("100.00"), count=1)  # stale codes beyond the count

# Feed files made up for the test, each with one planted fault (or none).
FEEDS = {
    "/landing/feeds/ebcdic/OK.dat": header("GOOD", "20250101") + D1 + D2 + trailer(2, Decimal("7.25")),
    "/landing/feeds/ebcdic/COUNT.dat": header("GOOD", "20250101") + D1 + D2 + trailer(3, Decimal("7.25")),
    "/landing/feeds/ebcdic/TOTAL.dat": header("GOOD", "20250102") + D1 + D2 + trailer(2, Decimal("7.26")),
    "/landing/feeds/ebcdic/NOTRL.dat": header("GOOD", "20250102") + D1,
    "/landing/feeds/ebcdic/NOHDR.dat": D1 + trailer(1, Decimal("10.50")),
    "/landing/feeds/ebcdic/TWOTRL.dat": header("TWO", "20250103") + D1 + trailer(1, Decimal("10.50")) + trailer(1, Decimal("10.50")),
    "/landing/feeds/ebcdic/OTHER.dat": header("X", "20250103") + D3 + ("X" + " " * 79).encode("cp037") + trailer(1, Decimal("100.00")),
    "/landing/feeds/ebcdic/EMPTYFEED.dat": header("NONE", "20250104") + trailer(0, Decimal("0.00")),
    "/landing/feeds/ebcdic/NINE.dat": header("NINE", "20250104") + detail("000000000009", ["A", "B", "C", "D", "E"], Decimal("1.00"), count=9) + trailer(1, Decimal("1.00")),
}


@pytest.fixture(scope="module")
def planted(spark):
    rows = [(p, datetime(2025, 1, 5), len(c), c) for p, c in FEEDS.items()]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


def test_every_planted_fault_is_reported(spark, planted):
    report = {r.file.split("/")[-1]: r for r in feeds.reconcile(feeds.feed_fields(planted), planted).collect()}
    assert report["OK.dat"].issues == []
    assert report["COUNT.dat"].issues == ["count_mismatch"]
    assert report["TOTAL.dat"].issues == ["total_mismatch"]
    assert report["NOTRL.dat"].issues == ["missing_trailer"]
    assert report["NOHDR.dat"].issues == ["missing_header"]
    assert report["TWOTRL.dat"].issues == ["multiple_trailers"]
    assert report["OTHER.dat"].issues == ["unknown_record_type"]
    assert report["EMPTYFEED.dat"].issues == [] and report["EMPTYFEED.dat"].detail_total is None
    assert report["NINE.dat"].issues == []
    assert report["OK.dat"].detail_total == Decimal("7.25") and report["OK.dat"].feed_name == "GOOD"


def test_counted_codes_drop_stale_slots(spark, planted):
    fields = feeds.feed_fields(planted).where("rec_type = 'D'")
    codes = {(r.file.split("/")[-1], r.record_no): r.codes for r in fields.select("file", "record_no", feeds.counted_codes(fields).alias("codes")).collect()}
    assert codes[("OK.dat", 1)] == ["PUR", "ATM"]
    assert codes[("OTHER.dat", 1)] == ["CHQ"]
    assert codes[("NINE.dat", 1)] == ["A", "B", "C", "D", "E"]


def test_rebuilt_feeds_balance(spark, planted):
    rebuilt = feeds.rebuild_feeds(planted)
    rows = sorted(((r.file, r.record_no, bytes(r.record)) for r in rebuilt.collect()))
    files = {f for f, _, _ in rows}
    assert "/landing/feeds/ebcdic/NOHDR.dat" not in files and len(files) == len(FEEDS) - 1
    relisted = [(f, datetime(2025, 1, 6), 0, b"".join(r for ff, _, r in rows if ff == f)) for f in files]
    relisted = [(f, m, len(c), c) for f, m, _, c in relisted]
    again = spark.createDataFrame(relisted, LISTING_SCHEMA)
    report = feeds.reconcile(feeds.feed_fields(again), again).collect()
    assert all(r.issues == [] for r in report)
    by_file = {f: [(n, r) for ff, n, r in rows if ff == f] for f in files}
    ok = by_file["/landing/feeds/ebcdic/OK.dat"]
    assert [r for _, r in ok] == [FEEDS["/landing/feeds/ebcdic/OK.dat"][i * 80 : (i + 1) * 80] for i in range(4)]
    other = by_file["/landing/feeds/ebcdic/OTHER.dat"]
    assert len(other) == 3 and other[-1][1] == trailer(1, Decimal("100.00"))


def test_control_totals_include_files_without_details(spark, planted):
    totals = {r.file.split("/")[-1]: (r.detail_count, r.detail_total, r.bad_amounts) for r in feeds.feed_control_totals(planted).collect()}
    assert totals["EMPTYFEED.dat"] == (0, Decimal("0.00"), 0)
    assert totals["OK.dat"] == (2, Decimal("7.25"), 0)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reconciliation_matches_python(spark, data_root, name):
    tables = os.path.join(data_root, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    want = bruteforce.reconcile(tables)
    got = {r.file: r.asDict() for r in feeds.feed_reconciliation(spark, tables).collect()}
    assert set(got) == set(want)
    for f, w in want.items():
        g = got[f]
        assert {k: g[k] for k in w} == w
    summary = {(r.bus_date, r.feed_name): r for r in feeds.feed_business_day_summary(spark, tables).collect()}
    files = Counter((w["bus_date"], w["feed_name"]) for w in want.values())
    assert {k: v.files for k, v in summary.items()} == dict(files)
    balanced = Counter((w["bus_date"], w["feed_name"]) for w in want.values() if not w["issues"] and w["headers"] == 1 and w["trailers"] == 1)
    assert {k: v.balanced_files for k, v in summary.items() if v.balanced_files} == dict(balanced)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_code_frequencies_and_accounts(spark, data_root, name):
    tables = os.path.join(data_root, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    _, recs = bruteforce.feed_rows(tables)
    dets = [r for r in recs if r["rec_type"] == "D"]
    occ, holders = Counter(), {}
    for r in dets:
        n = r["txn_count"]
        for c in (r["codes"][: min(n, 5)] if n is not None else []):
            if c:
                occ[c] += 1
                holders.setdefault(c, set()).add((r["file"], r["record_no"]))
    got = {r.code: (r.occurrences, r.details, r.feeds) for r in feeds.feed_code_frequencies(spark, tables).collect()}
    assert got == {c: (occ[c], len(holders[c]), len({f for f, _ in holders[c]})) for c in occ}
    accounts = {}
    for r in dets:
        a = accounts.setdefault(r["acct_id"], [0, set(), Decimal("0.00"), None])
        a[0] += 1
        a[1].add(r["file"])
        if r["amount"] is not None:
            a[2] += r["amount"]
            a[3] = r["amount"] if a[3] is None else max(a[3], r["amount"])
    got = {r.acct_id: (r.details, r.feeds, r.total, r.largest) for r in feeds.feed_account_totals(spark, tables).collect()}
    assert got == {k: (v[0], len(v[1]), v[2], v[3]) for k, v in accounts.items()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (feeds.control_totals, feeds.CONTROL_TOTALS_SQL),
        (feeds.feed_account_totals, feeds.FEED_ACCOUNT_TOTALS_SQL),
        (feeds.feed_reconciliation, feeds.FEED_RECONCILIATION_SQL),
        (feeds.split_record_types, feeds.SPLIT_RECORD_TYPES_SQL),
        (feeds.feed_to_parquet, feeds.FEED_DETAILS_SQL),
        (feeds.counted_arrays, feeds.COUNTED_ARRAYS_SQL),
        (feeds.feed_code_frequencies, feeds.FEED_CODE_FREQUENCIES_SQL),
        (feeds.feed_business_day_summary, feeds.FEED_BUSINESS_DAY_SUMMARY_SQL),
    ],
)
def test_feed_jobs_match_result_sql(spark, data_root, name, job, sql):
    import duckdb

    tables = os.path.join(data_root, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ledger_feed AS SELECT * FROM read_parquet('{os.path.join(tables, 'ledger_feed.parquet')}')")

    def norm(row):
        return tuple(tuple(v) if isinstance(v, list) else v for v in row)

    assert Counter(norm(r) for r in job(spark, tables).collect()) == Counter(norm(r) for r in con.sql(sql).fetchall())
