"""Writer jobs: conforming caller text, record bytes, call replay and the extract sink."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_DOWN, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.conform import fit_number, fit_text
from ledgerloom.plans import writers
from ledgerloom.sources.extracts import read_extract_folder, write_extract
from ledgerloom.sources.landing import cut_records

from . import bruteforce


def py_number(text: str, int_digits: int, scale: int, signed: bool = True):
    """COBOL-style assignment of numeric text, written out case by case."""
    t = text.strip(" ")
    neg = t.startswith("-") or t.endswith("-")
    if t.startswith("-") and t.endswith("-") and len(t) > 1:
        return None
    body = t.strip("-")
    if not re.fullmatch(r"[0-9]+(\.[0-9]*)?|\.[0-9]+", body) or t.count("-") > 1:
        return None
    whole, _, frac = body.partition(".")
    whole = int(whole or "0") % 10**int_digits
    value = Decimal(f"{whole}.{frac or '0'}").quantize(Decimal(1).scaleb(-scale), rounding=ROUND_DOWN)
    return -value if neg and signed else value


@pytest.mark.parametrize(
    "text, expected",
    [
        ("-123.45", Decimal("-123.45")),
        ("  250.75 ", Decimal("250.75")),
        ("250.75-", Decimal("-250.75")),
        ("-1.239", Decimal("-1.23")),
        ("12.5", Decimal("12.50")),
        ("12345678.91", Decimal("2345678.91")),
        ("N/A", None),
        ("1.2.3", None),
        ("-", None),
        ("", None),
        ("7", Decimal("7.00")),
        (".5", Decimal("0.50")),
    ],
)
def test_amount_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(fit_number(F.col("v"), 7, 2).alias("x")).first().x == expected
    assert py_number(text, 7, 2) == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_conform_matches_python(spark, data_root, name):
    tables = os.path.join(data_root, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    calls = {r["call_seq"]: r for r in bruteforce.rows(tables, "ledger_postings")}
    for r in writers.conform_numbers(spark, tables).collect():
        c = calls[r.call_seq]
        assert r.trxn_amt == py_number(c["trxn_amt"], 7, 2)
        acct = py_number(c["acct_id"], 12, 0, signed=False)
        assert r.acct_id == (int(acct) if acct is not None else None)
        for f, n in (("trxn_date", 8), ("trxn_time", 6), ("post_date", 8), ("post_time", 6)):
            v = py_number(c[f], n, 0, signed=False)
            assert getattr(r, f) == (int(v) if v is not None else None)
    for r in writers.conform_text(spark, tables).collect():
        c = calls[r.call_seq]
        for f, n in writers.LEDGER_TEXT_WIDTHS.items():
            assert getattr(r, f) == c[f][:n].ljust(n)


def test_ledger_record_golden_bytes(spark):
    # The ledger writer's sample call, and the bytes of its EBCDIC record.
    call = [(1, "TRX0000003", "123456", "1800.25", "D", "20250919", "235840", "20250920", "001510", "INR", "MOB", "LATE NIGHT TXN", "/out/x.dat")]
    schema = "call_seq bigint, trxn_id string, acct_id string, trxn_amt string, trxn_type string, trxn_date string, trxn_time string, post_date string, post_time string, currency_code string, channel_code string, trxn_desc string, target_file string"
    records, rejected = writers.ledger_writes(spark.createDataFrame(call, schema), "ebcdic")
    assert rejected.count() == 0
    rec = bytes(records.first().record)
    expected = (
        "E3D9E7F0F0F0F0F0F0F3" + "0000000123456F" + "000180025C" + "C4" + "F2F0F2F5F0F9F1F9" + "F2F3F5F8F4F0"
        + "F2F0F2F5F0F9F2F0" + "F0F0F1F5F1F0" + "C9D5D9" + "D4D6C2" + "D3C1E3C540D5C9C7C8E340E3E7D5404040404040"
    )
    assert rec.hex().upper() == expected


def replay_simple(calls):
    files = defaultdict(list)
    for c in sorted(calls, key=lambda c: c["call_seq"]):
        amount = py_number(c["trxn_amnt"], 7, 2)
        tid = py_number(c["trxn_id"], 9, 0, signed=False)
        if amount is None or tid is None:
            continue
        if not c["write_mode"][:1].upper() == "A":
            files[c["target_file"]] = []
        files[c["target_file"]].append((c["call_seq"], int(tid), c["trxn_dt"][:8].ljust(8), c["trxn_tm"][:6].ljust(6), amount))
    return files


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_simple_writer_replay(spark, data_root, name):
    tables = os.path.join(data_root, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    want = replay_simple(bruteforce.rows(tables, "trxn_postings"))
    got = defaultdict(list)
    for r in writers.trxn_writer_replay(spark, tables).collect():
        got[r.target_file].append(r)
        rec = bytes(r.record)
        assert len(rec) == 24 and bruteforce.packed(rec[19:24], 2) == r.trxn_amnt
    assert set(got) == {f for f, recs in want.items() if recs}
    for f, recs in want.items():
        mine = sorted(got[f], key=lambda r: r.record_no)
        assert [r.record_no for r in mine] == list(range(len(recs)))
        assert [(r.trxn_id, r.trxn_dt, r.trxn_tm, r.trxn_amnt) for r in mine] == [(i, d.rstrip(" "), t.rstrip(" "), a) for _, i, d, t, a in recs]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ledger_writer_replay(spark, data_root, name):
    tables = os.path.join(data_root, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    calls = sorted(bruteforce.rows(tables, "ledger_postings"), key=lambda c: c["call_seq"])
    accepted = defaultdict(list)
    for c in calls:
        if all(py_number(c[f], 12, 2) is not None for f in writers.NUMERIC_ARGS):
            accepted[c["target_file"]].append(c["call_seq"])
    got = defaultdict(list)
    for r in writers.ledger_writer_replay(spark, tables).collect():
        got[r.target_file].append((r.record_no, r.call_seq))
        rec = bytes(r.record)
        assert len(rec) == 77 and rec[:10].decode("latin-1").rstrip(" ") == next(c for c in calls if c["call_seq"] == r.call_seq)["trxn_id"][:10].rstrip(" ")
    assert {f: sorted(v) for f, v in got.items()} == {f: list(enumerate(seqs)) for f, seqs in accepted.items()}


def test_overwrite_and_append(spark, tmp_path):
    folder = str(tmp_path / "extract")

    def rec(i):
        return bytes([i]) * 10

    def df(ids):
        return spark.createDataFrame([(bytearray(rec(i)),) for i in ids], "record binary")

    write_extract(df([1, 2, 3]), folder, 10, "append")
    write_extract(df([3, 4]), folder, 10, "append")
    back = Counter(bytes(r.record) for r in cut_records(read_extract_folder(spark, folder), 10).collect())
    assert back == Counter([rec(1), rec(2), rec(3), rec(3), rec(4)])
    write_extract(df([9]), folder, 10, "overwrite")
    back = [bytes(r.record) for r in cut_records(read_extract_folder(spark, folder), 10).collect()]
    assert back == [rec(9)]
    write_extract(spark.createDataFrame([], "record binary"), folder, 10, "overwrite")
    assert read_extract_folder(spark, folder).count() == 0
    with pytest.raises(ValueError):
        write_extract(df([1]), folder, 10, "rewrite")
    with pytest.raises(Exception, match="bytes where 10 are required"):
        write_extract(spark.createDataFrame([(bytearray(b"short"),)], "record binary"), folder, 10, "overwrite")
    assert read_extract_folder(spark, folder).count() == 0


def test_one_file_per_target_in_order(spark, tmp_path):
    folder = str(tmp_path / "targets")
    rows = [(f"out/F{i % 3}.dat", i, bytearray(f"{i:04d}".encode())) for i in range(30)]
    df = spark.createDataFrame(rows, "target string, record_no int, record binary").repartition(7)
    write_extract(df, folder, 4, "overwrite", target_col="target", order_col="record_no")
    files = read_extract_folder(spark, folder).collect()
    assert len(files) == 3
    for f in files:
        k = int(f.path[-5])
        assert bytes(f.content) == b"".join(f"{i:04d}".encode() for i in range(30) if i % 3 == k)


def test_fit_text_keeps_leading_spaces(spark):
    df = spark.createDataFrame([(" ab",), ("abcdefghijk",), (None,)], T.StructType([T.StructField("v", T.StringType())]))
    assert [r.x for r in df.select(fit_text(F.col("v"), 4).alias("x")).collect()] == [" ab ", "abcd", "    "]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(writers.conform_numbers, writers.CONFORM_NUMBERS_SQL), (writers.conform_text, writers.CONFORM_TEXT_SQL)])
def test_conform_matches_result_sql(spark, data_root, name, job, sql):
    import duckdb

    tables = os.path.join(data_root, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ledger_postings AS SELECT * FROM read_parquet('{os.path.join(tables, 'ledger_postings.parquet')}')")
    assert Counter(tuple(r) for r in job(spark, tables).collect()) == Counter(con.sql(sql).fetchall())
