"""Fitting tables to copybooks: every reason, every choice on overflow, against a plain encoder."""

from __future__ import annotations

import re

import pytest

from ledgerloom.copybook import parse_copybook
from ledgerloom.operators.fit import fit_records
from ledgerloom.plans import cards, exports, writers
from ledgerloom.sources.extracts import read_fixed_length

# Customers made up for the test.
ROWS = [
    ("1", "Ann", "DE", "active"),
    ("000000000123456789", "x" * 50 + "   ", None, "active"),
    ("1234567890", "y" * 51, "FR", "suspended"),
    (" 42 ", "Ünal", "DE", ""),
    ("4a", "Ann", "DE", "active"),
    (None, "Ann", "DE", "active"),
    ("5", "price in €", "DE", "active"),
    ("5\n", "Ann", "DE", "active"),
]


def plain(row) -> tuple[bytes | None, list[str]]:
    number, *texts = row
    digits = (number or "").strip(" ")
    problems, refused = [], not re.fullmatch("[0-9]+", digits)
    if refused:
        problems.append("customer_id:not_a_number")
    elif len(digits.lstrip("0")) > 9:
        problems.append("customer_id:too_long")
    record = b"" if refused else bytes.fromhex(digits.zfill(9)[-9:] + "f")
    for name, text, size in zip(("name", "country", "status"), texts, (50, 20, 8)):
        text = text or ""
        if len(text.rstrip(" ")) > size:
            problems.append(f"{name}:too_long")
        try:
            record += text.ljust(size)[:size].encode("cp037") if text.encode("cp037") is not None else b""
        except UnicodeEncodeError:
            problems.append(f"{name}:not_encodable")
            refused = True
    return None if refused else record, sorted(problems)


def test_records_and_problems(spark, tmp_path):
    table = spark.createDataFrame([(*row, 1) for row in ROWS * 2], "customer_id string, name string, country string, status string, record int")
    layout = parse_copybook(exports.CUSTOMER_STATUS_COPYBOOK)
    folder = str(tmp_path / "extract")
    got = exports.export_table(table, layout, folder, on_overflow="truncate", keep=("customer_id",)).collect()
    expected = [(row[0], *plain(row)) for row in ROWS * 2]
    key = lambda row: tuple(map(repr, row))
    assert sorted([(r.customer_id, r.record and bytes(r.record), r.problems) for r in got], key=key) == sorted(expected, key=key)
    assert sorted(bytes(r.record) for r in read_fixed_length(spark, folder, 83).collect()) == sorted(record for _, record, _ in expected if record)
    assert spark.read.parquet(f"{folder}_rejected").count() == 2 * 4
    rejecting = fit_records(table, layout, on_overflow="reject")
    assert all((r.record is None) == bool(r.problems) for r in rejecting.collect())
    with pytest.raises(Exception, match="customer_id:too_long, name:too_long"):
        fit_records(table, layout).collect()
    with pytest.raises(ValueError):
        fit_records(table, layout, on_overflow="guess")


def test_customer_file(spark, small):
    source = spark.read.parquet(f"{small}/customer_status.parquet").select("customer_id", "name", "country", "status").collect()
    got = exports.table_to_extract(spark, small).collect()
    key = lambda row: tuple(map(repr, row))
    assert sorted([(r.customer_id, r.record and bytes(r.record), r.problems) for r in got], key=key) == sorted([(r[0], *plain(r)) for r in source], key=key)


def test_signed_scaled_and_nested_fields(spark):
    layout = parse_copybook(
        """
       01 REC.
          05 HEAD.
             10 AMOUNT PIC S9(3)V99 COMP-3.
             10 FILLER PIC X(2).
          05 RATE PIC 9(2)V9.
          05 NUMBER PIC 9(4) COMP.
    """
    )
    table = spark.createDataFrame([("-1.239", "4.5", "258"), ("2", "04.55", "1")], "amount string, rate string, number string")
    records = [bytes(r.record) for r in fit_records(table, layout, numbers=writers.NUMBER_TEXT).collect()]
    assert records == [b"\x00\x12\x3d\x40\x40\xf0\xf4\xf5\x01\x02", b"\x00\x20\x0c\x40\x40\xf0\xf4\xf5\x00\x01"]


def test_one_strange_character_costs_one_record(spark, small):
    calls = writers.ledger_calls(spark, small).limit(20).toPandas()
    calls[["acct_id", "trxn_amt", "trxn_date", "trxn_time", "post_date", "post_time"]] = "1"
    calls.loc[3, "trxn_desc"], calls.loc[4, "trxn_desc"] = "5 €", "x" * 20 + "€"
    records, rejected = writers.ledger_writes(spark.createDataFrame(calls))
    assert records.count() == 19
    assert [(r.call_seq, r.problems) for r in rejected.collect()] == [(calls.call_seq[3], ["trxn_desc:not_encodable"])]


def test_dollar_amounts_are_exact(spark):
    texts = ["$0.005", "$-12345678901234567.89", "$1.5\n", "1.5", "$1."]
    table = spark.createDataFrame([(t,) for t in texts], "amount string")
    got = [r[0] for r in table.select(cards.dollar_amount(table.amount)).collect()]
    assert [value and str(value.normalize()) for value in got] == ["0.005", "-12345678901234567.89", None, None, None]
