"""Field codecs: golden bytes, every byte value, and random values against Python."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.codepage import bytes_to_text, text_to_bytes
from ledgerloom.functions.fields import (
    binary_bytes,
    binary_value,
    display_bytes,
    display_value,
    packed_bytes,
    packed_value,
    text_bytes,
)

from . import bruteforce


def one(spark, value, dtype, expr):
    df = spark.createDataFrame([(value,)], T.StructType([T.StructField("v", dtype)]))
    return df.select(expr(F.col("v")).alias("out")).first()["out"]


def many(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], T.StructType([T.StructField("i", T.IntegerType()), T.StructField("v", dtype)]))
    return [r["out"] for r in df.select("i", expr(F.col("v")).alias("out")).orderBy("i").collect()]


def test_every_byte_decodes_like_python_cp037(spark):
    raw = bytes(range(256))
    assert one(spark, raw, T.BinaryType(), lambda c: bytes_to_text(c, "ebcdic")) == raw.decode("cp037")
    assert one(spark, raw, T.BinaryType(), lambda c: bytes_to_text(c, "ascii")) == raw.decode("latin-1")


def test_every_byte_round_trips(spark):
    raw = bytes(range(256))
    back = one(spark, raw, T.BinaryType(), lambda c: text_to_bytes(bytes_to_text(c, "ebcdic"), "ebcdic"))
    assert bytes(back) == raw


def test_simple_transaction_golden_bytes(spark):
    # Sample values of the simple transaction layout and their stored bytes.
    assert bytes(one(spark, 1, T.IntegerType(), lambda c: packed_bytes(c, 5, 0, False))).hex().upper() == "000000001F"
    assert bytes(one(spark, "20251220", T.StringType(), lambda c: text_bytes(c, 8, "ebcdic"))).hex().upper() == "F2F0F2F5F1F2F2F0"
    assert bytes(one(spark, "213010", T.StringType(), lambda c: text_bytes(c, 6, "ebcdic"))).hex().upper() == "F2F1F3F0F1F0"
    amount = Decimal("-250.75")
    assert bytes(one(spark, amount, T.DecimalType(9, 2), lambda c: packed_bytes(c, 5, 2, True))).hex().upper() == "000025075D"
    assert bytes(one(spark, "213010", T.StringType(), lambda c: text_bytes(c, 6, "ascii"))).hex().upper() == "323133303130"


def test_binary_income_golden_bytes(spark):
    assert bytes(one(spark, 9_999_999_999, T.LongType(), lambda c: binary_bytes(c, 8))).hex().upper() == "00000002540BE3FF"
    raw = bytes.fromhex("00000002540BE3FF")
    assert one(spark, raw, T.BinaryType(), lambda c: binary_value(c, 0, 8, T.LongType())) == 9_999_999_999


@pytest.mark.parametrize(
    "hexbytes, expected",
    [
        ("000025075D", Decimal("-250.75")),
        ("000025075C", Decimal("250.75")),
        ("000025075F", Decimal("250.75")),
        ("000025075B", Decimal("-250.75")),
        ("000000000D", Decimal("0.00")),
        ("999999999C", Decimal("9999999.99")),
        ("000000001D", Decimal("-0.01")),
        ("0000001E2C", None),
        ("4040404040", None),
        ("0000000000", None),
        ("00000000C0", None),
    ],
)
def test_packed_decimal_edge_cases(spark, hexbytes, expected):
    raw = bytes.fromhex(hexbytes)
    assert one(spark, raw, T.BinaryType(), lambda c: packed_value(c, 0, 5, T.DecimalType(9, 2), 2)) == expected


@settings(max_examples=25, deadline=None)
@given(st.lists(st.binary(min_size=5, max_size=5), min_size=1, max_size=40))
def test_packed_decoder_matches_python(spark, values):
    got = many(spark, values, T.BinaryType(), lambda c: packed_value(c, 0, 5, T.DecimalType(9, 2), 2))
    assert got == [bruteforce.packed(v, 2) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.decimals(min_value=Decimal("-9999999.99"), max_value=Decimal("9999999.99"), places=2), min_size=1, max_size=40))
def test_packed_round_trip(spark, values):
    encoded = many(spark, values, T.DecimalType(9, 2), lambda c: packed_bytes(c, 5, 2, True))
    assert [bruteforce.packed(bytes(b), 2) for b in encoded] == values


@settings(max_examples=20, deadline=None)
@given(st.lists(st.binary(min_size=6, max_size=6), min_size=1, max_size=40))
def test_display_decoder_matches_python(spark, values):
    got = many(spark, values, T.BinaryType(), lambda c: display_value(bytes_to_text(c, "ebcdic"), 0, 6, T.IntegerType()))
    assert got == [bruteforce.display(v, "cp037") for v in values]


def test_display_keeps_value_not_zeros(spark):
    raw = "001510".encode("cp037")
    assert one(spark, raw, T.BinaryType(), lambda c: display_value(bytes_to_text(c, "ebcdic"), 0, 6, T.IntegerType())) == 1510
    assert bytes(one(spark, 1510, T.IntegerType(), lambda c: display_bytes(c, 6, "ebcdic"))) == raw
    # An ASCII digit byte is not a digit in an EBCDIC file.
    assert one(spark, b"001510", T.BinaryType(), lambda c: display_value(bytes_to_text(c, "ebcdic"), 0, 6, T.IntegerType())) is None


def test_null_number_fails_the_job(spark):
    with pytest.raises(Exception, match="null value for packed field"):
        one(spark, None, T.DecimalType(9, 2), lambda c: packed_bytes(c, 5, 2, True, "amount"))


def test_text_is_cut_padded_and_null_is_spaces(spark):
    assert bytes(one(spark, "ABCDEFGHIJKL", T.StringType(), lambda c: text_bytes(c, 10, "ebcdic"))) == "ABCDEFGHIJ".encode("cp037")
    assert bytes(one(spark, "ÄÖ", T.StringType(), lambda c: text_bytes(c, 4, "ebcdic"))) == "ÄÖ  ".encode("cp037")
    assert bytes(one(spark, None, T.StringType(), lambda c: text_bytes(c, 3, "ebcdic"))) == b"\x40\x40\x40"


@pytest.mark.parametrize("codepage", ["cp500", "cp273", "cp1140"])
def test_other_ebcdic_code_pages(spark, codepage):
    raw = bytes(range(256))
    assert one(spark, raw, T.BinaryType(), lambda c: bytes_to_text(c, codepage)) == raw.decode(codepage)
    back = one(spark, raw, T.BinaryType(), lambda c: text_to_bytes(bytes_to_text(c, codepage), codepage))
    assert bytes(back) == raw


@pytest.mark.parametrize("name", ["utf-8", "utf-16", "no-such-codepage"])
def test_unsuitable_encodings_are_rejected(name):
    from ledgerloom.functions.codepage import codec_name

    with pytest.raises(ValueError):
        codec_name(name)


@pytest.mark.parametrize(
    ("write", "value", "kept"),
    [
        (lambda c, mode: packed_bytes(c, 5, 0, False, "id", mode), 12345678901, "345678901F"),
        (lambda c, mode: packed_bytes(c, 5, 2, True, "amount", mode), -12345678901, "567890100D"),
        (lambda c, mode: packed_bytes(c, 5, 0, False, "id", mode), -7, "000000007F"),
        (lambda c, mode: display_bytes(c, 4, "ascii", "count", mode), 12345, "32333435"),
        (lambda c, mode: display_bytes(c, 4, "ascii", "count", mode), -12, "30303132"),
        (lambda c, mode: binary_bytes(c, 2, "number", mode), 65537, "0001"),
    ],
)
def test_numbers_that_do_not_fit(spark, write, value, kept):
    assert bytes(one(spark, value, T.LongType(), lambda c: write(c, "truncate"))).hex().upper() == kept
    with pytest.raises(Exception, match="doesn't fit"):
        one(spark, value, T.LongType(), lambda c: write(c, "raise"))
