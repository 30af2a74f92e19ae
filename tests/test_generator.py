"""Made-up transactions: deterministic, in range, and an exact round trip through an extract."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

from ledgerloom.layouts import trxn_layout
from ledgerloom.plans.generator import generate_transactions, write_transactions
from ledgerloom.sources.extracts import read_extract, read_extract_folder

from . import bruteforce

AS_OF = datetime(2025, 12, 20, 21, 30, 10)


def test_same_rows_for_any_partitioning(spark):
    one = generate_transactions(spark, 500, 7, AS_OF, seed=3).collect()
    many = generate_transactions(spark, 500, 7, AS_OF, seed=3).repartition(7).collect()
    assert Counter(map(tuple, one)) == Counter(map(tuple, many))
    assert sorted(r.trxn_id for r in one) == list(range(7, 507))
    other = generate_transactions(spark, 500, 7, AS_OF, seed=4).collect()
    assert Counter(map(tuple, one)) != Counter(map(tuple, other))


def test_values_stay_in_range(spark):
    for r in generate_transactions(spark, 2000, 1, AS_OF, seed=1).collect():
        ts = datetime.strptime(r.trxn_dt + r.trxn_tm, "%Y%m%d%H%M%S")
        assert AS_OF - timedelta(days=30) < ts <= AS_OF
        assert Decimal("-5000.00") <= r.trxn_amnt <= Decimal("5000.00")


def test_rewrite_and_append_round_trip(spark, tmp_path):
    folder = str(tmp_path / "gen")
    first = generate_transactions(spark, 300, 1, AS_OF, seed=9)
    second = generate_transactions(spark, 200, 301, AS_OF, seed=9)
    write_transactions(first, folder, "rewrite")
    write_transactions(second, folder, "append")
    files = read_extract_folder(spark, folder)
    back = read_extract(files, trxn_layout(), "ebcdic").select("trxn_id", "trxn_dt", "trxn_tm", "trxn_amnt")
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, first.union(second).collect()))
    raw = b"".join(bytes(f.content) for f in files.collect())
    assert len(raw) == 500 * 24 and all(bruteforce.packed(raw[i + 19 : i + 24], 2) is not None for i in range(0, len(raw), 24))
    write_transactions(second, folder, "rewrite")
    assert sum(r.length for r in read_extract_folder(spark, folder).select("length").collect()) == 200 * 24
