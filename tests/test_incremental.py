"""Re-runnable loading: a stopped run leaves nothing visible and the rerun loads each file once."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest

from ledgerloom.layouts import trxn_layout
from ledgerloom.plans.incremental import load_new_files, read_loaded
from ledgerloom.sources.extracts import read_extract
from ledgerloom.sources.landing import LISTING_SCHEMA, read_landed_files


def record(i: int) -> bytes:
    return bytes.fromhex(f"{i:09d}F") + "20250101120000".encode("cp037") + bytes.fromhex(f"{i:09d}C")


# Listing rows made up for the test; file 99 is deliberately ragged.
def listing(spark, names):
    rows = []
    for n in names:
        content = b"".join(record(n * 100 + k) for k in range(3)) if n != 99 else record(1) + b"\n"
        rows.append((f"/landing/trxn/ebcdic/F{n}.dat", datetime(2025, 1, n % 28 + 1), len(content), content))
    return spark.createDataFrame(rows, LISTING_SCHEMA)


class Stop(RuntimeError):
    pass


def test_stop_and_rerun_load_each_file_once(spark, tmp_path):
    table = str(tmp_path / "table")
    load_new_files(listing(spark, [1, 2]), trxn_layout(), table)

    def stop(_):
        raise Stop()

    with pytest.raises(Stop):
        load_new_files(listing(spark, [1, 2, 3, 99]), trxn_layout(), table, before_commit=stop)
    assert Counter(r.file for r in read_loaded(spark, table).collect()) == Counter({"/landing/trxn/ebcdic/F1.dat": 3, "/landing/trxn/ebcdic/F2.dat": 3})
    load_new_files(listing(spark, [1, 2, 3, 99]), trxn_layout(), table)
    load_new_files(listing(spark, [1, 2, 3, 4, 99]), trxn_layout(), table)
    got = Counter(tuple(r) for r in read_loaded(spark, table).collect())
    want = Counter(tuple(r) for r in read_extract(listing(spark, [1, 2, 3, 4]), trxn_layout()).collect())
    assert got == want
    rejected = {r.file for r in spark.read.parquet(os.path.join(table, "rejected")).collect()}
    assert rejected == {"/landing/trxn/ebcdic/F99.dat"}


def test_reads_real_landed_files(spark, tmp_path):
    root = tmp_path / "landing" / "trxn" / "ascii"
    root.mkdir(parents=True)
    (root / "A.dat").write_bytes(bytes.fromhex("000000001F") + b"20250101120000" + bytes.fromhex("000000150C"))
    files = read_landed_files(spark, str(tmp_path / "landing"))
    rows = read_extract(files, trxn_layout()).collect()
    assert [(r.trxn_id, r.trxn_dt, r.trxn_tm, str(r.trxn_amnt)) for r in rows] == [(1, "20250101", "120000", "1.50")]
