"""The table of latest records, merged in any number of runs, against a plain version."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.layouts import ledger_layout
from ledgerloom.plans.extracts import landed
from ledgerloom.plans.upsert import compact, live_runs, merge_files, read_merged, read_set_aside
from tests.bruteforce import ledger_rows, rows


def merged(spark, table) -> dict:
    return {r.trxn_id: r.asDict() for r in read_merged(spark, table, "trxn_id").collect()}


def latest_records(tables: str) -> dict:
    landed_at = {f["path"]: f["modified"] for f in rows(tables, "ledger_extract", ["path", "modified"])}
    found = {}
    for r in sorted(ledger_rows(tables), key=lambda r: (landed_at[r["file"]], r["file"], r["record_no"])):
        if r["trxn_id"]:
            versions = found.get(r["trxn_id"], {"versions": 0})["versions"] + 1
            found[r["trxn_id"]] = {k: v for k, v in r.items() if k not in ("record", "record_no")} | {"versions": versions}
    return found


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_any_split_into_runs_gives_the_same_table(spark, data_root, tmp_path, name):
    tables = os.path.join(data_root, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    files, expected = landed(spark, tables, "ledger_extract"), latest_records(tables)
    late, table, whole = F.pmod(F.xxhash64("path"), F.lit(2)) == 0, str(tmp_path / "runs"), str(tmp_path / "whole")
    merge_files(files.where(late), ledger_layout(), "trxn_id", table)
    merge_files(files, ledger_layout(), "trxn_id", table)
    merge_files(files, ledger_layout(), "trxn_id", table)
    merge_files(files, ledger_layout(), "trxn_id", whole)
    assert merged(spark, table) == merged(spark, whole) == expected
    compact(spark, table, "trxn_id")
    merge_files(files, ledger_layout(), "trxn_id", table)
    assert merged(spark, table) == expected


def test_stopped_run_rejects_and_ragged_files(spark, tmp_path):
    # Ledger records made up for the test.
    def record(key: str, text: str) -> bytes:
        return key.ljust(10).encode() + bytes.fromhex("0000000000042F000000100C") + b"C2025010110000020250101110000EURATM" + text.ljust(20).encode()

    def listing(*files):
        values = [(f"/landing/ledger/ascii/{name}", day, len(data), bytearray(data)) for name, day, data in files]
        table = spark.createDataFrame(values, "path string, day string, length bigint, content binary")
        return table.select("path", F.to_timestamp("day").alias("modified"), "length", "content")

    table = str(tmp_path / "table")
    new = listing(("B", "2025-01-02", record("X", "new") + record("", "no id") + record("Y", "y1") + record("Y", "y2")))
    old = listing(("A", "2025-01-01", record("X", "old")), ("RAGGED", "2025-01-03", record("X", "cut")[:-1]))
    merge_files(new, ledger_layout(), "trxn_id", table)

    def stop():
        raise RuntimeError("stopped before the run counts")

    with pytest.raises(RuntimeError, match="stopped"):
        merge_files(old, ledger_layout(), "trxn_id", table, before_commit=stop)
    assert {k: (r["trxn_desc"], r["versions"]) for k, r in merged(spark, table).items()} == {"X": ("new", 1), "Y": ("y2", 2)}
    merge_files(old, ledger_layout(), "trxn_id", table)
    for _ in range(2):
        assert {k: (r["trxn_desc"], r["versions"]) for k, r in merged(spark, table).items()} == {"X": ("new", 2), "Y": ("y2", 2)}
        assert [r.record_no for r in read_set_aside(spark, table, "rejects").collect()] == [1]
        assert [os.path.basename(r.file) for r in read_set_aside(spark, table, "ragged").collect()] == ["RAGGED"]
        compact(spark, table, "trxn_id")
        assert len(live_runs(spark, table)) == 1
