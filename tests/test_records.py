"""Cutting landed files into records, auditing lengths and listing rejects."""

from __future__ import annotations

from datetime import datetime

import pytest

from ledgerloom.sources.landing import LISTING_SCHEMA, cut_records, file_length_audit, rejected_files


def listing(spark, files):
    rows = [(path, datetime(2025, 1, 1), len(content), content) for path, content in files]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


# Landed files made up for the test, including a ragged and a cut one.
FILES = [
    ("/landing/t/ebcdic/A.dat", bytes(range(24)) * 7),
    ("/landing/t/ebcdic/EMPTY.dat", b""),
    ("/landing/t/ascii/B.dat", bytes(range(100, 124)) * 3),
    ("/landing/t/ebcdic/RAGGED.dat", bytes(24 * 2 + 1)),
    ("/landing/t/ebcdic/CUT.dat", bytes(24 * 3 - 5)),
]


def expected_records():
    out = set()
    for path, content in FILES:
        if content and len(content) % 24 == 0:
            for i in range(len(content) // 24):
                out.add((path, i, content[i * 24 : (i + 1) * 24]))
    return out


@pytest.mark.parametrize("batch_records", [1, 2, 3, 5, 65536])
def test_records_do_not_depend_on_split(spark, batch_records):
    got = cut_records(listing(spark, FILES).repartition(3), 24, batch_records=batch_records).collect()
    assert {(r.file, r.record_no, bytes(r.record)) for r in got} == expected_records()
    assert len(got) == 10


def test_audit_and_rejects(spark):
    audit = {r.file: r for r in file_length_audit(listing(spark, FILES), 24).collect()}
    assert audit["/landing/t/ebcdic/EMPTY.dat"].passed and audit["/landing/t/ebcdic/EMPTY.dat"].record_count == 0
    assert (audit["/landing/t/ebcdic/RAGGED.dat"].record_count, audit["/landing/t/ebcdic/RAGGED.dat"].leftover_bytes) == (2, 1)
    assert not audit["/landing/t/ebcdic/CUT.dat"].passed
    rejected = {r.file for r in rejected_files(listing(spark, FILES), 24).collect()}
    assert rejected == {"/landing/t/ebcdic/RAGGED.dat", "/landing/t/ebcdic/CUT.dat"}


def test_cutting_needs_no_shuffle(spark):
    plan = cut_records(listing(spark, FILES), 24)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "MapInArrow" in plan


@pytest.mark.parametrize("split_bytes", [24, 48, 100, 1 << 20])
def test_byte_range_reader_matches_cutting(spark, tmp_path, split_bytes):
    from ledgerloom.sources.extracts import read_fixed_length

    for path, content in FILES:
        target = tmp_path / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    got = read_fixed_length(spark, str(tmp_path), 24, split_bytes=split_bytes).collect()
    base = str(tmp_path)
    assert {(r.file[len(base):], r.record_no, bytes(r.record)) for r in got} == expected_records()
    assert len(got) == 10
