"""The command-line converter: argument checks and a run over real files."""

from __future__ import annotations

import os

import pytest

from ledgerloom import cli
from ledgerloom.layouts import TRXN_COPYBOOK


def write_files(root, files):
    for rel, content in files.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(content)


def record(i, day="20250101", tm="120000", cents=12345):
    return bytes.fromhex(f"{i:09d}F") + (day + tm).encode("cp037") + bytes.fromhex(f"{cents:09d}C")


def test_converts_and_rejects_ragged_files(spark, tmp_path):
    root = str(tmp_path / "in")
    # Extract files made up for the test; BAD.dat carries a stray newline byte.
    write_files(root, {"a/ONE.dat": record(1) + record(2), "b/TWO.dat": record(3), "b/BAD.dat": record(4) + b"\n"})
    cpy = tmp_path / "trxn.cpy"
    cpy.write_text(TRXN_COPYBOOK)
    out = str(tmp_path / "out")
    assert cli.main(["--input", root, "--copybook", str(cpy), "--output", out], spark) == 0
    rows = sorted((os.path.basename(r.file), r.record_no, r.trxn_id, r.trxn_dt, str(r.trxn_amnt)) for r in spark.read.parquet(out).collect())
    assert rows == [("ONE.dat", 0, 1, "20250101", "123.45"), ("ONE.dat", 1, 2, "20250101", "123.45"), ("TWO.dat", 0, 3, "20250101", "123.45")]
    rejected = [os.path.basename(r.file) for r in spark.read.parquet(out + "_rejected").collect()]
    assert rejected == ["BAD.dat"]
    assert cli.main(["--input", root, "--copybook", str(cpy), "--output", out, "--record-length", "25"], spark) == 0
    assert spark.read.parquet(out).count() == 1


def test_rejects_bad_arguments(spark, tmp_path, capsys):
    cpy = tmp_path / "bad.cpy"
    cpy.write_text("       01 REC.\n          05 A PIC X(4) VALUE SPACES.\n")
    assert cli.main(["--input", str(tmp_path), "--copybook", str(cpy), "--output", str(tmp_path / "o")], spark) == 2
    good = tmp_path / "good.cpy"
    good.write_text(TRXN_COPYBOOK)
    assert cli.main(["--input", str(tmp_path), "--copybook", str(good), "--output", str(tmp_path / "o"), "--record-length", "20"], spark) == 2
    assert cli.main(["--input", str(tmp_path), "--copybook", str(good), "--output", str(tmp_path / "o"), "--encoding", "utf-8"], spark) == 2
    with pytest.raises(SystemExit):
        cli.main(["--copybook", str(good)], spark)
