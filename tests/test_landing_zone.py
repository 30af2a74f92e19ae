"""Loading landing zones and re-encoding folders, on mounted folders and on an object store."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.layouts import LEDGER_COPYBOOK, TRXN_COPYBOOK, feed_layout, ledger_layout, trxn_layout
from ledgerloom.plans import landing_zone, reencode
from ledgerloom.plans.extracts import convert_folder
from ledgerloom.plans.landing_zone import LandedLayout, load_landing_zone, read_landing_table
from tests.test_cli import record, write_files

OPENER = "tests.bucket:open_bucket"


@pytest.fixture
def bucket(tmp_path):
    """The URI of a folder in the object store."""
    return f"bucket://{str(tmp_path).strip('/')}"


def feed(*records: bytes) -> bytes:
    return b"".join(r.ljust(80, b"\x40") for r in records)


# Extract files made up for the test.
HEADER = "HDAILY               20250101101500".encode("cp037")
DETAIL = "D000000000042" "2AAABBB         ".encode("cp037") + bytes.fromhex("000012345C")
TRAILER = "T000000001".encode("cp037") + bytes.fromhex("0000000012345C")
FILES = {
    "trxn/ebcdic/A.dat": record(1) + record(2),
    "trxn/ebcdic/B.dat": record(3),
    "trxn/ebcdic/SAME_LENGTH.dat": record(4),
    "trxn/ebcdic/Z_RESENT.dat": record(1) + record(2),
    "trxn/ebcdic/RAGGED.dat": record(4) + b"\n",
    "trxn/ebcdic/EMPTY.dat": b"",
    "feed/F.dat": feed(HEADER, DETAIL, TRAILER, b"\xe7?"),
}
VIEWS = {"H": "hdr_rec", "D": "dtl_rec", "T": "trl_rec"}


def sources(root: str) -> dict[str, LandedLayout]:
    return {"trxn": LandedLayout(f"{root}/trxn", trxn_layout()), "feed": LandedLayout(f"{root}/feed", feed_layout(), "ebcdic", VIEWS)}


def report_rows(report) -> dict:
    return {os.path.basename(r.file): (r.layout, r.status, r.records, r.loaded, r.rejected) for r in report.collect()}


def test_load_report_and_tables_after_reruns_and_failures(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landing_zone, "DIGEST_BLOCK", 7)
    root, output = str(tmp_path / "in"), str(tmp_path / "out")
    write_files(root, FILES)
    for path in FILES:
        os.utime(os.path.join(root, path), (1e9, 1e9))
    expected = {
        "A.dat": ("trxn", "loaded", 2, 2, 0),
        "B.dat": ("trxn", "loaded", 1, 1, 0),
        "SAME_LENGTH.dat": ("trxn", "loaded", 1, 1, 0),
        "Z_RESENT.dat": ("trxn", "resent", 2, 0, 0),
        "RAGGED.dat": ("trxn", "ragged", 1, 0, 0),
        "EMPTY.dat": ("trxn", "empty", 0, 0, 0),
        "F.dat": ("feed", "loaded", 4, 3, 1),
    }
    for _ in range(2):
        assert report_rows(load_landing_zone(spark, sources(root), output)) == expected
        assert sorted(r.trxn_id for r in read_landing_table(spark, output, "trxn").collect()) == [1, 2, 3, 4]
        [detail] = read_landing_table(spark, output, "feed", "dtl_rec").collect()
        assert (detail.dtl_acct_id, detail.record_no, str(detail.dtl_amount)) == ("000000000042", 1, "123.45")
        assert read_landing_table(spark, output, "feed", "trl_rec").first().trl_record_count == 1
        assert bytes(read_landing_table(spark, output, "feed", "rejects").first().record) == b"\xe7?".ljust(80, b"\x40")
    with pytest.raises(FileNotFoundError):
        load_landing_zone(spark, sources(root) | {"other": LandedLayout(f"{root}/missing", trxn_layout())}, output)
    assert read_landing_table(spark, output, "trxn").count() == 4
    os.utime(os.path.join(root, "trxn/ebcdic/Z_RESENT.dat"), (9e8, 9e8))
    assert report_rows(load_landing_zone(spark, sources(root), output))["A.dat"][1] == "resent"


def test_loads_from_an_object_store(spark, tmp_path, bucket):
    write_files(str(tmp_path / "in"), FILES)
    listed = landing_zone.list_files(spark, f"{bucket}/in/trxn", OPENER)
    assert {r.path: r.length for r in listed.collect()} == {f"{bucket}/in/{p}": len(c) for p, c in FILES.items() if p.startswith("trxn")}
    report = report_rows(load_landing_zone(spark, sources(f"{bucket}/in"), str(tmp_path / "out"), OPENER))
    assert report["F.dat"] == ("feed", "loaded", 4, 3, 1) and sorted(r[1] for r in report.values()) == ["empty", *["loaded"] * 4, "ragged", "resent"]
    assert read_landing_table(spark, str(tmp_path / "out"), "trxn", opener=OPENER).count() == 4
    table = convert_folder(spark, f"{bucket}/in/trxn", trxn_layout(), str(tmp_path / "parquet"), opener=OPENER)
    assert sorted(r.trxn_id for r in table.collect()) == [1, 1, 2, 2, 3, 4]
    assert {r.file for r in table.collect()} == {f"{bucket}/in/trxn/ebcdic/{n}.dat" for n in ("A", "B", "SAME_LENGTH", "Z_RESENT")}


def ascii_record(i: int, text: bytes = b"20250101120000") -> bytes:
    return bytes.fromhex(f"{i:09d}F") + text + bytes.fromhex("000012345C")


@pytest.mark.parametrize("stored", [False, True])
def test_reencoding_a_folder(spark, tmp_path, bucket, monkeypatch, stored):
    monkeypatch.setattr(reencode, "TASK_BYTES", 24 * 7)
    monkeypatch.setattr(reencode, "PIECE_BYTES", 24 * 2)
    files = {"a/ONE.dat": b"".join(map(ascii_record, range(50))), "TWO.dat": ascii_record(1, bytes(range(160, 174))), "BAD.dat": b"x" * 25, "EMPTY.dat": b""}
    write_files(str(tmp_path / "in"), files)
    root, opener = (bucket, OPENER) if stored else (str(tmp_path), "")
    for _ in range(2):
        report = reencode.reencode_folder(spark, f"{root}/in", f"{root}/out", trxn_layout(), opener=opener)
        got = {r.file.split("/in/")[1]: (r.status, r.records) for r in report.collect()}
        assert got == {"a/ONE.dat": ("converted", 50), "TWO.dat": ("converted", 1), "BAD.dat": ("ragged", 0), "EMPTY.dat": ("converted", 0)}
    written = {os.path.relpath(os.path.join(folder, f), tmp_path / "out"): open(os.path.join(folder, f), "rb").read() for folder, _, names in os.walk(tmp_path / "out") for f in names}
    assert set(written) == {"a/ONE.dat.ebcdic", "TWO.dat.ebcdic", "EMPTY.dat.ebcdic"}
    for name, data in files.items():
        if name != "BAD.dat":
            assert written[f"{name}.ebcdic"] == b"".join(
                data[i : i + 5] + data[i + 5 : i + 19].decode("latin-1").encode("cp037") + data[i + 19 : i + 24] for i in range(0, len(data), 24)
            )
    assert {p: open(tmp_path / "in" / p, "rb").read() for p in files} == files


def test_reencoding_from_the_command_line(spark, tmp_path, capsys):
    copybook, source, target = tmp_path / "t.cpy", tmp_path / "in", tmp_path / "out"
    copybook.write_text(TRXN_COPYBOOK)
    write_files(str(source), {"X.dat": ascii_record(5), "BAD.dat": b"x"})
    arguments = ["--input", str(source), "--copybook", str(copybook), "--output", str(target)]
    assert reencode.main(arguments, spark) == 0
    assert "BAD.dat" in capsys.readouterr().err
    [row] = convert_folder(spark, str(target), trxn_layout(), str(tmp_path / "parquet"), "ebcdic").collect()
    assert (row.trxn_id, row.trxn_dt, row.trxn_tm) == (5, "20250101", "120000")
    assert reencode.main([*arguments, "--code-page", "cp1140"], spark) == 2
    assert reencode.main(["--input", str(tmp_path / "missing"), *arguments[2:]], spark) == 2


def test_text_bytes_of_a_layout():
    packed_bytes = [i for i, is_text in enumerate(reencode.text_bytes(ledger_layout())) if not is_text]
    assert packed_bytes == list(range(10, 22)) and "ACCT-ID" in LEDGER_COPYBOOK
