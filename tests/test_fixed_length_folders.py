"""Reading and writing folders of fixed-length files: live content only, clear errors, many targets."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.copybook import parse_copybook
from ledgerloom.functions.dates import seconds_between
from ledgerloom.layouts import trxn_layout
from ledgerloom.plans.extracts import convert_folder
from ledgerloom.sources import extracts
from ledgerloom.sources.extracts import read_extract_folder, read_fixed_length, write_extract


def records(spark, count):
    return spark.range(count).select(F.format_string("%024d", "id").cast("binary").alias("record"), F.concat(F.lit("f"), "id").alias("target"))


def test_an_overwritten_folder_is_read_once(spark, tmp_path):
    folder = str(tmp_path / "extract")
    for _ in range(2):
        write_extract(records(spark, 10).select("record"), folder, 24, "overwrite")
    assert read_fixed_length(spark, folder, 24).count() == 10


def test_a_mistyped_input_keeps_the_earlier_output(spark, tmp_path):
    output = str(tmp_path / "out")
    spark.range(2).write.parquet(output)
    with pytest.raises(FileNotFoundError):
        convert_folder(spark, str(tmp_path / "missing"), trxn_layout(), output)
    with pytest.raises(ValueError, match="nosuch"):
        convert_folder(spark, "nosuch://bucket/folder", trxn_layout(), output)
    assert spark.read.parquet(output).count() == 2


def test_more_targets_than_open_files(spark, tmp_path):
    folder = str(tmp_path / "many")
    write_extract(records(spark, 3000), folder, 24, "overwrite", target_col="target")
    assert read_fixed_length(spark, folder, 24).count() == 3000


def test_one_large_target_is_written_by_several_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(extracts, "TASK_RECORDS", 100)
    rows = records(spark, 3000).withColumn("target", F.lit("hot/F.dat")).withColumn("at", F.substring("record", 1, 24).cast("string").cast("int"))
    folder = str(tmp_path / "hot")
    write_extract(rows, folder, 24, "overwrite", target_col="target", position_col="at")
    [file] = read_extract_folder(spark, folder).collect()
    assert bytes(file.content) == b"".join(b"%024d" % i for i in range(3000))
    with pytest.raises(Exception, match="positions of target file"):
        write_extract(rows.where("at != 7"), folder, 24, "overwrite", target_col="target", position_col="at")
    repeated = rows.withColumn("at", F.expr("if(at = 1, 2, at)"))
    with pytest.raises(Exception, match="positions of target file"):
        write_extract(repeated, folder, 24, "overwrite", target_col="target", position_col="at")
    assert read_fixed_length(spark, folder, 24).count() == 3000
    with pytest.raises(ValueError, match="mounted"):
        write_extract(rows, "s3a://bucket/folder", 24, "overwrite")


def test_views_may_redefine_the_whole_record():
    layout = parse_copybook(
        """
       01 FEED-REC.
          05 REC-TYPE PIC X(1).
          05 FILLER PIC X(9).
          05 HEADER REDEFINES FEED-REC.
             10 HDR-TYPE PIC X(1).
             10 HDR-DATE PIC 9(8).
          05 TRAILER REDEFINES FEED-REC.
             10 TRL-TYPE PIC X(1).
             10 TRL-COUNT PIC 9(9).
    """
    )
    offsets = {node.name: node.offset for node in layout.children if node.redefines}
    assert offsets == {"header": 0, "trailer": 0} and layout.length == 10


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_lags_ignore_clock_changes(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = spark.sql("SELECT TIMESTAMP_NTZ'2025-03-09 01:00:00' AS a, TIMESTAMP_NTZ'2025-03-09 02:30:00' AS b")
        assert times.select(seconds_between(F.col("a"), F.col("b"))).first()[0] == 5400
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
