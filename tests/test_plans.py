"""Plan shapes: what reaches the scan, where shuffles are, and that Python stays out of decoding."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerloom.layouts import trxn_layout
from ledgerloom.plans import cards, extracts, ledger
from ledgerloom.sources.extracts import read_extract


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_length_audit_never_reads_content(spark, small):
    text = plan(extracts.file_length_audit_all(spark, small))
    assert "content" not in text


def test_filters_and_columns_reach_the_scan(spark, small):
    text = plan(cards.status_filter(spark, small))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,active)]" in text
    counts = plan(cards.daily_merchant_counts_lenient(spark, small))
    assert "ReadSchema: struct<date:string,merchant_id:string>" in counts


def test_aggregations_are_partial_before_the_shuffle(spark, small):
    text = plan(ledger.ledger_channel_daily_totals(spark, small))
    assert "partial_sum" in text and "partial_count" in text


def test_decoding_is_jvm_only_and_shuffle_free(spark, small):
    files = extracts.landed(spark, small, "trxn_extract").repartition(spark.sparkContext.defaultParallelism * 2)
    decoded = read_extract(files, trxn_layout())
    text = plan(decoded)
    after_cut = text.split("MapInArrow")[0]
    assert "Exchange" not in after_cut
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_unused_fields_are_not_decoded(spark, small):
    ids = read_extract(extracts.landed(spark, small, "trxn_extract"), trxn_layout()).select("file", "trxn_id")
    text = plan(ids)
    assert "translate" not in text and "trxn_amnt" not in text


def test_filter_above_computed_values_is_not_pushed_into_decoding(spark, small):
    lags = ledger.with_timestamps(ledger.ledger_records(spark, small)).where(F.col("lag_seconds").isNotNull())
    filters = [line for line in plan(lags).splitlines() if "Filter" in line and "isnotnull(post_ts" in line]
    assert filters and all("regexp" not in line for line in filters)


def test_files_are_cut_where_they_are_read(spark, small):
    text = plan(read_extract(extracts.landed(spark, small, "trxn_extract"), trxn_layout()))
    assert "Exchange" not in text
