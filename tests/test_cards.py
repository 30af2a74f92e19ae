"""Customer and card jobs against their expected-result SQL, run by DuckDB on the same tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from ledgerloom.plans import cards
from ledgerloom.sources.csv import CARD_TRANSACTION_SCHEMA, CUSTOMER_SCHEMA

CASES = [
    (cards.status_filter, cards.STATUS_FILTER_SQL),
    (cards.status_recode, cards.STATUS_RECODE_SQL),
    (cards.customer_status_counts, cards.CUSTOMER_STATUS_COUNTS_SQL),
    (cards.daily_merchant_counts_lenient, cards.DAILY_MERCHANT_COUNTS_SQL),
    (cards.transaction_date, cards.TRANSACTION_DATE_SQL),
    (cards.split_timestamps, cards.SPLIT_TIMESTAMPS_SQL),
    (cards.dedupe_card_transactions, cards.DEDUPE_CARD_TRANSACTIONS_SQL),
    (cards.daily_merchant_amounts, cards.DAILY_MERCHANT_AMOUNTS_SQL),
    (cards.top_merchants_per_day, cards.TOP_MERCHANTS_PER_DAY_SQL),
    (cards.merchant_state_monthly_counts, cards.MERCHANT_STATE_MONTHLY_COUNTS_SQL),
    (cards.card_error_counts, cards.CARD_ERROR_COUNTS_SQL),
    (cards.active_customer_daily_counts, cards.ACTIVE_CUSTOMER_DAILY_COUNTS_SQL),
]


def duck(tables: str, sql: str):
    con = duckdb.connect()
    for name in ("card_transactions", "customer_status"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_result_sql(spark, data_root, name, job, sql):
    tables = os.path.join(data_root, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    df = job(spark, tables)
    columns, expected = duck(tables, sql)
    assert df.columns == columns
    assert Counter(tuple(r) for r in df.collect()) == Counter(expected)


def test_customer_job_writes_exact_active_rows(spark, tmp_path):
    # Customer rows made up for the test: statuses in every form the file uses.
    rows = [
        ("1", "Ann", "Spain", "active"),
        ("2", " Bo, Jr.", "Peru", "Active"),
        ("3", 'Cy "C"', None, " active"),
        ("4", "Dee", "Chad", "active "),
        ("5", "Eve", "Mali", "ａｃｔｉｖｅ"),
        ("6", "Fay", "Iraq", None),
        ("1", "Ann", "Spain", "active"),
        ("7", "Gus", "Oman", "inactive"),
    ]
    src = str(tmp_path / "in")
    out = str(tmp_path / "out")
    (
        spark.createDataFrame(rows, CUSTOMER_SCHEMA)
        .toDF("id", "full_name", "land", "state")
        .write.option("header", "true")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(src)
    )
    kept = cards.active_customers_job(spark, src, out).collect()
    assert sorted(tuple(r) for r in kept) == [("1", "Ann", "Spain", "A"), ("1", "Ann", "Spain", "A")]
    written = spark.read.option("header", "true").schema(CUSTOMER_SCHEMA).csv(out).collect()
    assert sorted(tuple(r) for r in written) == sorted(tuple(r) for r in kept)


def test_strict_job_fails_on_unreadable_date(spark, tmp_path):
    # Card rows made up for the test; the second date cannot be read.
    rows = [("1", "2025-01-01 23:59:59", None, None, "$1.00", None, "7", None, None, None, None, None),
            ("2", "junk", None, None, "$1.00", None, "007", None, None, None, None, None)]
    src = str(tmp_path / "cards")
    spark.createDataFrame(rows, CARD_TRANSACTION_SCHEMA).write.option("header", "true").csv(src)
    with pytest.raises(Exception, match="unreadable transaction date"):
        cards.daily_merchant_counts_job(spark, src, str(tmp_path / "out")).collect()
    lenient = cards.count_by_date_and_merchant(spark.createDataFrame(rows, CARD_TRANSACTION_SCHEMA), strict=False).collect()
    assert sorted((str(r.transaction_date), r.merchant_id, r.transaction_count) for r in lenient) == [
        ("2025-01-01", "7", 1),
        ("None", "007", 1),
    ]


def test_heavy_hitters_and_distinct_cards(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    _, rows = duck(tables, "SELECT merchant_id, count(*) FROM card_transactions WHERE merchant_id IS NOT NULL GROUP BY 1")
    n = sum(c for _, c in rows)
    got = {r.merchant_id: r for r in cards.approx_top_merchants(spark, tables).collect()}
    exact = dict(rows)
    assert {m for m, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[m] >= 0.005 * n and abs(r.approx_count - exact[m]) <= 0.005 * n for m, r in got.items())
    _, distinct = duck(
        tables,
        f"SELECT {cards.CARD_DATE_SQL} AS d, merchant_id, count(*), count(DISTINCT card_id) FROM card_transactions GROUP BY 1, 2",
    )
    want = {(d, m): (n_rows, n_cards) for d, m, n_rows, n_cards in distinct}
    for r in cards.approx_distinct_cards_per_merchant_day(spark, tables).collect():
        n_rows, n_cards = want[(r.transaction_date, r.merchant_id)]
        assert r.transactions == n_rows
        assert abs(r.approx_cards - n_cards) <= 0.1 * n_cards


def test_csv_sink_reads_back_trimmed(spark, data_root, tmp_path):
    from ledgerloom.sources.csv import read_csv, write_csv

    tables = os.path.join(data_root, "sf0.001")
    folder = str(tmp_path / "sink")
    write_csv(cards.customers(spark, tables), folder)
    _, expected = duck(tables, cards.CSV_SINK_READ_BACK_SQL)
    assert Counter(tuple(r) for r in read_csv(spark, folder, CUSTOMER_SCHEMA).collect()) == Counter(expected)
