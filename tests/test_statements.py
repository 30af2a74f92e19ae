"""Account and customer statements and the feed check against their result SQL."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
import pytest

from ledgerloom.plans import statements

CASES = [
    (statements.account_daily_balances, statements.ACCOUNT_DAILY_BALANCES_SQL),
    (statements.customer_monthly_statements, statements.CUSTOMER_MONTHLY_STATEMENTS_SQL),
    (statements.ledger_feed_cross_check, statements.LEDGER_FEED_CROSS_CHECK_SQL),
]
SOURCES = ("card_transactions", "customer_status", "ledger_extract", "booking_extract", "ledger_feed")


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_result_sql(spark, data_root, name, job, sql):
    tables = os.path.join(data_root, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    con = duckdb.connect()
    for source in SOURCES:
        con.execute(f"CREATE VIEW {source} AS SELECT * FROM read_parquet('{os.path.join(tables, source)}.parquet')")
    expected = con.sql(sql)
    df = job(spark, tables)
    assert df.columns == expected.columns
    assert Counter(tuple(r) for r in df.collect()) == Counter(expected.fetchall())


def test_each_balance_opens_where_the_last_one_closed(spark, small):
    accounts = defaultdict(list)
    for row in statements.account_daily_balances(spark, small).collect():
        accounts[row.acct_id, row.currency_code].append(row)
    for rows in accounts.values():
        rows.sort(key=lambda r: r.post_date or 0)
        assert [r.opening for r in rows] == [0, *(r.closing for r in rows[:-1])]
        assert rows[-1].closing == sum(r.movement for r in rows)
