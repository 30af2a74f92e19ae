"""Statements for accounts and customers, and the check of feeds against the ledger.

Records are first summed per account (or customer) and day or month, inside
each task before anything is shuffled.  What later steps order or join is that
much smaller table, so an account with a large share of all records does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import card_date
from ..layouts import ledger_layout
from ..sources.extracts import read_extract
from .cards import CARD_DATE_SQL, cards, customers, dollar_amount
from .extracts import landed
from .feeds import FEED_FIELDS_SQL, feed_records
from .ledger import LEDGER_RECORDS_SQL, ledger_records

BOOKINGS = "booking_extract"
BALANCE = T.DecimalType(20, 2)
TOTAL = T.DecimalType(19, 2)


def total_of(amount: Column, kind: T.DataType) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(kind)


def account_daily_balances(spark: SparkSession, tables: str) -> DataFrame:
    """Opening balance, movement and closing balance per account, currency and posting date.

    Credits add to a balance and debits lower it.  Days without records have no
    row; records without a readable posting date come before all others.
    """
    amount, kind = F.col("trxn_amt"), F.col("trxn_type")
    signed = F.when(kind == "C", amount).when(kind == "D", -amount)
    days = (
        ledger_records(spark, tables)
        .where(F.col("acct_id").isNotNull())
        .groupBy("acct_id", "currency_code", "post_date")
        .agg(F.count(F.lit(1)).alias("transactions"), total_of(signed, BALANCE).alias("movement"))
    )
    so_far = Window.partitionBy("acct_id", "currency_code").orderBy(F.col("post_date").asc_nulls_first())
    closing = F.sum("movement").over(so_far.rowsBetween(Window.unboundedPreceding, 0)).cast(BALANCE)
    return days.withColumn("closing", closing).select(
        "acct_id",
        "currency_code",
        "post_date",
        "transactions",
        (F.col("closing") - F.col("movement")).cast(BALANCE).alias("opening"),
        "movement",
        "closing",
    )


def customer_monthly_statements(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions, spending and refunds per client and month, with the customer's name.

    Copies of a transaction (rows with its id) count once.  Clients that the
    customer table doesn't list stay, without a name.
    """
    row = F.min(F.struct("client_id", "date", "amount")).alias("row")
    once = cards(spark, tables).groupBy("id").agg(row).select("row.*")
    value = F.col("value")
    months = (
        once.select("client_id", F.trunc(card_date(F.col("date")), "month").alias("month"), dollar_amount(F.col("amount")).alias("value"))
        .groupBy("client_id", "month")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            total_of(F.when(value > 0, value), BALANCE).alias("spent"),
            total_of(F.when(value < 0, -value), BALANCE).alias("refunded"),
            F.count_if(value.isNull()).alias("unreadable"),
        )
    )
    names = customers(spark, tables).groupBy(F.col("customer_id").alias("client_id")).agg(F.min("name").alias("name"), F.lit(True).alias("known"))
    return months.join(names, "client_id", "left").select(
        *months.columns, F.coalesce("known", F.lit(False)).alias("listed"), "name"
    )


def padded_account(account: Column) -> Column:
    """An account written in digits with 12 of them; other text as it is."""
    digits = F.regexp_replace(account, "^0+(?=[0-9])", "")
    return F.when(account.rlike(r"^[0-9]+\z"), F.lpad(digits, F.greatest(F.lit(12), F.length(digits)), F.lit("0"))).otherwise(account)


def feed_details_by_account(spark: SparkSession, tables: str) -> DataFrame:
    """``business_date, account, records, total`` of the details, summed per feed file.

    A file's date is that of its first header.  It is found among the file's
    sums, so the files are read once.
    """
    is_detail = F.col("rec_type") == "D"
    header = F.when(F.col("rec_type") == "H", F.struct("record_no", "bus_date"))
    per_file = (
        feed_records(spark, tables)
        .where(F.col("rec_type").isin("H", "D"))
        .groupBy("file", F.when(is_detail, padded_account(F.col("acct_id"))).alias("account"))
        .agg(F.count_if(is_detail).alias("records"), F.sum(F.when(is_detail, F.col("amount"))).alias("total"), F.min(header).alias("header"))
    )
    first_header = F.min("header").over(Window.partitionBy("file"))
    return per_file.withColumn("business_date", first_header["bus_date"]).where("records > 0").select("business_date", "account", "records", "total")


def ledger_postings_by_account(spark: SparkSession, tables: str) -> DataFrame:
    """``business_date, account, records, total`` of both ledger extracts' postings."""
    bookings = read_extract(landed(spark, tables, BOOKINGS), ledger_layout())
    return (
        ledger_records(spark, tables)
        .unionByName(bookings)
        .groupBy(F.col("post_date").alias("business_date"), padded_account(F.col("acct_id").cast("string")).alias("account"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum("trxn_amt").alias("total"))
    )


def ledger_feed_cross_check(spark: SparkSession, tables: str) -> DataFrame:
    """Compare feed details with ledger postings per business date and account.

    Says whether an account occurs on one side only, and if on both, whether the totals
    agree.  Records without a readable date or account match nothing.
    """
    sides = feed_details_by_account(spark, tables).withColumn("side", F.lit("feed_only")).unionByName(
        ledger_postings_by_account(spark, tables).withColumn("side", F.lit("ledger_only"))
    )
    unmatched = F.when(F.col("business_date").isNull() | F.col("account").isNull(), F.col("side"))
    in_feed, in_ledger = F.col("side") == "feed_only", F.col("side") == "ledger_only"
    summed = sides.groupBy("business_date", "account", unmatched.alias("unmatched")).agg(
        F.coalesce(F.sum(F.when(in_feed, F.col("records"))), F.lit(0)).alias("details"),
        F.coalesce(F.sum(F.when(in_ledger, F.col("records"))), F.lit(0)).alias("postings"),
        total_of(F.when(in_feed, F.col("total")), TOTAL).alias("feed_total"),
        total_of(F.when(in_ledger, F.col("total")), TOTAL).alias("ledger_total"),
    )
    status = (
        F.when(F.col("postings") == 0, F.lit("feed_only"))
        .when(F.col("details") == 0, F.lit("ledger_only"))
        .when(F.col("feed_total") == F.col("ledger_total"), F.lit("matched"))
        .otherwise(F.lit("amount_differs"))
    )
    return summed.select("business_date", "account", status.alias("status"), "details", "postings", "feed_total", "ledger_total")


# ---------------------------------------------------- expected-result SQL ---
# What the jobs return, as plain SQL over the source tables (DuckDB dialect),
# for tests to compare the Spark jobs with.

ACCOUNT_DAILY_BALANCES_SQL = f"""
SELECT acct_id, currency_code, post_date, transactions,
       CAST(closing - movement AS DECIMAL(20, 2)) AS opening, movement, CAST(closing AS DECIMAL(20, 2)) AS closing
FROM (
  SELECT *, sum(movement) OVER (PARTITION BY acct_id, currency_code ORDER BY post_date NULLS FIRST) AS closing
  FROM (SELECT acct_id, currency_code, post_date, count(*) AS transactions,
               CAST(coalesce(sum(CASE trxn_type WHEN 'C' THEN trxn_amt WHEN 'D' THEN -trxn_amt END), 0) AS DECIMAL(20, 2)) AS movement
        FROM ({LEDGER_RECORDS_SQL}) WHERE acct_id IS NOT NULL GROUP BY 1, 2, 3)
)
"""

CUSTOMER_MONTHLY_STATEMENTS_SQL = f"""
SELECT client_id, month, count(*) AS transactions,
       CAST(coalesce(sum(value) FILTER (WHERE value > 0), 0) AS DECIMAL(20, 2)) AS spent,
       CAST(coalesce(-sum(value) FILTER (WHERE value < 0), 0) AS DECIMAL(20, 2)) AS refunded,
       count(*) - count(value) AS unreadable,
       coalesce(client_id IN (SELECT customer_id FROM customer_status WHERE customer_id IS NOT NULL), false) AS listed,
       (SELECT min(name) FROM customer_status WHERE customer_id = client_id) AS name
FROM (SELECT client_id, CAST(date_trunc('month', {CARD_DATE_SQL}) AS DATE) AS month,
             CASE WHEN regexp_full_match(amount, '\\$-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(substr(amount, 2) AS DECIMAL(18, 2)) END AS value
      FROM (SELECT DISTINCT id, client_id, date, amount FROM card_transactions))
GROUP BY client_id, month
"""

BOOKING_RECORDS_SQL = LEDGER_RECORDS_SQL.replace("ledger_extract", BOOKINGS)

LEDGER_FEED_CROSS_CHECK_SQL = f"""
WITH records AS (SELECT * FROM ({FEED_FIELDS_SQL})),
headers AS (SELECT file, arg_min(bus_date, record_no) AS bus_date FROM records WHERE rec_type = 'H' AND record_no IN (
              SELECT min(record_no) FROM records h WHERE h.file = records.file AND h.rec_type = 'H') GROUP BY file),
details AS (SELECT h.bus_date AS day, amount,
                   CASE WHEN regexp_full_match(acct_id, '[0-9]+') THEN lpad(CAST(CAST(acct_id AS BIGINT) AS VARCHAR), 12, '0') ELSE acct_id END AS account
            FROM records LEFT JOIN headers h USING (file) WHERE rec_type = 'D'),
postings AS (SELECT post_date AS day, lpad(CAST(acct_id AS VARCHAR), 12, '0') AS account, trxn_amt AS amount
             FROM (SELECT * FROM ({LEDGER_RECORDS_SQL}) UNION ALL SELECT * FROM ({BOOKING_RECORDS_SQL}))),
f AS (SELECT day, account, count(*) AS n, CAST(coalesce(sum(amount), 0) AS DECIMAL(19, 2)) AS total FROM details GROUP BY 1, 2),
l AS (SELECT day, account, count(*) AS n, CAST(coalesce(sum(amount), 0) AS DECIMAL(19, 2)) AS total FROM postings GROUP BY 1, 2)
SELECT coalesce(f.day, l.day) AS business_date, coalesce(f.account, l.account) AS account,
       CASE WHEN l.n IS NULL THEN 'feed_only' WHEN f.n IS NULL THEN 'ledger_only'
            WHEN f.total = l.total THEN 'matched' ELSE 'amount_differs' END AS status,
       coalesce(f.n, 0) AS details, coalesce(l.n, 0) AS postings,
       coalesce(f.total, 0) AS feed_total, coalesce(l.total, 0) AS ledger_total
FROM f FULL JOIN l ON f.day = l.day AND f.account = l.account
"""
