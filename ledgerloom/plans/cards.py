"""Customer and card-transaction jobs.

The customer job keeps customers whose status is exactly ``active`` and then
recodes status case-insensitively; because the exact filter runs first, every
status it writes is ``A``.  The transaction job counts card transactions per
calendar date and merchant.  The other jobs here report on the same two
tables.  All values are text as delivered: merchant ``7`` and ``007`` are
different merchants, and nothing is trimmed unless a job says so.

The jobs take DataFrames (or a folder of source tables), so they run the same
over the delivered CSV files and over stored tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import card_date, card_date_strict, card_date_time_fields
from ..operators.ranking import top_k_per_group
from ..sources.csv import CARD_TRANSACTION_SCHEMA, CUSTOMER_SCHEMA, read_csv, write_csv
from ..workspace import run_folder, source_table, written

CARDS = "card_transactions"
CUSTOMERS = "customer_status"


def cards(spark: SparkSession, tables: str) -> DataFrame:
    return source_table(spark, tables, CARDS).select(*CARD_TRANSACTION_SCHEMA.fieldNames())


def customers(spark: SparkSession, tables: str) -> DataFrame:
    return source_table(spark, tables, CUSTOMERS).select(*CUSTOMER_SCHEMA.fieldNames())


# --------------------------------------------------------------- customers ---


def filter_status(df: DataFrame, value: str = "active") -> DataFrame:
    """Rows whose status equals ``value`` exactly (case, spaces and Unicode form count)."""
    return df.where(F.col("status") == F.lit(value))


def recoded_status(status: Column) -> Column:
    lowered = F.lower(status)
    return F.when(lowered == "active", F.lit("A")).when(lowered == "inactive", F.lit("I")).otherwise(status)


def recode_status(df: DataFrame) -> DataFrame:
    """Status ``active`` becomes ``A`` and ``inactive`` ``I``, ignoring case only."""
    return df.withColumn("status", recoded_status(F.col("status")))


def _written_once(result: DataFrame, output_path: str) -> DataFrame:
    """Compute ``result`` into a table, write that as CSV and return it."""
    table = written(result, run_folder(result.sparkSession, "csv_job_result"))
    write_csv(table, output_path)
    return table


def active_customers_job(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """The customer job, file to file: read CSV, keep exactly 'active', recode, write CSV.

    Returns the rows it wrote (before the CSV writer trims surrounding spaces).
    """
    kept = recode_status(filter_status(read_csv(spark, input_path, CUSTOMER_SCHEMA)))
    return _written_once(kept, output_path)


def status_filter(spark: SparkSession, tables: str, value: str = "active") -> DataFrame:
    return filter_status(customers(spark, tables), value)


def status_recode(spark: SparkSession, tables: str) -> DataFrame:
    return recode_status(customers(spark, tables))


def customer_status_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Rows, customers and rows the customer job keeps, per recoded status."""
    df = customers(spark, tables)
    return (
        df.select(recoded_status(F.col("status")).alias("status"), "customer_id", (F.col("status") == "active").alias("kept"))
        .groupBy("status")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("customer_id").alias("customers"),
            F.count_if(F.col("kept")).alias("kept"),
        )
    )


def active_customer_ids(customer_rows: DataFrame) -> DataFrame:
    """Distinct ids with at least one row whose status is exactly 'active'."""
    return filter_status(customer_rows).select("customer_id").distinct()


# ------------------------------------------------------------ transactions ---


def with_transaction_date(df: DataFrame, strict: bool = True) -> DataFrame:
    """Add ``transaction_date``: the date at the start of ``date``.

    Strict fails the job on non-null text that is not a date; lenient gives null.
    """
    rule = card_date_strict if strict else card_date
    return df.withColumn("transaction_date", rule(F.col("date")))


def count_by_date_and_merchant(df: DataFrame, strict: bool = True) -> DataFrame:
    """(transaction_date, merchant_id, transaction_count); null keys form groups."""
    return (
        with_transaction_date(df.select("date", "merchant_id"), strict)
        .groupBy("transaction_date", "merchant_id")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )


def daily_merchant_counts_job(spark: SparkSession, input_path: str, output_path: str, strict: bool = True) -> DataFrame:
    """The transaction job, file to file: card CSV in, headered counts CSV out.

    Returns the counts it wrote.
    """
    counts = count_by_date_and_merchant(read_csv(spark, input_path, CARD_TRANSACTION_SCHEMA), strict)
    return _written_once(counts, output_path)


def daily_merchant_counts_lenient(spark: SparkSession, tables: str) -> DataFrame:
    return count_by_date_and_merchant(cards(spark, tables), strict=False)


def transaction_date(spark: SparkSession, tables: str) -> DataFrame:
    """Every card row's id and date text with its lenient calendar date."""
    return cards(spark, tables).select("id", "date", card_date(F.col("date")).alias("transaction_date"))


def split_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """YYYYMMDD and HHMMSS text fields of every card row's date-time."""
    dt, tm = card_date_time_fields(F.col("date"))
    return cards(spark, tables).select("id", dt.alias("trxn_dt"), tm.alias("trxn_tm"))


def dedupe_card_transactions(spark: SparkSession, tables: str) -> DataFrame:
    """One row per transaction id with how many copies arrived.

    Copies of an id are identical rows, so grouping by every column keeps the
    row and partial aggregation collapses repeats before the shuffle.
    """
    names = CARD_TRANSACTION_SCHEMA.fieldNames()
    return cards(spark, tables).groupBy(*names).agg(F.count(F.lit(1)).alias("copies"))


# Dollar text of a card amount: '$', an optional minus, a decimal number.
DOLLARS = r"^\$(-?[0-9]+(\.[0-9]+)?)\z"


def dollar_amount(text: Column) -> Column:
    """The amount that a dollar text gives, exactly, with up to 28 digits before the point and 10 after it."""
    return F.when(text.rlike(DOLLARS), F.regexp_extract(text, DOLLARS, 1).try_cast(T.DecimalType(38, 10)))


def daily_merchant_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Count, dollar total, refunds and unreadable amounts per date and merchant."""
    amount = dollar_amount(F.col("amount"))
    rows = cards(spark, tables).select(
        card_date(F.col("date")).alias("transaction_date"), "merchant_id", amount.alias("value")
    )
    return rows.groupBy("transaction_date", "merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.sum("value"), F.lit(0)).cast(T.DecimalType(20, 2)).alias("total_amount"),
        F.count_if(F.col("value") < 0).alias("refunds"),
        F.count_if(F.col("value").isNull()).alias("unreadable"),
    )


def top_merchants_per_day(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """The ``k`` merchants with the most transactions on each date."""
    counts = (
        cards(spark, tables)
        .select(card_date(F.col("date")).alias("transaction_date"), "merchant_id")
        .where(F.col("transaction_date").isNotNull() & F.col("merchant_id").isNotNull())
        .groupBy("transaction_date", "merchant_id")
        .agg(F.count(F.lit(1)).alias("transaction_count"))
    )
    ranked = top_k_per_group(
        counts,
        ["transaction_date"],
        [F.col("transaction_count").desc(), F.col("merchant_id").asc()],
        k,
    )
    return ranked.select("transaction_date", F.col("rank").cast("int"), "merchant_id", "transaction_count")


def merchant_state_monthly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions, distinct merchants and clients per month and merchant state."""
    rows = cards(spark, tables).select(
        F.trunc(card_date(F.col("date")), "month").alias("month"), "merchant_state", "merchant_id", "client_id"
    )
    return rows.groupBy("month", "merchant_state").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("merchant_id").alias("merchants"),
        F.countDistinct("client_id").alias("clients"),
    )


def card_error_counts(spark: SparkSession, tables: str) -> DataFrame:
    """How many rows name each error, per use_chip mode, and at how many merchants."""
    names = F.array_distinct(F.filter(F.transform(F.split(F.col("errors"), ","), F.trim), lambda e: e != ""))
    rows = cards(spark, tables).where(F.col("errors").isNotNull()).select(
        F.explode(names).alias("error"), "use_chip", "merchant_id"
    )
    return rows.groupBy("error", "use_chip").agg(
        F.count(F.lit(1)).alias("occurrences"), F.countDistinct("merchant_id").alias("merchants")
    )


def active_customer_daily_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per date: transactions, clients and merchants of customers the customer job keeps.

    A semi join against distinct active ids never multiplies a transaction,
    however often a customer is listed; Spark picks broadcast or shuffle from
    the measured size of the id set, and adaptive execution splits a hot
    client's partition.
    """
    active = active_customer_ids(customers(spark, tables))
    rows = cards(spark, tables).select(card_date(F.col("date")).alias("transaction_date"), "client_id", "merchant_id")
    kept = rows.join(active, rows["client_id"] == active["customer_id"], "left_semi")
    return kept.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.countDistinct("client_id").alias("clients"),
        F.countDistinct("merchant_id").alias("merchants"),
    )


def approx_distinct_cards_per_merchant_day(spark: SparkSession, tables: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct cards per merchant and date.

    Uses mergeable HyperLogLog sketches that stay sparse while a group is
    small: most (date, merchant) groups hold a few cards, and a fixed-size
    register array per group would dominate memory.  With ``lg_config_k`` 14
    the relative standard error is about 0.8%.
    """
    rows = cards(spark, tables).select(card_date(F.col("date")).alias("transaction_date"), "merchant_id", "card_id")
    return rows.groupBy("transaction_date", "merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("card_id", lg_config_k)), F.lit(0)).cast("double").alias("approx_cards"),
    )


def approx_top_merchants(spark: SparkSession, tables: str, min_share: float = 0.01) -> DataFrame:
    """Merchants holding at least ``min_share`` of all card transactions.

    Counts are aggregated map-side per merchant; the total is a scalar
    subquery over those counts, so nothing passes through one task but a
    single number.
    """
    counts = (
        cards(spark, tables)
        .where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(min_share)).select(
        "merchant_id", F.col("n").cast("double").alias("approx_count"), (F.col("n") / total).cast("double").alias("share")
    )


# ---------------------------------------------------- expected-result SQL ---
# What each job returns, stated as plain SQL over the source tables (DuckDB
# dialect), for tests to compare the Spark jobs with.

CARD_DATE_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?') "
    "THEN TRY_CAST(substr(date, 1, 10) AS DATE) END"
)

RECODED_STATUS_SQL = "CASE WHEN lower(status) = 'active' THEN 'A' WHEN lower(status) = 'inactive' THEN 'I' ELSE status END"

STATUS_FILTER_SQL = "SELECT customer_id, name, country, status FROM customer_status WHERE status = 'active'"

STATUS_RECODE_SQL = f"SELECT customer_id, name, country, {RECODED_STATUS_SQL} AS status FROM customer_status"

ACTIVE_CUSTOMERS_SQL = (
    f"SELECT customer_id, name, country, {RECODED_STATUS_SQL} AS status FROM customer_status WHERE status = 'active'"
)

CUSTOMER_STATUS_COUNTS_SQL = f"""
SELECT {RECODED_STATUS_SQL} AS status, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE status = 'active') AS kept
FROM customer_status GROUP BY 1
"""

DAILY_MERCHANT_COUNTS_SQL = f"""
SELECT {CARD_DATE_SQL} AS transaction_date, merchant_id, count(*) AS transaction_count
FROM card_transactions GROUP BY 1, 2
"""

CARD_ROWS_SQL = (
    "SELECT id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors "
    "FROM card_transactions"
)

TRANSACTION_DATE_SQL = f"SELECT id, date, {CARD_DATE_SQL} AS transaction_date FROM card_transactions"

SPLIT_TIMESTAMPS_SQL = """
SELECT id,
       CASE WHEN ok THEN replace(substr(date, 1, 10), '-', '') END AS trxn_dt,
       CASE WHEN ok THEN CASE WHEN length(date) = 10 THEN '000000' ELSE replace(substr(date, 12, 8), ':', '') END END AS trxn_tm
FROM (SELECT *, coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?'), false) AS ok
      FROM card_transactions)
"""

DEDUPE_CARD_TRANSACTIONS_SQL = """
SELECT id, date, client_id, card_id, amount, use_chip, merchant_id, merchant_city, merchant_state, zip, mcc, errors,
       count(*) AS copies
FROM card_transactions GROUP BY ALL
"""

DAILY_MERCHANT_AMOUNTS_SQL = f"""
SELECT transaction_date, merchant_id, count(*) AS transactions,
       CAST(coalesce(sum(value), 0) AS DECIMAL(20, 2)) AS total_amount,
       count(*) FILTER (WHERE value < 0) AS refunds, count(*) FILTER (WHERE value IS NULL) AS unreadable
FROM (SELECT {CARD_DATE_SQL} AS transaction_date, merchant_id,
             CASE WHEN regexp_full_match(amount, '\\$-?[0-9]+(\\.[0-9]+)?')
                  THEN TRY_CAST(substr(amount, 2) AS DECIMAL(18, 2)) END AS value
      FROM card_transactions)
GROUP BY 1, 2
"""

TOP_MERCHANTS_PER_DAY_SQL = f"""
SELECT transaction_date, rank, merchant_id, transaction_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY transaction_date ORDER BY transaction_count DESC, merchant_id) AS INTEGER) AS rank
  FROM (SELECT {CARD_DATE_SQL} AS transaction_date, merchant_id, count(*) AS transaction_count
        FROM card_transactions GROUP BY 1, 2)
  WHERE transaction_date IS NOT NULL AND merchant_id IS NOT NULL)
WHERE rank <= 3
"""

MERCHANT_STATE_MONTHLY_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', {CARD_DATE_SQL}) AS DATE) AS month, merchant_state, count(*) AS transactions,
       count(DISTINCT merchant_id) AS merchants, count(DISTINCT client_id) AS clients
FROM card_transactions GROUP BY 1, 2
"""

CARD_ERROR_COUNTS_SQL = """
SELECT error, use_chip, count(*) AS occurrences, count(DISTINCT merchant_id) AS merchants
FROM (SELECT DISTINCT rid, error, use_chip, merchant_id FROM (
        SELECT rid, trim(unnest(string_split(errors, ','))) AS error, use_chip, merchant_id
        FROM (SELECT row_number() OVER () AS rid, * FROM card_transactions WHERE errors IS NOT NULL)))
WHERE error <> ''
GROUP BY 1, 2
"""

ACTIVE_CUSTOMER_DAILY_COUNTS_SQL = f"""
SELECT {CARD_DATE_SQL} AS transaction_date, count(*) AS transactions, count(DISTINCT client_id) AS clients,
       count(DISTINCT merchant_id) AS merchants
FROM card_transactions
WHERE client_id IN (SELECT customer_id FROM customer_status WHERE status = 'active')
GROUP BY 1
"""

CSV_SINK_READ_BACK_SQL = """
SELECT nullif(trim(customer_id), '') AS customer_id, nullif(trim(name), '') AS name,
       nullif(trim(country), '') AS country, nullif(trim(status), '') AS status
FROM customer_status
"""
