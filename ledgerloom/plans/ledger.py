"""Jobs over the landed 77-byte ledger transaction extracts.

Ledger files come in both encodings (the folder name says which).  Records are
decoded once into typed columns; the jobs below aggregate, rank, validate and
re-encode them.  One account can hold a large share of all records, so every
aggregation relies on partial (map-side) aggregation and no job gathers an
account's records into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import display_timestamp, seconds_between
from ..layouts import ledger_layout
from ..operators.decode import computed_once
from ..operators.ranking import top_k_per_group
from ..operators.transcode import transcode_records
from ..sources.extracts import read_extract
from ..sources.landing import cut_records
from ..workspace import run_folder
from .extracts import LEDGER, convert_extract, display_sql, in_folder, landed, packed_sql, records_sql, text_sql

MONEY = T.DecimalType(19, 2)


def ledger_records(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded ledger transactions of every file of valid length."""
    return read_extract(landed(spark, tables, LEDGER), ledger_layout())


def ledger_extract_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Convert every ledger file, ASCII or EBCDIC, to one typed Parquet table."""
    return convert_extract(landed(spark, tables, LEDGER), ledger_layout(), run_folder(spark, "ledger_parquet"))


def text_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The PIC X fields of every ledger record, decoded in the file's encoding."""
    return ledger_records(spark, tables).select(
        "file", "record_no", "trxn_id", "trxn_type", "currency_code", "channel_code", "trxn_desc"
    )


def display_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The display-digit dates and times of every ledger record as integers."""
    return ledger_records(spark, tables).select("file", "record_no", "trxn_date", "trxn_time", "post_date", "post_time")


def with_timestamps(df: DataFrame) -> DataFrame:
    """Add zone-less ``trxn_ts`` and ``post_ts`` and the posting lag in seconds.

    They are computed once per row behind a one-row generator, so a filter on
    them stays above it instead of being pushed down and re-evaluated (each
    timestamp reads its date and time fields many times).
    """
    trxn_ts = display_timestamp(F.col("trxn_date"), F.col("trxn_time"))
    post_ts = display_timestamp(F.col("post_date"), F.col("post_time"))
    return computed_once(df, trxn_ts=trxn_ts, post_ts=post_ts).withColumn(
        "lag_seconds", seconds_between(F.col("trxn_ts"), F.col("post_ts"))
    )


def ledger_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    """Transaction and posting timestamps of every ledger record, and the lag between them."""
    return with_timestamps(display_columns(spark, tables)).select("file", "record_no", "trxn_ts", "post_ts", "lag_seconds")


def _typed_sum(condition) -> F.Column:
    return F.coalesce(F.sum(F.when(condition, F.col("trxn_amt"))), F.lit(0)).cast(MONEY)


def channel_totals(records: DataFrame) -> DataFrame:
    """Count, debit and credit totals of ledger records per posting date, currency and channel."""
    kind = F.col("trxn_type")
    return records.groupBy("post_date", "currency_code", "channel_code").agg(
        F.count(F.lit(1)).alias("transactions"),
        _typed_sum(kind == "D").alias("debit_total"),
        _typed_sum(kind == "C").alias("credit_total"),
        F.count_if(~kind.isin("D", "C")).alias("other_type"),
    )


def ledger_channel_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Channel totals of all landed ledger records."""
    return channel_totals(ledger_records(spark, tables))


def account_net_positions(spark: SparkSession, tables: str) -> DataFrame:
    """Credits minus debits per account and currency over all ledger records."""
    kind = F.col("trxn_type")
    totals = (
        ledger_records(spark, tables)
        .where(F.col("acct_id").isNotNull())
        .groupBy("acct_id", "currency_code")
        .agg(
            _typed_sum(kind == "C").alias("credits"),
            _typed_sum(kind == "D").alias("debits"),
            F.count(F.lit(1)).alias("transactions"),
            F.min("trxn_date").alias("first_date"),
            F.max("trxn_date").alias("last_date"),
        )
    )
    return totals.select(
        "acct_id",
        "currency_code",
        "credits",
        "debits",
        (F.col("credits") - F.col("debits")).cast(T.DecimalType(20, 2)).alias("net"),
        "transactions",
        "first_date",
        "last_date",
    )


def top_accounts_by_volume(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most ledger records in each currency."""
    per_account = (
        ledger_records(spark, tables)
        .where(F.col("acct_id").isNotNull())
        .groupBy("currency_code", "acct_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum(F.abs(F.col("trxn_amt"))), F.lit(0)).cast(MONEY).alias("gross"),
        )
    )
    ranked = top_k_per_group(
        per_account,
        ["currency_code"],
        [F.col("transactions").desc(), F.col("acct_id").asc()],
        k,
    )
    return ranked.select("currency_code", F.col("rank").cast("int"), "acct_id", "transactions", "gross")


def posting_lag_by_channel(spark: SparkSession, tables: str) -> DataFrame:
    """Distribution of transaction-to-posting delay per channel.

    Records are counted once per (channel, lag); every statistic, including
    the exact lower median (the lag at position ceil(n/2)), comes from that
    table, so the ordering window runs over distinct lags rather than over
    every record of a busy channel.
    """
    lags = with_timestamps(ledger_records(spark, tables)).select("channel_code", F.col("lag_seconds").alias("lag"))
    counts = lags.where(F.col("lag").isNotNull()).groupBy("channel_code", "lag").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("channel_code").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("channel_code")
    ranked = counts.withColumn("cum", F.sum("n").over(running)).withColumn("total", F.sum("n").over(whole))
    return ranked.groupBy("channel_code").agg(
        F.sum("n").alias("records"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        (F.sum(F.col("lag").cast("double") * F.col("n")) / F.sum("n")).alias("avg_lag"),
        F.min(F.when(F.col("cum") >= F.ceil(F.col("total") / 2), F.col("lag"))).alias("median_lag"),
        F.coalesce(F.sum(F.when(F.col("lag") > 86400, F.col("n"))), F.lit(0)).cast("bigint").alias("over_one_day"),
    )


def duplicate_ledger_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Ledger transaction ids that occur in more than one record."""
    amount = F.col("trxn_amt")
    return (
        ledger_records(spark, tables)
        .groupBy("trxn_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.countDistinct("file").alias("files"),
            F.min("file").alias("first_file"),
            ((F.count(amount) == F.count(F.lit(1))) & (F.min(amount) == F.max(amount))).alias("same_amount"),
        )
        .where(F.col("occurrences") > 1)
    )


def ledger_invalid_records(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine ledger records that break the layout's value rules, with reasons."""
    timed = with_timestamps(ledger_records(spark, tables))
    problems = F.array_compact(
        F.array(
            F.when(F.col("acct_id").isNull(), F.lit("bad_account")),
            F.when(F.col("trxn_amt").isNull(), F.lit("bad_amount")),
            F.when(~F.col("currency_code").rlike("^[A-Z]{3}$"), F.lit("bad_currency")),
            F.when(F.col("post_ts").isNull(), F.lit("bad_post_time")),
            F.when(F.col("trxn_ts").isNull(), F.lit("bad_trxn_time")),
            F.when(~F.col("trxn_type").isin("D", "C"), F.lit("bad_type")),
            F.when(F.col("post_ts") < F.col("trxn_ts"), F.lit("post_before_trxn")),
        )
    )
    # Worked out once per record, behind a generator, so the filter tests the
    # finished list instead of re-decoding the fields it reads.
    out = computed_once(timed, problems=problems).select("file", "record_no", "trxn_id", "problems").where(F.size("problems") > 0)
    folder = run_folder(spark, "ledger_quarantine")
    out.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def approx_amount_percentiles_by_channel(spark: SparkSession, tables: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ledger amounts per channel.

    ``percentile_approx`` merges mergeable quantile summaries, so a channel
    holding most records is still summarised in parallel; with the default
    accuracy the rank error is at most n / 10000.
    """
    amounts = ledger_records(spark, tables).where(F.col("trxn_amt").isNotNull())
    q = F.percentile_approx(F.col("trxn_amt"), [0.5, 0.9, 0.99], accuracy)
    return (
        amounts.groupBy("channel_code")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select(
            "channel_code",
            "records",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def transcode_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Re-encode ASCII ledger records to code page 037, keeping packed bytes."""
    raw = cut_records(in_folder(landed(spark, tables, LEDGER), "ascii"), 77)
    return transcode_records(raw, ledger_layout(), "ascii", "ebcdic")


# ---------------------------------------------------- expected-result SQL ---
# What the ledger jobs return, as plain SQL over ledger_extract (DuckDB
# dialect), for tests to compare the Spark jobs with.

LEDGER_RECORDS_SQL = f"""{records_sql("ledger_extract", 77)}
SELECT file, record_no,
       {text_sql(0, 10)} AS trxn_id,
       {packed_sql(10, 7, "BIGINT", 0)} AS acct_id,
       {packed_sql(17, 5, "DECIMAL(9, 2)", 2)} AS trxn_amt,
       {text_sql(22, 1)} AS trxn_type,
       {display_sql(23, 8, "INTEGER")} AS trxn_date,
       {display_sql(31, 6, "INTEGER")} AS trxn_time,
       {display_sql(37, 8, "INTEGER")} AS post_date,
       {display_sql(45, 6, "INTEGER")} AS post_time,
       {text_sql(51, 3)} AS currency_code,
       {text_sql(54, 3)} AS channel_code,
       {text_sql(57, 20)} AS trxn_desc
FROM recs
"""

TEXT_COLUMNS_SQL = f"SELECT file, record_no, trxn_id, trxn_type, currency_code, channel_code, trxn_desc FROM ({LEDGER_RECORDS_SQL})"

DISPLAY_COLUMNS_SQL = f"SELECT file, record_no, trxn_date, trxn_time, post_date, post_time FROM ({LEDGER_RECORDS_SQL})"

LEDGER_CHANNEL_DAILY_TOTALS_SQL = f"""
SELECT post_date, currency_code, channel_code, count(*) AS transactions,
       CAST(coalesce(sum(trxn_amt) FILTER (WHERE trxn_type = 'D'), 0) AS DECIMAL(19, 2)) AS debit_total,
       CAST(coalesce(sum(trxn_amt) FILTER (WHERE trxn_type = 'C'), 0) AS DECIMAL(19, 2)) AS credit_total,
       count(*) FILTER (WHERE trxn_type NOT IN ('D', 'C')) AS other_type
FROM ({LEDGER_RECORDS_SQL})
GROUP BY 1, 2, 3
"""

ACCOUNT_NET_POSITIONS_SQL = f"""
SELECT acct_id, currency_code, credits, debits, CAST(credits - debits AS DECIMAL(20, 2)) AS net,
       transactions, first_date, last_date
FROM (
  SELECT acct_id, currency_code,
         CAST(coalesce(sum(trxn_amt) FILTER (WHERE trxn_type = 'C'), 0) AS DECIMAL(19, 2)) AS credits,
         CAST(coalesce(sum(trxn_amt) FILTER (WHERE trxn_type = 'D'), 0) AS DECIMAL(19, 2)) AS debits,
         count(*) AS transactions, min(trxn_date) AS first_date, max(trxn_date) AS last_date
  FROM ({LEDGER_RECORDS_SQL})
  WHERE acct_id IS NOT NULL
  GROUP BY 1, 2
)
"""

DUPLICATE_LEDGER_IDS_SQL = f"""
SELECT trxn_id, count(*) AS occurrences, count(DISTINCT file) AS files, min(file) AS first_file,
       count(trxn_amt) = count(*) AND min(trxn_amt) = max(trxn_amt) AS same_amount
FROM ({LEDGER_RECORDS_SQL})
GROUP BY trxn_id
HAVING count(*) > 1
"""

TOP_ACCOUNTS_BY_VOLUME_SQL = f"""
SELECT currency_code, rank, acct_id, transactions, gross FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY currency_code ORDER BY transactions DESC, acct_id) AS INTEGER) AS rank
  FROM (SELECT currency_code, acct_id, count(*) AS transactions,
               CAST(coalesce(sum(abs(trxn_amt)), 0) AS DECIMAL(19, 2)) AS gross
        FROM ({LEDGER_RECORDS_SQL}) WHERE acct_id IS NOT NULL GROUP BY 1, 2)
)
WHERE rank <= 10
"""


def _timestamp_sql(date_col: str, time_col: str) -> str:
    text = f"lpad(CAST({date_col} AS VARCHAR), 8, '0') || lpad(CAST({time_col} AS VARCHAR), 6, '0')"
    ok = f"{time_col} % 100 <= 59 AND ({time_col} // 100) % 100 <= 59 AND {time_col} // 10000 <= 23"
    return f"CASE WHEN {ok} THEN try_strptime({text}, '%Y%m%d%H%M%S') END"


LEDGER_TIMESTAMPS_SQL = f"""
SELECT file, record_no, trxn_ts, post_ts, CAST(epoch(post_ts) - epoch(trxn_ts) AS BIGINT) AS lag_seconds
FROM (SELECT file, record_no, {_timestamp_sql("trxn_date", "trxn_time")} AS trxn_ts,
             {_timestamp_sql("post_date", "post_time")} AS post_ts
      FROM ({LEDGER_RECORDS_SQL}))
"""

LEDGER_INVALID_RECORDS_SQL = f"""
SELECT file, record_no, trxn_id, problems FROM (
  SELECT l.file, l.record_no, l.trxn_id,
         list_filter([
           CASE WHEN acct_id IS NULL THEN 'bad_account' END,
           CASE WHEN trxn_amt IS NULL THEN 'bad_amount' END,
           CASE WHEN NOT regexp_full_match(currency_code, '[A-Z]{{3}}') THEN 'bad_currency' END,
           CASE WHEN post_ts IS NULL THEN 'bad_post_time' END,
           CASE WHEN trxn_ts IS NULL THEN 'bad_trxn_time' END,
           CASE WHEN trxn_type NOT IN ('D', 'C') THEN 'bad_type' END,
           CASE WHEN post_ts < trxn_ts THEN 'post_before_trxn' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM ({LEDGER_RECORDS_SQL}) l JOIN ({LEDGER_TIMESTAMPS_SQL}) t ON l.file = t.file AND l.record_no = t.record_no
)
WHERE len(problems) > 0
"""

POSTING_LAG_BY_CHANNEL_SQL = f"""
SELECT channel_code, count(*) AS records, min(lag) AS min_lag, max(lag) AS max_lag,
       sum(CAST(lag AS DOUBLE)) / count(*) AS avg_lag,
       min(lag) FILTER (WHERE pos >= (count_all + 1) // 2) AS median_lag,
       count(*) FILTER (WHERE lag > 86400) AS over_one_day
FROM (
  SELECT channel_code, lag_seconds AS lag,
         row_number() OVER (PARTITION BY channel_code ORDER BY lag_seconds) AS pos,
         count(*) OVER (PARTITION BY channel_code) AS count_all
  FROM (SELECT l.channel_code, t.lag_seconds
        FROM ({LEDGER_RECORDS_SQL}) l JOIN ({LEDGER_TIMESTAMPS_SQL}) t ON l.file = t.file AND l.record_no = t.record_no
        WHERE t.lag_seconds IS NOT NULL)
)
GROUP BY channel_code
"""
