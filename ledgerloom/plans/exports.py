"""Outgoing extracts: any table as records, card transactions, postings as daily feeds.

All jobs write their records once as Parquet, build the extract files from that
table, and list what could not be written in ``<folder>_rejected``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..copybook import Layout, parse_copybook
from ..functions.conform import fit_integer, fit_number
from ..functions.dates import card_date_time_fields
from ..functions.fields import display_bytes, packed_bytes, space_bytes, text_bytes
from ..layouts import feed_layout, trxn_layout
from ..operators.decode import computed_once
from ..operators.encode import record_bytes
from ..operators.fit import OVERFLOW_CHOICES, fit_records, more_digits
from ..operators.ranking import positions_within
from ..sources.extracts import write_extract
from ..workspace import run_folder, source_table, written
from .cards import cards
from .feeds import trailer_record
from .ledger import ledger_records

#: A card amount: dollar sign, optional minus, decimal number.
DOLLAR_TEXT = r"^\$(-?[0-9]+(?:\.[0-9]+)?)\z"
FEED_NAME = "GL-DAILY-POSTINGS"


#: Customers as the mainframe takes them.
CUSTOMER_STATUS_COPYBOOK = """\
       01 CUSTOMER-STATUS-REC.
          05 CUSTOMER-ID   PIC 9(9)  COMP-3.
          05 NAME          PIC X(50).
          05 COUNTRY       PIC X(20).
          05 STATUS        PIC X(8).
"""


def export_table(
    table: DataFrame, layout: Layout, folder: str, encoding: str = "ebcdic", on_overflow: str = "fail", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Write any table as an extract laid out by ``layout``, replacing earlier output.

    Returns ``*keep, record, problems`` for every row (see :func:`ledgerloom.operators.fit.fit_records`).
    Rows without a record are listed in ``<folder>_rejected`` with all their columns.
    """
    columns = [name for name in table.columns if name not in ("record", "problems")]
    fitted = written(fit_records(table, layout, encoding, on_overflow, keep=tuple(columns)), f"{folder}_table")
    write_extract(fitted.where("record is not null").select("record"), folder, layout.length, "overwrite")
    fitted.where("record is null").drop("record").write.mode("overwrite").parquet(f"{folder}_rejected")
    return fitted.select(*keep, "record", "problems")


def table_to_extract(spark: SparkSession, tables: str) -> DataFrame:
    """All rows of the customer file as an EBCDIC extract; what is too long is cut."""
    customers = source_table(spark, tables, "customer_status")
    layout = parse_copybook(CUSTOMER_STATUS_COPYBOOK)
    return export_table(customers, layout, run_folder(spark, "customer_export"), on_overflow="truncate", keep=("customer_id",))


def export_card_transactions(rows: DataFrame, folder: str, on_overflow: str = "fail") -> DataFrame:
    """Write card transactions as an EBCDIC extract of simple-transaction records, replacing earlier output.

    ``on_overflow`` rules numbers too large for their field: ``fail`` stops the
    job, ``reject`` sets the row aside, ``truncate`` drops the high digits.
    Returns one row per input row: ``id``, ``record`` (null for rejected rows)
    and ``cut``, the fields that lost digits.
    """
    if on_overflow not in OVERFLOW_CHOICES:
        raise ValueError(f"on_overflow is one of {', '.join(OVERFLOW_CHOICES)}, not {on_overflow!r}")
    date_digits, time_digits = card_date_time_fields(F.col("date"))
    texts = rows.select(
        "id",
        date_digits.alias("trxn_dt"),
        time_digits.alias("trxn_tm"),
        F.when(F.col("id").rlike(r"^[0-9]+\z"), F.col("id")).alias("id_text"),
        F.when(F.col("amount").rlike(DOLLAR_TEXT), F.regexp_extract("amount", DOLLAR_TEXT, 1)).alias("amount_text"),
    )
    problems = F.array(
        F.when(F.col("amount_text").isNull(), F.lit("amount is not a dollar amount")),
        F.when(F.col("id_text").isNull(), F.lit("id is not a number")),
    )
    too_large = F.array(
        F.when(more_digits(F.col("amount_text"), 7), F.lit("trxn_amnt")), F.when(more_digits(F.col("id_text"), 9), F.lit("trxn_id"))
    )
    checked = computed_once(
        texts,
        problems=F.array_compact(problems),
        too_large=F.array_compact(too_large),
        trxn_id=fit_integer(F.col("id_text"), 9),
        trxn_amnt=fit_number(F.col("amount_text"), 7, 2),
    )
    if on_overflow == "reject":
        oversized = F.transform("too_large", lambda name: F.concat(name, F.lit(" is too large")))
        checked = checked.withColumn("problems", F.concat("problems", oversized))
    usable = F.size("problems") == 0
    record = F.when(usable, record_bytes(trxn_layout(), "ebcdic"))
    if on_overflow == "fail":
        message = F.concat(F.lit("too large for its field in transaction "), F.col("id"), F.lit(": "), F.array_join("too_large", ", "))
        record = F.when(usable & (F.size("too_large") > 0), F.raise_error(message).cast("binary")).otherwise(record)
    exported = checked.select(
        "id", record.alias("record"), F.when(usable, F.col("too_large")).otherwise(F.array().cast("array<string>")).alias("cut"), "problems"
    )
    exported.write.mode("overwrite").parquet(f"{folder}_table")
    stored = rows.sparkSession.read.parquet(f"{folder}_table")
    write_extract(stored.where("record is not null").select("record"), folder, trxn_layout().length, "overwrite")
    stored.where("record is null").select("id", "problems").write.mode("overwrite").parquet(f"{folder}_rejected")
    return stored.select("id", "record", "cut")


def card_extract_export(spark: SparkSession, tables: str) -> DataFrame:
    """Export all card transactions, dropping high digits that don't fit."""
    return export_card_transactions(cards(spark, tables), run_folder(spark, "card_export"), "truncate")


# ------------------------------------------------------------- daily feeds ---


def _padded(*parts: Column, size: int) -> Column:
    """An EBCDIC record of ``parts``, which take ``size`` bytes, filled up with spaces."""
    return F.concat(*parts, space_bytes(feed_layout().length - size, "ebcdic"))


def daily_feeds(postings: DataFrame, run_time: int = 0) -> DataFrame:
    """``business_date, record_no, record``: a header, the postings and a trailer for every posting date.

    ``postings`` are decoded ledger records with a readable date, account and
    amount.  They keep the order of their files' paths and their order in a file.
    """
    rows = postings.select(F.col("post_date").alias("business_date"), "file", "record_no", "acct_id", "channel_code", "trxn_amt")
    # Numbered within each file; a small table of counts then shifts the files of a date behind each other.
    numbered = positions_within(rows, ["business_date", "file"], "record_no")
    files = rows.groupBy("business_date", "file").agg(F.count(F.lit(1)).alias("details"), F.sum("trxn_amt").alias("total"))
    earlier = "coalesce(sum(details) over (partition by business_date order by file rows between unbounded preceding and 1 preceding), 0)"
    starts = files.select("business_date", "file", F.expr(earlier).alias("start"))
    detail = _padded(
        text_bytes(F.lit("D"), 1, "ebcdic"),
        display_bytes(F.col("acct_id"), 12, "ebcdic", "dtl_acct_id"),
        text_bytes(F.lit("1"), 1, "ebcdic"),
        text_bytes(F.col("channel_code"), 3, "ebcdic"),
        space_bytes(12, "ebcdic"),
        packed_bytes(F.col("trxn_amt"), 5, 2, True, "dtl_amount"),
        size=34,
    )
    details = numbered.join(starts, ["business_date", "file"]).select(
        "business_date", (F.col("start") + F.col("position") + 1).alias("record_no"), detail.alias("record")
    )
    header = _padded(
        text_bytes(F.lit("H"), 1, "ebcdic"),
        text_bytes(F.lit(FEED_NAME), 20, "ebcdic"),
        display_bytes(F.col("business_date"), 8, "ebcdic", "hdr_bus_date"),
        display_bytes(F.lit(run_time), 6, "ebcdic", "hdr_run_time"),
        size=35,
    )
    dates = files.groupBy("business_date").agg(F.sum("details").alias("details"), F.sum("total").cast(T.DecimalType(13, 2)).alias("total"))
    headers = dates.select("business_date", F.lit(0).cast("bigint").alias("record_no"), header.alias("record"))
    trailers = dates.select(
        "business_date", (F.col("details") + 1).alias("record_no"), trailer_record(F.col("details"), F.col("total")).alias("record")
    )
    return headers.unionByName(details).unionByName(trailers)


def export_daily_feeds(records: DataFrame, folder: str, run_time: int = 0) -> DataFrame:
    """Write one feed file per posting date of decoded ledger records; return the feeds' records.

    Postings whose date, account or amount can't be read go to ``<folder>_rejected``.
    """
    spark = records.sparkSession
    columns = ["file", "record_no", "post_date", "acct_id", "channel_code", "trxn_amt"]
    readable = F.col("post_date").isNotNull() & F.col("acct_id").isNotNull() & F.col("trxn_amt").isNotNull()
    # The files are decoded once; feeds and rejects each read their own part.
    records.select(*columns, readable.alias("readable")).write.mode("overwrite").partitionBy("readable").parquet(f"{folder}_postings")
    schema = T.StructType([*records.select(*columns).schema, T.StructField("readable", T.BooleanType())])
    postings = spark.read.schema(schema).parquet(f"{folder}_postings")
    postings.where("not readable").drop("readable").write.mode("overwrite").parquet(f"{folder}_rejected")
    daily_feeds(postings.where("readable"), run_time).write.mode("overwrite").parquet(f"{folder}_table")
    feeds = spark.read.parquet(f"{folder}_table")
    target = F.format_string("%s-%08d.dat", F.lit(FEED_NAME), "business_date")
    write_extract(feeds.withColumn("target", target), folder, feed_layout().length, "overwrite", target_col="target", position_col="record_no")
    return feeds


def daily_feed_export(spark: SparkSession, tables: str) -> DataFrame:
    """The outgoing feed of every posting date of the landed ledger extracts."""
    return export_daily_feeds(ledger_records(spark, tables), run_folder(spark, "daily_feeds"))
