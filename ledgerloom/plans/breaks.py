"""Match feed details with their ledger bookings, one to one, and report what doesn't match.

Details and bookings that agree in account, date and amount are
interchangeable, so matching works on their numbers: the records are counted
once, and every round takes the smaller number of each side.  Single records
are looked at again only to list those that found no partner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import yyyymmdd_to_date
from ..layouts import ledger_layout
from ..sources.extracts import read_extract
from ..workspace import run_folder, written
from .extracts import landed
from .feeds import feed_records
from .statements import BOOKINGS, padded_account

KEY = ["account", "business_date", "amount"]


def feed_details(records: DataFrame, folder: str) -> DataFrame:
    """``side, file, record_no, account, business_date, amount`` of feed details, dated by their file's first header."""
    kept = written(records.where("rec_type in ('H', 'D')").select("file", "record_no", "rec_type", "bus_date", "acct_id", "amount"), folder)
    dates = kept.where("rec_type = 'H'").groupBy("file").agg(F.min(F.struct("record_no", "bus_date"))["bus_date"].alias("business_date"))
    details = kept.where("rec_type = 'D'").join(dates, "file", "left")
    return details.select(F.lit("detail").alias("side"), "file", "record_no", padded_account(F.col("acct_id")).alias("account"), "business_date", "amount")


def match_counts(items: DataFrame) -> DataFrame:
    """How many details and bookings of every account, date and amount find a partner, round by round.

    1. ``booked``: same account, date and amount.
    2. ``late``: same account and amount, booked one calendar day later.
    3. ``differs``: same account and date.

    ``detail_rest`` and ``booking_rest`` are left over.  ``differs`` counts details.
    Nothing pairs without an account and a date, and without an amount only in the last round.
    """
    counts = items.groupBy(*KEY).agg(F.count_if(F.col("side") == "detail").alias("details"), F.count_if(F.col("side") == "booking").alias("bookings"))
    dated = F.col("account").isNotNull() & F.col("business_date").isNotNull()
    exact = dated & F.col("amount").isNotNull()
    left = counts.withColumn("booked", F.when(exact, F.least("details", "bookings")).otherwise(0)).select(
        "*", (F.col("details") - F.col("booked")).alias("d1"), (F.col("bookings") - F.col("booked")).alias("b1"),
        F.date_format(F.date_add(yyyymmdd_to_date(F.col("business_date")), 1), "yyyyMMdd").cast("int").alias("next_date"),
    )
    # Numbers that are no calendar date stay apart, so that they never stand between two days.
    days = Window.partitionBy("account", "amount", F.col("next_date").isNull()).orderBy("business_date")
    booked_next_day = exact & (F.lead("business_date").over(days) == F.col("next_date"))
    left = left.withColumn("late", F.when(booked_next_day, F.least("d1", F.lead("b1").over(days))).otherwise(0))
    from_day_before = exact & (F.lag("next_date").over(days) == F.col("business_date"))
    left = left.withColumn("taken", F.when(from_day_before, F.lag("late").over(days)).otherwise(0))
    left = left.withColumn("d2", F.col("d1") - F.col("late")).withColumn("b2", F.col("b1") - F.col("taken"))

    day = Window.partitionBy("account", "business_date")
    pairs = F.when(dated, F.least(F.sum("d2").over(day), F.sum("b2").over(day))).otherwise(0)
    before = day.orderBy("amount").rowsBetween(Window.unboundedPreceding, -1)

    def paired(rest: str) -> Column:
        """This amount's share of the day's pairs, which go to the smallest amounts first."""
        free = F.greatest(F.col("pairs") - F.coalesce(F.sum(rest).over(before), F.lit(0)), F.lit(0))
        return F.least(F.col(rest), free)

    shared = left.withColumn("pairs", pairs).withColumn("differs", paired("d2")).withColumn("booking_rest", F.col("b2") - paired("b2"))
    return shared.select(*KEY, "details", "bookings", "booked", "late", "differs", (F.col("d2") - F.col("differs")).alias("detail_rest"), "booking_rest")


def unmatched(items: DataFrame, counts: DataFrame) -> DataFrame:
    """The single records without a partner.  Of interchangeable ones, the last by file and position are listed."""
    rest = F.when(F.col("side") == "detail", F.col("detail_rest")).otherwise(F.col("booking_rest"))
    size = F.when(F.col("side") == "detail", F.col("details")).otherwise(F.col("bookings"))
    short = counts.where("detail_rest > 0 or booking_rest > 0").select(*[F.col(name).alias(f"_{name}") for name in KEY], "details", "bookings", "detail_rest", "booking_rest")
    same = [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in KEY]
    found = items.join(short, same[0] & same[1] & same[2]).withColumn("rest", rest).withColumn("size", size).where("rest > 0")
    columns = ["side", "file", "record_no", *KEY]
    last = Window.partitionBy("side", *KEY).orderBy(F.desc("file"), F.desc("record_no"))
    some = found.where("rest < size").withColumn("place", F.row_number().over(last)).where("place <= rest")
    return found.where("rest = size").select(columns).union(some.select(columns))


def booking_breaks(details: DataFrame, bookings: DataFrame, folder: str) -> DataFrame:
    """Matched and unmatched records per account and date; both inputs as :func:`feed_details` gives them.

    The unmatched records are written to ``<folder>/unmatched`` with their file and position.
    """
    items = written(details.unionByName(bookings), f"{folder}/items")
    counts = written(match_counts(items), f"{folder}/counts")
    unmatched(items, counts).write.mode("overwrite").parquet(f"{folder}/unmatched")
    sums = {"booked": "booked", "late": "late", "differs": "differs", "detail_rest": "unbooked", "booking_rest": "unexpected"}
    return counts.groupBy("account", "business_date").agg(*[F.sum(column).alias(name) for column, name in sums.items()])


def feed_booking_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """Feed details against the ledger's bookings of them."""
    folder = run_folder(spark, "booking_breaks")
    booked = read_extract(landed(spark, tables, BOOKINGS), ledger_layout())
    account = padded_account(F.col("acct_id").cast("string"))
    bookings = booked.select(
        F.lit("booking").alias("side"), "file", "record_no", account.alias("account"), F.col("post_date").alias("business_date"), F.col("trxn_amt").alias("amount")
    )
    return booking_breaks(feed_details(feed_records(spark, tables), f"{folder}/feeds"), bookings, folder)
