"""Header/detail/trailer feeds: split, decode, reconcile and rebuild.

Each feed file holds 80-byte EBCDIC records; byte 0 says whether a record is a
header (``H``), detail (``D``) or trailer (``T``), and the three views overlay
the same bytes from offset 0.  The trailer carries the detail count and the
signed total of the detail amounts, which is what reconciliation checks.

Per-file results are plain aggregations keyed by file, so a file with most of
the records is still aggregated map-side in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.fields import display_bytes, packed_bytes, space_bytes, text_bytes
from ..layouts import feed_layout
from ..operators.decode import layout_columns, trim_counted
from ..operators.ranking import positions_within
from ..sources.extracts import write_extract
from ..sources.landing import cut_records
from ..workspace import run_folder, written
from .extracts import FEED, display_sql, landed, packed_sql, records_sql, text_sql

ROUTES = {"H": "header", "D": "detail", "T": "trailer"}
SLOTS = 5

# Reconciliation issue codes, in the sorted order reports list them.
ISSUES = (
    "count_mismatch",
    "missing_header",
    "missing_trailer",
    "multiple_headers",
    "multiple_trailers",
    "total_mismatch",
    "unknown_record_type",
)


def feed_fields(files: DataFrame, with_record: bool = False) -> DataFrame:
    """Every record of the feed files with all three views decoded, flattened."""
    raw = cut_records(files, feed_layout().length)
    typed = raw.select(
        "file", "record_no", *(["record"] if with_record else []), *layout_columns(feed_layout(), F.col("record"), "ebcdic")
    )
    hdr, dtl, trl = F.col("hdr_rec"), F.col("dtl_rec"), F.col("trl_rec")
    codes = F.transform(dtl.getField("dtl_txn_codes"), lambda c: c.getField("dtl_txn_code"))
    return typed.select(
        "file",
        "record_no",
        *(["record"] if with_record else []),
        # Text fields lose trailing spaces, but a blank type byte is a type of its own.
        F.when(hdr.getField("hdr_rec_type") == "", " ").otherwise(hdr.getField("hdr_rec_type")).alias("rec_type"),
        hdr.getField("hdr_feed_name").alias("feed_name"),
        hdr.getField("hdr_bus_date").alias("bus_date"),
        hdr.getField("hdr_run_time").alias("run_time"),
        dtl.getField("dtl_acct_id").alias("acct_id"),
        dtl.getField("dtl_txn_count").alias("txn_count"),
        codes.alias("all_codes"),
        dtl.getField("dtl_amount").alias("amount"),
        trl.getField("trl_record_count").alias("record_count"),
        trl.getField("trl_total_amount").alias("total_amount"),
    )


def feed_records(spark: SparkSession, tables: str) -> DataFrame:
    return feed_fields(landed(spark, tables, FEED))


def route_of(rec_type: Column) -> Column:
    route = F.lit("reject")
    for code, name in reversed(ROUTES.items()):
        route = F.when(rec_type == code, F.lit(name)).otherwise(route)
    return route


def write_routed(fields: DataFrame, folder: str) -> DataFrame:
    """Write decoded records once, as the ``route=`` partitions of ``folder``, and read them back."""
    routed = fields.withColumn("route", route_of(F.col("rec_type")))
    routed.write.mode("overwrite").partitionBy("route").parquet(folder)
    return routed.sparkSession.read.schema(routed.schema).parquet(folder)


def split_record_types(spark: SparkSession, tables: str) -> DataFrame:
    """Route every feed record to the header, detail, trailer or reject table.

    One pass writes all four tables, as the ``route=`` partitions of one
    folder; the routing is read from them.
    """
    fields = feed_fields(landed(spark, tables, FEED), with_record=True)
    return write_routed(fields, run_folder(spark, "feed_routes")).select("file", "record_no", "rec_type", "route")


def counted_codes(fields: DataFrame) -> Column:
    return trim_counted(F.col("all_codes"), F.col("txn_count"), SLOTS)


def write_feed_tables(fields: DataFrame, folder: str) -> DataFrame:
    """Write typed header, detail, trailer and reject tables below ``folder``; return all decoded records.

    The files are cut and decoded once, into ``records``; each typed table
    then reads its own partition of that.
    """
    records = write_routed(fields, f"{folder}/records")
    columns = {
        "header": ["feed_name", "bus_date", "run_time"],
        "detail": ["acct_id", "txn_count", counted_codes(records).alias("txn_codes"), "amount"],
        "trailer": ["record_count", "total_amount"],
        "reject": ["rec_type", "record"],
    }
    for route, values in columns.items():
        table = records.where(F.col("route") == route).select("file", "record_no", *values)
        table.write.mode("overwrite").parquet(f"{folder}/{route}")
    return records


def feed_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Write typed header, detail, trailer and reject tables; return the detail table."""
    folder = run_folder(spark, "feed_tables")
    write_feed_tables(feed_fields(landed(spark, tables, FEED), with_record=True), folder)
    return spark.read.parquet(f"{folder}/detail")


def counted_arrays(spark: SparkSession, tables: str) -> DataFrame:
    """The first ``count`` transaction codes of every detail record."""
    fields = feed_records(spark, tables).where(F.col("rec_type") == "D")
    return fields.select(
        "file", "record_no", F.col("txn_count").alias("dtl_txn_count"), counted_codes(fields).alias("codes")
    )


def redefines_views(spark: SparkSession, tables: str) -> DataFrame:
    """Every feed record through its header, detail and trailer overlays."""
    f = feed_records(spark, tables)
    return f.select(
        "file",
        "record_no",
        "rec_type",
        F.struct(F.col("feed_name"), F.col("bus_date"), F.col("run_time")).alias("hdr"),
        F.struct(
            F.col("acct_id"), F.col("txn_count"), F.col("all_codes").alias("txn_codes"), F.col("amount")
        ).alias("dtl"),
        F.struct(F.col("record_count"), F.col("total_amount")).alias("trl"),
    )


def feed_control_totals(files: DataFrame) -> DataFrame:
    """Per feed file: detail count, detail amount total and unreadable amounts.

    Every listed file gets a row, also one without records.
    """
    fields = feed_fields(files).select("file", "rec_type", "amount")
    every_file = files.select(
        F.col("path").alias("file"), F.lit(None).cast("string").alias("rec_type"), F.lit(None).cast("decimal(9,2)").alias("amount")
    )
    is_detail = F.col("rec_type") == "D"
    return (
        fields.unionByName(every_file)
        .groupBy("file")
        .agg(
            F.count_if(is_detail).alias("detail_count"),
            F.coalesce(F.sum(F.when(is_detail, F.col("amount"))), F.lit(0)).cast(T.DecimalType(17, 2)).alias("detail_total"),
            F.count_if(is_detail & F.col("amount").isNull()).alias("bad_amounts"),
        )
    )


def control_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per feed file: the detail count and amount total its trailer should carry."""
    return feed_control_totals(landed(spark, tables, FEED))


def reconcile(fields: DataFrame, files: DataFrame) -> DataFrame:
    """One row per file: record counts by type, detail total, trailer values and issues.

    ``files`` is the landed listing, so files without any record still get a
    row.  Trailer and header values come from the first such record.
    """
    kind = F.col("rec_type")
    recs = fields.select("file", "record_no", "rec_type", "feed_name", "bus_date", "amount", "record_count", "total_amount")
    every_file = files.select(F.col("path").alias("file")).select(
        "file",
        *[F.lit(None).cast(t).alias(c) for c, t in (
            ("record_no", "bigint"), ("rec_type", "string"), ("feed_name", "string"), ("bus_date", "int"),
            ("amount", "decimal(9,2)"), ("record_count", "int"), ("total_amount", "decimal(13,2)"),
        )],
    )

    def first_of(code: str, value: Column) -> Column:
        return F.min_by(F.when(kind == code, value), F.when(kind == code, F.col("record_no")))

    per_file = (
        recs.unionByName(every_file)
        .groupBy("file")
        .agg(
            first_of("H", F.col("feed_name")).alias("feed_name"),
            first_of("H", F.col("bus_date")).alias("bus_date"),
            F.count_if(kind == "H").alias("headers"),
            F.count_if(kind == "D").alias("details"),
            F.count_if(kind == "T").alias("trailers"),
            F.count_if(kind.isNotNull() & ~kind.isin("H", "D", "T")).alias("others"),
            F.sum(F.when(kind == "D", F.col("amount"))).cast(T.DecimalType(17, 2)).alias("detail_total"),
            first_of("T", F.col("record_count")).alias("trailer_count"),
            first_of("T", F.col("total_amount")).alias("trailer_total"),
        )
    )
    has_trailer = F.col("trailers") > 0
    detail_total = F.coalesce(F.col("detail_total"), F.lit(0).cast(T.DecimalType(17, 2)))
    checks = {
        "count_mismatch": has_trailer & ~F.col("trailer_count").eqNullSafe(F.col("details")),
        "missing_header": F.col("headers") == 0,
        "missing_trailer": F.col("trailers") == 0,
        "multiple_headers": F.col("headers") > 1,
        "multiple_trailers": F.col("trailers") > 1,
        "total_mismatch": has_trailer & ~F.col("trailer_total").eqNullSafe(detail_total),
        "unknown_record_type": F.col("others") > 0,
    }
    issues = F.array_compact(F.array(*[F.when(checks[code], F.lit(code)) for code in ISSUES]))
    return per_file.withColumn("issues", issues)


def feed_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile every feed file against its trailer and report each break.

    Splits the feeds into header, detail, trailer and reject tables, the last
    with the records' bytes, and writes the report next to them; returns the report.
    """
    files = landed(spark, tables, FEED)
    folder = run_folder(spark, "feed_reconciliation")
    records = write_feed_tables(feed_fields(files, with_record=True), folder)
    report = reconcile(records, files).select(
        "file", "feed_name", "bus_date", "headers", "details", "trailers", "others",
        "detail_total", F.col("trailer_count").cast("int"), "trailer_total", "issues",
    )
    report.write.mode("overwrite").parquet(f"{folder}/report")
    return spark.read.parquet(f"{folder}/report")


def feed_code_frequencies(spark: SparkSession, tables: str) -> DataFrame:
    """How often each transaction code occurs in the counted slots of detail records."""
    details = feed_records(spark, tables).where(F.col("rec_type") == "D")
    codes = details.select(
        "file", "record_no", F.explode(F.coalesce(counted_codes(details), F.array().cast("array<string>"))).alias("code")
    ).where(F.col("code") != "")
    return codes.groupBy("code").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.countDistinct("file", "record_no").alias("details"),
        F.countDistinct("file").alias("feeds"),
    )


def feed_business_day_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per business date and feed name: files, details, amount total and balanced files."""
    files = landed(spark, tables, FEED)
    per_file = reconcile(feed_fields(files), files)
    return per_file.groupBy("bus_date", "feed_name").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("details").alias("details"),
        F.coalesce(F.sum("detail_total"), F.lit(0)).cast(T.DecimalType(19, 2)).alias("detail_total"),
        F.count_if(
            (F.col("headers") == 1) & (F.col("trailers") == 1) & (F.col("others") == 0) & (F.size("issues") == 0)
        ).alias("balanced_files"),
    )


def feed_account_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per detail account across all feeds: details, feeds and signed total."""
    details = feed_records(spark, tables).where(F.col("rec_type") == "D")
    return details.groupBy("acct_id").agg(
        F.count(F.lit(1)).alias("details"),
        F.countDistinct("file").alias("feeds"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast(T.DecimalType(19, 2)).alias("total"),
        F.max("amount").alias("largest"),
    )


def trailer_record(count: Column, total: Column) -> Column:
    """An 80-byte EBCDIC trailer: 'T', count as 9 display digits, packed S9(11)V99 total, spaces."""
    return F.concat(
        text_bytes(F.lit("T"), 1, "ebcdic"),
        display_bytes(count, 9, "ebcdic", "trl_record_count"),
        packed_bytes(total, 7, 2, True, "trl_total_amount"),
        space_bytes(63, "ebcdic"),
    )


def rebuild_feeds(files: DataFrame, fields: DataFrame | None = None) -> DataFrame:
    """Balanced feeds: ``(file, record_no, record)`` for every file with exactly one header.

    The new feed is the header unchanged, every detail unchanged in original
    order, and one trailer computed from those details.  ``fields`` may pass
    already decoded (for example stored) records of ``files``.
    """
    if fields is None:
        fields = feed_fields(files, with_record=True)
    fields = fields.select("file", "record_no", "record", "rec_type", "amount")
    kind = F.col("rec_type")
    per_file = (
        fields.groupBy("file")
        .agg(
            F.count_if(kind == "H").alias("headers"),
            F.count_if(kind == "D").alias("details"),
            F.coalesce(F.sum(F.when(kind == "D", F.col("amount"))), F.lit(0)).cast(T.DecimalType(13, 2)).alias("total"),
        )
        .where(F.col("headers") == 1)
    )
    kept = fields.join(per_file.select("file"), ["file"], "left_semi")
    header = kept.where(kind == "H").select("file", F.lit(0).cast("bigint").alias("record_no"), "record")
    details = positions_within(kept.where(kind == "D").select("file", "record_no", "record"), ["file"], "record_no")
    details = details.select("file", (F.col("position") + 1).alias("record_no"), "record")
    trailer = per_file.select(
        "file", (F.col("details") + 1).alias("record_no"), trailer_record(F.col("details"), F.col("total")).alias("record")
    )
    return header.unionByName(details).unionByName(trailer)


def feed_writer(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild each feed with exactly one header as a balanced extract, one file per feed."""
    folder = run_folder(spark, "feed_rebuilt")
    files = landed(spark, tables, FEED)
    # The rebuild reads the decoded records in several branches (per-file
    # totals, headers, numbered details); decode them once.
    fields = written(feed_fields(files, with_record=True), f"{folder}_records")
    rebuilt = written(rebuild_feeds(files, fields), f"{folder}_table")
    write_extract(
        rebuilt.withColumn("target", F.regexp_replace("file", "^/+", "")),
        folder,
        80,
        "overwrite",
        target_col="target",
        position_col="record_no",
    )
    return rebuilt


# ---------------------------------------------------- expected-result SQL ---
# What the feed jobs return, as plain SQL over ledger_feed (DuckDB dialect),
# for tests to compare the Spark jobs with.

FEED_FIELDS_SQL = f"""{records_sql("ledger_feed", 80)}
SELECT file, record_no,
       CASE WHEN {text_sql(0, 1)} = '' THEN ' ' ELSE {text_sql(0, 1)} END AS rec_type,
       {text_sql(1, 20)} AS feed_name,
       {display_sql(21, 8, "INTEGER")} AS bus_date,
       {text_sql(1, 12)} AS acct_id,
       {display_sql(13, 1, "INTEGER")} AS txn_count,
       {packed_sql(29, 5, "DECIMAL(9, 2)", 2)} AS amount,
       {display_sql(1, 9, "INTEGER")} AS record_count,
       {packed_sql(10, 7, "DECIMAL(13, 2)", 2)} AS total_amount
FROM recs
"""

CONTROL_TOTALS_SQL = f"""
SELECT f.path AS file, count(d.record_no) AS detail_count,
       CAST(coalesce(sum(d.amount), 0) AS DECIMAL(17, 2)) AS detail_total,
       count(d.record_no) - count(d.amount) AS bad_amounts
FROM ledger_feed f LEFT JOIN (SELECT * FROM ({FEED_FIELDS_SQL}) WHERE rec_type = 'D') d ON d.file = f.path
GROUP BY f.path
"""

FEED_ACCOUNT_TOTALS_SQL = f"""
SELECT acct_id, count(*) AS details, count(DISTINCT file) AS feeds,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(19, 2)) AS total, max(amount) AS largest
FROM ({FEED_FIELDS_SQL}) WHERE rec_type = 'D'
GROUP BY acct_id
"""

FEED_RECONCILIATION_SQL = f"""
SELECT file, feed_name, bus_date, headers, details, trailers, others, detail_total, trailer_count, trailer_total,
       list_sort(list_filter([
         CASE WHEN trailers > 0 AND trailer_count IS DISTINCT FROM details THEN 'count_mismatch' END,
         CASE WHEN headers = 0 THEN 'missing_header' END,
         CASE WHEN trailers = 0 THEN 'missing_trailer' END,
         CASE WHEN headers > 1 THEN 'multiple_headers' END,
         CASE WHEN trailers > 1 THEN 'multiple_trailers' END,
         CASE WHEN trailers > 0 AND trailer_total IS DISTINCT FROM coalesce(detail_total, 0) THEN 'total_mismatch' END,
         CASE WHEN others > 0 THEN 'unknown_record_type' END
       ], lambda x: x IS NOT NULL)) AS issues
FROM (
  SELECT f.path AS file,
         arg_min(r.feed_name, r.record_no) FILTER (WHERE r.rec_type = 'H') AS feed_name,
         arg_min(r.bus_date, r.record_no) FILTER (WHERE r.rec_type = 'H') AS bus_date,
         count(*) FILTER (WHERE r.rec_type = 'H') AS headers,
         count(*) FILTER (WHERE r.rec_type = 'D') AS details,
         count(*) FILTER (WHERE r.rec_type = 'T') AS trailers,
         count(*) FILTER (WHERE r.rec_type NOT IN ('H', 'D', 'T')) AS others,
         CAST(sum(r.amount) FILTER (WHERE r.rec_type = 'D') AS DECIMAL(17, 2)) AS detail_total,
         arg_min(r.record_count, r.record_no) FILTER (WHERE r.rec_type = 'T') AS trailer_count,
         arg_min(r.total_amount, r.record_no) FILTER (WHERE r.rec_type = 'T') AS trailer_total
  FROM ledger_feed f LEFT JOIN ({FEED_FIELDS_SQL}) r ON r.file = f.path
  GROUP BY f.path
)
"""

STREAM_FEED_RECONCILIATION_SQL = f"""
SELECT file, details, CAST(coalesce(detail_total, 0) AS DECIMAL(17, 2)) AS detail_total, trailer_count, trailer_total, issues
FROM ({FEED_RECONCILIATION_SQL})
"""

SPLIT_RECORD_TYPES_SQL = f"""
SELECT file, record_no, rec_type,
       CASE rec_type WHEN 'H' THEN 'header' WHEN 'D' THEN 'detail' WHEN 'T' THEN 'trailer' ELSE 'reject' END AS route
FROM ({FEED_FIELDS_SQL})
"""

COUNTED_ARRAYS_SQL = f"""{records_sql("ledger_feed", 80)}
SELECT file, record_no, dtl_txn_count,
       CASE WHEN dtl_txn_count IS NOT NULL THEN list_slice(codes, 1, least(dtl_txn_count, 5)) END AS codes
FROM (
  SELECT file, record_no, {text_sql(0, 1)} AS rec_type, {display_sql(13, 1, "INTEGER")} AS dtl_txn_count,
         [{", ".join(text_sql(14 + 3 * i, 3) for i in range(5))}] AS codes
  FROM recs
)
WHERE rec_type = 'D'
"""

FEED_CODE_FREQUENCIES_SQL = f"""
SELECT code, count(*) AS occurrences, count(DISTINCT (file, record_no)) AS details, count(DISTINCT file) AS feeds
FROM (SELECT file, record_no, unnest(codes) AS code FROM ({COUNTED_ARRAYS_SQL}) WHERE codes IS NOT NULL)
WHERE code <> ''
GROUP BY code
"""

FEED_BUSINESS_DAY_SUMMARY_SQL = f"""
SELECT bus_date, feed_name, count(*) AS files, sum(details) AS details,
       CAST(coalesce(sum(detail_total), 0) AS DECIMAL(19, 2)) AS detail_total,
       count(*) FILTER (WHERE headers = 1 AND trailers = 1 AND others = 0 AND len(issues) = 0) AS balanced_files
FROM ({FEED_RECONCILIATION_SQL})
GROUP BY bus_date, feed_name
"""

FEED_DETAILS_SQL = f"""{records_sql("ledger_feed", 80)}
SELECT file, record_no, acct_id, txn_count,
       CASE WHEN txn_count IS NOT NULL THEN list_slice(codes, 1, least(txn_count, 5)) END AS txn_codes, amount
FROM (
  SELECT file, record_no, {text_sql(0, 1)} AS rec_type, {text_sql(1, 12)} AS acct_id,
         {display_sql(13, 1, "INTEGER")} AS txn_count,
         [{", ".join(text_sql(14 + 3 * i, 3) for i in range(5))}] AS codes,
         {packed_sql(29, 5, "DECIMAL(9, 2)", 2)} AS amount
  FROM recs
)
WHERE rec_type = 'D'
"""
