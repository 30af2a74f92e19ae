"""Jobs over the landed simple-transaction and customer-master extracts.

Every job takes the session and the folder holding the source tables
(``<tables>/<name>.parquet``, each a landed-file listing) and returns a
DataFrame.  Jobs that publish output write it under a fresh folder of the
session's shared checkpoint location and return what they wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..copybook import Layout
from ..functions.codepage import codec_name
from ..functions.dates import is_hhmmss, utc_date, yyyymmdd_to_date
from ..functions.fields import hex_upper, packed_value
from ..layouts import custmast_layout, trxn_layout
from ..operators.decode import computed_once, layout_columns
from ..operators.encode import encode_records, record_bytes
from ..operators.transcode import transcode_records
from ..sources.extracts import encoding_flag, list_files, read_extract, read_fixed_length, resolve_record_length, write_extract
from ..sources.landing import FILE_COLUMNS, cut_records, file_length_audit, is_ebcdic_path, rejected_files
from ..workspace import run_folder, source_table

log = logging.getLogger("ledgerloom")

TRXN = "trxn_extract"
LEDGER = "ledger_extract"
CUSTMAST = "custmast_extract"
FEED = "ledger_feed"

# Record length of each extract table's layout.
RECORD_LENGTHS = {TRXN: 24, LEDGER: 77, CUSTMAST: 150, FEED: 80}


def landed(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return source_table(spark, tables, name).select(*FILE_COLUMNS)


def in_folder(files: DataFrame, encoding: str) -> DataFrame:
    """Files whose encoding folder is ``encoding`` (``/<layout>/<encoding>/<name>``)."""
    return files.where(F.col("path").contains(f"/{encoding}/"))


def publish_rejects(files: DataFrame, record_length: int, folder: str) -> None:
    """Write the files that are not a whole number of records, with reasons."""
    rejected_files(files, record_length).write.mode("overwrite").parquet(folder)
    log.info("rejected extract files listed in %s", folder)


def convert_extract(
    files: DataFrame,
    layout: Layout,
    output: str,
    encoding: str | None = None,
    record_length: int | None = None,
) -> DataFrame:
    """Extract files to one typed Parquet table, replacing earlier output.

    Files whose length is not a multiple of the record length are rejected
    whole and listed in ``<output>_rejected``.  Returns the table written.
    """
    spark = files.sparkSession
    length = record_length or layout.length
    read_extract(files, layout, encoding, record_length).write.mode("overwrite").parquet(output)
    publish_rejects(files, length, f"{output}_rejected")
    return spark.read.parquet(output)


def convert_folder(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    output: str,
    encoding: str | None = None,
    record_length: int | None = None,
    split_bytes: int | None = None,
    opener: str = "",
) -> DataFrame:
    """A folder of extract files, on any storage, to one typed Parquet table, replacing earlier output.

    Files are read in record-aligned byte ranges, so a very large file is
    decoded by many tasks.  Files that are not a whole number of records are
    listed in ``<output>_rejected``.  ``encoding`` None reads it from each
    file's folder name.
    """
    length = resolve_record_length(layout, record_length)
    files = list_files(spark, folder, opener)  # fails on a missing input, which must not cost the earlier output
    raw = read_fixed_length(spark, folder, length, split_bytes, opener)
    decoded = raw.select("file", "record_no", *layout_columns(layout, F.col("record"), encoding_flag(encoding)))
    decoded.write.mode("overwrite").parquet(output)
    publish_rejects(files, length, f"{output}_rejected")
    return spark.read.parquet(output)


# ------------------------------------------------------------ raw records ---


def fixed_record_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Raw 24-byte records of every simple-transaction file, with file and position."""
    files = landed(spark, tables, TRXN)
    publish_rejects(files, 24, run_folder(spark, "trxn_rejected"))
    return cut_records(files, 24)


def file_length_audit_all(spark: SparkSession, tables: str) -> DataFrame:
    """Record count and leftover bytes of every landed file of the four extract tables."""
    audits = [
        file_length_audit(source_table(spark, tables, name).select("path", "length"), length)
        for name, length in RECORD_LENGTHS.items()
    ]
    out = audits[0]
    for other in audits[1:]:
        out = out.unionByName(other)
    return out


# ------------------------------------------------------------- typed scans ---


def trxn_records(spark: SparkSession, tables: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded simple transactions of every accepted file, text in the path's encoding."""
    return read_extract(landed(spark, tables, TRXN), trxn_layout(), keep=keep)


def ebcdic_extract_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Simple transactions of the EBCDIC files, read with their copybook."""
    return read_extract(in_folder(landed(spark, tables, TRXN), "ebcdic"), trxn_layout(), "ebcdic")


def ascii_extract_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Simple transactions of the files carrying ASCII text and packed numbers."""
    return read_extract(in_folder(landed(spark, tables, TRXN), "ascii"), trxn_layout(), "ascii")


def packed_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The packed id and amount of every simple transaction, with the amount's bytes in hex."""
    layout = trxn_layout()
    tid, amt = layout.find("trxn_id"), layout.find("trxn_amnt")
    raw = cut_records(landed(spark, tables, TRXN), 24)
    rec = F.col("record")
    return raw.select(
        "file",
        "record_no",
        packed_value(rec, tid.offset, tid.size, tid.spark_type()).alias("trxn_id"),
        packed_value(rec, amt.offset, amt.size, amt.spark_type(), amt.scale).alias("trxn_amnt"),
        hex_upper(rec, amt.offset, amt.size).alias("amnt_hex"),
    )


def trxn_extract_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Convert every simple-transaction file to one typed Parquet table."""
    return convert_extract(landed(spark, tables, TRXN), trxn_layout(), run_folder(spark, "trxn_parquet"))


def daily_net_amounts(spark: SparkSession, tables: str) -> DataFrame:
    """Transactions and net amount per transaction date over all landed simple-transaction files."""
    amount = F.col("trxn_amnt")
    return (
        trxn_records(spark, tables)
        .groupBy("trxn_dt")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.coalesce(F.sum(amount), F.lit(0)).cast(T.DecimalType(19, 2)).alias("net_amount"),
            F.count_if(amount.isNull()).alias("null_amounts"),
            F.count_if(amount < 0).alias("debits"),
        )
    )


def trxn_invalid_records(spark: SparkSession, tables: str) -> DataFrame:
    """Quarantine simple transactions whose packed numbers or date/time text cannot be read."""
    layout = trxn_layout()
    raw = cut_records(landed(spark, tables, TRXN), 24)
    typed = raw.select("file", "record_no", "record", *layout_columns(layout, F.col("record"), is_ebcdic_path(F.col("file"))))
    problems = F.array_compact(
        F.array(
            F.when(F.col("trxn_amnt").isNull(), F.lit("bad_amount")),
            F.when(yyyymmdd_to_date(F.col("trxn_dt")).isNull(), F.lit("bad_date")),
            F.when(F.col("trxn_id").isNull(), F.lit("bad_id")),
            F.when(~is_hhmmss(F.col("trxn_tm")) | F.col("trxn_tm").isNull(), F.lit("bad_time")),
        )
    )
    # The problem list reads every field; it is worked out once per record,
    # behind a generator, so the filter below tests the finished list.
    checked = computed_once(typed, problems=problems)
    out = checked.select("file", "record_no", F.hex("record").alias("record_hex"), "problems").where(F.size("problems") > 0)
    folder = run_folder(spark, "trxn_quarantine")
    out.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def late_landed_files(spark: SparkSession, tables: str) -> DataFrame:
    """Simple-transaction files that landed more than two days after their latest transaction date."""
    typed = read_extract(landed(spark, tables, TRXN), trxn_layout(), keep=("modified",))
    latest = (
        typed.select("file", "modified", yyyymmdd_to_date(F.col("trxn_dt")).alias("dt"))
        .where(F.col("dt").isNotNull())
        .groupBy("file", "modified")
        .agg(F.max("dt").alias("latest_dt"))
    )
    deadline = (F.unix_date(F.col("latest_dt")).cast("bigint") + 3) * 86_400_000_000
    return latest.where(F.unix_micros(F.col("modified")) > deadline).select(
        "file",
        "latest_dt",
        "modified",
        F.datediff(utc_date(F.col("modified")), F.col("latest_dt")).alias("days_late"),
    )


def rebuild_ebcdic_extract(spark: SparkSession, tables: str) -> DataFrame:
    """Re-encode the ASCII simple-transaction files to code page 037, one EBCDIC file per source file."""
    files = in_folder(landed(spark, tables, TRXN), "ascii")
    folder = run_folder(spark, "trxn_ebcdic")
    publish_rejects(files, 24, f"{folder}_rejected")
    raw = cut_records(files, 24)
    out = transcode_records(raw, trxn_layout(), "ascii", "ebcdic").select(
        F.col("file").alias("source_path"),
        F.concat(F.regexp_replace("file", "/ascii/", "/ebcdic/"), F.lit(".ebcdic")).alias("target_path"),
        "record_no",
        "record",
    )
    out.write.mode("overwrite").parquet(f"{folder}_table")
    written = spark.read.parquet(f"{folder}_table")
    write_extract(written, folder, 24, "overwrite", target_col="target_path", position_col="record_no")
    return written


def transaction_records(spark: SparkSession, tables: str) -> DataFrame:
    """Re-pack decoded EBCDIC simple transactions into 24-byte records."""
    files = in_folder(landed(spark, tables, TRXN), "ebcdic")
    layout = trxn_layout()
    amt = layout.find("trxn_amnt")
    raw = cut_records(files, 24)
    typed = raw.select(
        "file",
        "record_no",
        hex_upper(F.col("record"), amt.offset, amt.size).alias("amnt_hex"),
        *layout_columns(layout, F.col("record"), "ebcdic"),
    )
    negative_zero = F.col("amnt_hex").rlike("^0{9}[BD]$")
    usable = typed.where(F.col("trxn_id").isNotNull() & F.col("trxn_amnt").isNotNull() & ~negative_zero)
    return encode_records(usable, layout, "ebcdic")


def extract_roundtrip_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Per simple-transaction file: how many records re-encode to their original bytes.

    Every record is decoded and packed again in its file's encoding.  Records
    whose numbers do not read cannot be re-encoded and count as unreadable;
    the rest either reproduce their bytes exactly or differ (a non-preferred
    sign nibble, negative zero, bytes a text field cannot hold).  A file that
    is not a whole number of records is not audited.
    """
    layout = trxn_layout()
    raw = cut_records(landed(spark, tables, TRXN), 24)
    ebcdic = is_ebcdic_path(F.col("file"))
    typed = raw.select("file", "record", ebcdic.alias("ebcdic"), *layout_columns(layout, F.col("record"), ebcdic))
    readable = F.col("trxn_id").isNotNull() & F.col("trxn_amnt").isNotNull()
    again = F.when(F.col("ebcdic"), record_bytes(layout, "ebcdic", on_overflow="truncate")).otherwise(
        record_bytes(layout, "ascii", on_overflow="truncate")
    )
    checked = typed.select("file", readable.alias("readable"), F.when(readable, again == F.col("record")).alias("same"))
    return checked.groupBy("file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("same")).alias("reproduced"),
        F.count_if(F.col("readable") & ~F.col("same")).alias("differing"),
        F.count_if(~F.col("readable")).alias("unreadable"),
    )


# --------------------------------------------------------- customer master ---


def custmast_records(spark: SparkSession, tables: str) -> DataFrame:
    """Decoded customer master records of every file of valid length."""
    return read_extract(landed(spark, tables, CUSTMAST), custmast_layout())


def custmast_extract_to_parquet(spark: SparkSession, tables: str) -> DataFrame:
    """Convert the customer master files to a nested Parquet table."""
    return convert_extract(landed(spark, tables, CUSTMAST), custmast_layout(), run_folder(spark, "custmast_parquet"))


def binary_columns(spark: SparkSession, tables: str) -> DataFrame:
    """The 8-byte binary income of every customer master record as a 64-bit integer."""
    return custmast_records(spark, tables).select("file", "record_no", "cust_id", "cust_income")


def nested_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The customer name group as a nested struct."""
    return custmast_records(spark, tables).select("file", "record_no", "cust_id", "cust_nm")


def occurs_arrays(spark: SparkSession, tables: str) -> DataFrame:
    """One row per customer master record and phone slot (blank slots kept)."""
    return custmast_records(spark, tables).select(
        "file", "record_no", "cust_id", F.posexplode("cust_phone_numbers").alias("slot", "phone")
    ).select("file", "record_no", "cust_id", F.col("slot").cast("int"), F.col("phone.cust_phone_no").alias("cust_phone_no"))


def custmast_encoded(spark: SparkSession, tables: str) -> DataFrame:
    """Encode decoded customer master rows back into 150-byte EBCDIC records."""
    return encode_records(custmast_records(spark, tables), custmast_layout(), "ebcdic")


def customer_master_latest(spark: SparkSession, tables: str) -> DataFrame:
    """One row per customer id: the most recently landed record's values and how often the id came.

    The latest record is the one from the last-modified file (ties by path,
    then the later position in the file).  ``max_by`` is aggregated map-side,
    so an id repeated across many files never gathers in one task.
    """
    typed = read_extract(landed(spark, tables, CUSTMAST), custmast_layout(), keep=("modified",))
    order = F.struct("modified", "file", "record_no")
    values = F.struct("cust_nm", "cust_dob", "cust_phone_numbers", "cust_income", "file")
    latest = (
        typed.groupBy("cust_id")
        .agg(
            F.max_by(values, order).alias("v"),
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("file").alias("files"),
        )
    )
    return latest.select(
        "cust_id",
        F.col("v.cust_nm").alias("cust_nm"),
        F.col("v.cust_dob").alias("cust_dob"),
        F.col("v.cust_phone_numbers").alias("cust_phone_numbers"),
        F.col("v.cust_income").alias("cust_income"),
        F.col("v.file").alias("latest_file"),
        "records",
        "files",
    )


def customer_income_by_birth_decade(spark: SparkSession, tables: str) -> DataFrame:
    """Customer master records, customers and income per birth decade."""
    typed = custmast_records(spark, tables)
    born = yyyymmdd_to_date(F.col("cust_dob"))
    decade = F.when(born.isNotNull(), (F.floor(F.year(born) / 10) * 10).cast("int"))
    income = F.col("cust_income")
    return (
        typed.select(decade.alias("decade"), "cust_id", "cust_income")
        .groupBy("decade")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("cust_id").alias("customers"),
            F.sum(income.cast(T.DecimalType(30, 0))).cast(T.DecimalType(30, 0)).alias("total_income"),
            F.avg(income).cast("double").alias("avg_income"),
            F.max(income).alias("max_income"),
        )
    )


# ------------------------------------------------------------- duplicates ---


def duplicate_extract_files(spark: SparkSession, tables: str) -> DataFrame:
    """Landed files whose bytes repeat another file of the same table.

    File contents are read and hashed once, into a small per-file digest
    table written to the run folder; grouping copies and naming originals
    then works on that table alone.
    """
    listings = None
    for name in RECORD_LENGTHS:
        files = source_table(spark, tables, name).where(F.col("length") > 0).select(
            F.lit(name).alias("source"),
            F.col("path").alias("file"),
            "length",
            "modified",
            F.sha2(F.col("content"), 256).alias("digest"),
        )
        listings = files if listings is None else listings.unionByName(files)
    folder = run_folder(spark, "file_digests")
    listings.write.mode("overwrite").parquet(folder)
    digests = spark.read.parquet(folder)
    content_key = ["source", "length", "digest"]
    groups = (
        digests.groupBy(*content_key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("modified", "file")).getField("file").alias("original"),
        )
        .where(F.col("copies") > 1)
    )
    return digests.join(groups, content_key).select("file", "length", "original", "copies")


# ---------------------------------------------------- expected-result SQL ---
# What the listing-level jobs return, as plain SQL over the extract tables
# (DuckDB dialect), for tests to compare the Spark jobs with.

FILE_LENGTH_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT path AS file, length, CAST({n} AS INTEGER) AS record_length, length // {n} AS record_count, "
    f"CAST(length % {n} AS INTEGER) AS leftover_bytes, length % {n} = 0 AS passed FROM {table}"
    for table, n in RECORD_LENGTHS.items()
)

DUPLICATE_EXTRACT_FILES_SQL = "SELECT file, length, original, copies FROM (" + " UNION ALL ".join(
    f"""SELECT path AS file, length,
       first_value(path) OVER (PARTITION BY length, sha256(content) ORDER BY modified, path) AS original,
       count(*) OVER (PARTITION BY length, sha256(content)) AS copies
    FROM {table} WHERE length > 0"""
    for table in RECORD_LENGTHS
) + ") WHERE copies > 1"


def code_points_sql(encoding: str) -> str:
    """A DuckDB MAP from each byte's hex to the code point the code page gives it."""
    chars = bytes(range(256)).decode(codec_name(encoding))
    return "MAP {" + ", ".join(f"'{b:02X}': {ord(c)}" for b, c in enumerate(chars)) + "}"


def text_sql(offset: int, size: int) -> str:
    """Decoded text of bytes [offset, offset + size) of record hex ``r``, trailing spaces removed."""
    pair = f"substr(r, 2 * ({offset} + k) + 1, 2)"
    code = f"CASE WHEN e THEN cp[{pair}] ELSE ('0x' || {pair})::INTEGER END"
    return f"rtrim(array_to_string(list_transform(range(0, {size}), lambda k: chr(CAST({code} AS INTEGER))), ''), ' ')"


def packed_sql(offset: int, size: int, sql_type: str, scale: int) -> str:
    h = f"substr(r, {2 * offset + 1}, {2 * size})"
    nibbles = 2 * size - 1
    sign = f"CASE WHEN substr({h}, {2 * size}, 1) IN ('B', 'D') THEN '-' ELSE '' END"
    digits = f"substr({h}, 1, {nibbles})"
    if scale:
        digits = f"substr({h}, 1, {nibbles - scale}) || '.' || substr({h}, {nibbles - scale + 1}, {scale})"
    return f"CASE WHEN regexp_full_match({h}, '[0-9]{{{nibbles}}}[A-F]') THEN CAST({sign} || {digits} AS {sql_type}) END"


def display_sql(offset: int, size: int, sql_type: str) -> str:
    """Display digits of bytes [offset, offset + size): zone F (EBCDIC) or 3 (ASCII), else null."""
    h = f"substr(r, {2 * offset + 1}, {2 * size})"
    valid = f"regexp_full_match({h}, CASE WHEN e THEN '(F[0-9]){{{size}}}' ELSE '(3[0-9]){{{size}}}' END)"
    digits = f"array_to_string(list_transform(range(0, {size}), lambda k: substr({h}, 2 * k + 2, 1)), '')"
    return f"CASE WHEN {valid} THEN CAST({digits} AS {sql_type}) END"


def records_sql(table: str, record_length: int) -> str:
    """CTEs ``cp`` and ``recs(file, record_no, r, e, cp)``: the hex of every record of ``table``."""
    return f"""
WITH cp AS (SELECT {code_points_sql("ebcdic")} AS cp),
files AS (
  SELECT path, hex(content) AS h, length // {record_length} AS n, lower(split_part(path, '/', -2)) = 'ebcdic' AS e
  FROM {table} WHERE length > 0 AND length % {record_length} = 0
),
recs AS (
  SELECT path AS file, CAST(i AS BIGINT) AS record_no, substr(h, i * {2 * record_length} + 1, {2 * record_length}) AS r, e, cp.cp
  FROM files, range(files.n) AS t(i), cp
)"""


TRXN_RECORDS_SQL = f"""
WITH cp AS (SELECT {code_points_sql("ebcdic")} AS cp),
files AS (
  SELECT path, hex(content) AS h, length // 24 AS n, lower(split_part(path, '/', -2)) = 'ebcdic' AS e
  FROM trxn_extract WHERE length > 0 AND length % 24 = 0
),
recs AS (
  SELECT path AS file, CAST(i AS BIGINT) AS record_no, substr(h, i * 48 + 1, 48) AS r, e, cp.cp
  FROM files, range(files.n) AS t(i), cp
)
SELECT file, record_no,
       {packed_sql(0, 5, "INTEGER", 0)} AS trxn_id,
       {text_sql(5, 8)} AS trxn_dt,
       {text_sql(13, 6)} AS trxn_tm,
       {packed_sql(19, 5, "DECIMAL(9, 2)", 2)} AS trxn_amnt
FROM recs
"""

DAILY_NET_AMOUNTS_SQL = f"""
SELECT trxn_dt, count(*) AS transactions, CAST(coalesce(sum(trxn_amnt), 0) AS DECIMAL(19, 2)) AS net_amount,
       count(*) FILTER (WHERE trxn_amnt IS NULL) AS null_amounts, count(*) FILTER (WHERE trxn_amnt < 0) AS debits
FROM ({TRXN_RECORDS_SQL})
GROUP BY trxn_dt
"""

EBCDIC_SCAN_SQL = f"SELECT * FROM ({TRXN_RECORDS_SQL}) WHERE contains(file, '/ebcdic/')"

ASCII_SCAN_SQL = f"SELECT * FROM ({TRXN_RECORDS_SQL}) WHERE contains(file, '/ascii/')"

PACKED_COLUMNS_SQL = f"""{records_sql("trxn_extract", 24)}
SELECT file, record_no, {packed_sql(0, 5, "INTEGER", 0)} AS trxn_id,
       {packed_sql(19, 5, "DECIMAL(9, 2)", 2)} AS trxn_amnt, substr(r, 39, 10) AS amnt_hex
FROM recs
"""

TRXN_INVALID_RECORDS_SQL = f"""
SELECT file, record_no, record_hex, problems FROM (
  SELECT file, record_no, r AS record_hex,
         list_filter([
           CASE WHEN trxn_amnt IS NULL THEN 'bad_amount' END,
           CASE WHEN NOT regexp_full_match(trxn_dt, '[0-9]{{8}}') OR try_strptime(trxn_dt, '%Y%m%d') IS NULL THEN 'bad_date' END,
           CASE WHEN trxn_id IS NULL THEN 'bad_id' END,
           CASE WHEN NOT regexp_full_match(trxn_tm, '[0-9]{{6}}') OR CAST(substr(trxn_tm, 1, 2) AS INTEGER) > 23
                     OR CAST(substr(trxn_tm, 3, 2) AS INTEGER) > 59 OR CAST(substr(trxn_tm, 5, 2) AS INTEGER) > 59
                THEN 'bad_time' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM ({records_sql("trxn_extract", 24)}
        SELECT file, record_no, r, {packed_sql(0, 5, "INTEGER", 0)} AS trxn_id, {text_sql(5, 8)} AS trxn_dt,
               {text_sql(13, 6)} AS trxn_tm, {packed_sql(19, 5, "DECIMAL(9, 2)", 2)} AS trxn_amnt
        FROM recs)
)
WHERE len(problems) > 0
"""

CUSTMAST_FLAT_SQL = f"""{records_sql("custmast_extract", 150)}
SELECT file, record_no, {text_sql(0, 10)} AS cust_id, {text_sql(118, 12)} AS phone_0, {text_sql(130, 12)} AS phone_1,
       CAST(('0x' || substr(r, 285, 16))::UBIGINT AS BIGINT) AS cust_income
FROM recs
"""

BINARY_COLUMNS_SQL = f"SELECT file, record_no, cust_id, cust_income FROM ({CUSTMAST_FLAT_SQL})"

OCCURS_ARRAYS_SQL = f"""
SELECT file, record_no, cust_id, 0 AS slot, phone_0 AS cust_phone_no FROM ({CUSTMAST_FLAT_SQL})
UNION ALL
SELECT file, record_no, cust_id, 1 AS slot, phone_1 AS cust_phone_no FROM ({CUSTMAST_FLAT_SQL})
"""

CUSTOMER_INCOME_BY_BIRTH_DECADE_SQL = f"""
SELECT decade, count(*) AS records, count(DISTINCT cust_id) AS customers,
       CAST(sum(cust_income) AS DECIMAL(30, 0)) AS total_income, sum(CAST(cust_income AS DOUBLE)) / count(*) AS avg_income,
       max(cust_income) AS max_income
FROM (
  SELECT cust_id, cust_income,
         CASE WHEN regexp_full_match(cust_dob, '[0-9]{{8}}') AND try_strptime(cust_dob, '%Y%m%d') IS NOT NULL
              THEN CAST(substr(cust_dob, 1, 4) AS INTEGER) // 10 * 10 END AS decade
  FROM ({records_sql("custmast_extract", 150)}
        SELECT {text_sql(0, 10)} AS cust_id, {text_sql(110, 8)} AS cust_dob,
               CAST(('0x' || substr(r, 285, 16))::UBIGINT AS BIGINT) AS cust_income
        FROM recs)
)
GROUP BY decade
"""

LATE_LANDED_FILES_SQL = f"""
SELECT file, latest_dt, timezone('UTC', modified) AS modified,
       CAST(floor(epoch(modified) / 86400) - epoch(CAST(latest_dt AS TIMESTAMP)) / 86400 AS INTEGER) AS days_late
FROM (
  SELECT t.file, max(CAST(try_strptime(t.trxn_dt, '%Y%m%d') AS DATE)) FILTER (WHERE regexp_full_match(t.trxn_dt, '[0-9]{{8}}')) AS latest_dt,
         any_value(x.modified) AS modified
  FROM ({TRXN_RECORDS_SQL}) t JOIN trxn_extract x ON x.path = t.file
  GROUP BY t.file
)
WHERE latest_dt IS NOT NULL AND epoch(modified) > epoch(CAST(latest_dt AS TIMESTAMP)) + 3 * 86400
"""


def byte_hex_sql(encoding: str) -> str:
    """A DuckDB MAP from each code point of the code page to the hex of its byte."""
    chars = bytes(range(256)).decode(codec_name(encoding))
    return "MAP {" + ", ".join(f"{ord(c)}: '{b:02X}'" for b, c in enumerate(chars)) + "}"


def _encoded_text_sql(column: str, size: int) -> str:
    ch = f"unicode(substr(rpad({column}, {size}, ' '), k + 1, 1))"
    return f"array_to_string(list_transform(range(0, {size}), lambda k: CASE WHEN e THEN inv[{ch}] ELSE printf('%02X', {ch}) END), '')"


EXTRACT_ROUNDTRIP_AUDIT_SQL = f"""
SELECT file, count(*) AS records,
       count(*) FILTER (WHERE readable AND again = r) AS reproduced,
       count(*) FILTER (WHERE readable AND again <> r) AS differing,
       count(*) FILTER (WHERE NOT readable) AS unreadable
FROM (
  SELECT file, r, trxn_id IS NOT NULL AND trxn_amnt IS NOT NULL AS readable,
         lpad(CAST(abs(trxn_id) AS VARCHAR), 9, '0') || 'F'
         || {_encoded_text_sql("trxn_dt", 8)} || {_encoded_text_sql("trxn_tm", 6)}
         || lpad(replace(CAST(abs(trxn_amnt) AS VARCHAR), '.', ''), 9, '0') || CASE WHEN trxn_amnt < 0 THEN 'D' ELSE 'C' END AS again
  FROM (
    SELECT *, {byte_hex_sql("ebcdic")} AS inv FROM (
      {records_sql("trxn_extract", 24)}
      SELECT file, r, e, {packed_sql(0, 5, "INTEGER", 0)} AS trxn_id, {text_sql(5, 8)} AS trxn_dt,
             {text_sql(13, 6)} AS trxn_tm, {packed_sql(19, 5, "DECIMAL(9, 2)", 2)} AS trxn_amnt
      FROM recs
    )
  )
)
GROUP BY file
"""
