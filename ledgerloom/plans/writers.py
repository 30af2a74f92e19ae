"""Record writers, replayed over their call logs.

Two writer programs append (or rewrite) one fixed-length record per call:
the simple transaction writer (24 bytes: packed id, text date and time,
packed amount) and the ledger writer (77 bytes).  Every call's arguments are
text as typed by the caller.  These jobs conform that text to the record
fields, reject calls whose numbers do not read, and replay the calls in call
order to give each target file's final content, as one Spark job over the
whole log rather than one process per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.codepage import is_encodable
from ..functions.conform import NUMBER_TEXT, fit_integer, fit_number, fit_text
from ..functions.fields import packed_bytes, text_bytes
from ..layouts import ledger_layout, trxn_layout
from ..operators.decode import computed_once, layout_columns
from ..operators.fit import fit_records
from ..operators.ranking import positions_within
from ..sources.extracts import read_extract_folder, write_extract
from ..sources.landing import cut_records
from ..workspace import run_folder, source_table, written

TRXN_POSTINGS = "trxn_postings"
LEDGER_POSTINGS = "ledger_postings"

LEDGER_TEXT_WIDTHS = {"trxn_id": 10, "trxn_type": 1, "currency_code": 3, "channel_code": 3, "trxn_desc": 20}


def ledger_calls(spark: SparkSession, tables: str) -> DataFrame:
    return source_table(spark, tables, LEDGER_POSTINGS)


def ledger_number_values(prefix: str = "") -> dict[str, Column]:
    """The numeric arguments of ledger writer calls as the numbers the record stores.

    The arguments are read from columns named ``prefix`` + argument name.
    """

    def arg(name: str) -> Column:
        return F.col(prefix + name)

    return {
        "acct_id": fit_integer(arg("acct_id"), 12),
        "trxn_amt": fit_number(arg("trxn_amt"), 7, 2),
        "trxn_date": fit_integer(arg("trxn_date"), 8).cast("int"),
        "trxn_time": fit_integer(arg("trxn_time"), 6).cast("int"),
        "post_date": fit_integer(arg("post_date"), 8).cast("int"),
        "post_time": fit_integer(arg("post_time"), 6).cast("int"),
    }


def ledger_number_columns() -> list[Column]:
    return [value.alias(name) for name, value in ledger_number_values().items()]


def ledger_text_columns() -> list[Column]:
    """The text arguments of ledger writer calls cut or padded to their field widths."""
    return [fit_text(F.col(c), w).alias(c) for c, w in LEDGER_TEXT_WIDTHS.items()]


def conform_ledger_numbers(calls: DataFrame) -> DataFrame:
    return calls.select("call_seq", *ledger_number_columns())


def conform_ledger_text(calls: DataFrame) -> DataFrame:
    return calls.select("call_seq", *ledger_text_columns())


def conform_numbers(spark: SparkSession, tables: str) -> DataFrame:
    return conform_ledger_numbers(ledger_calls(spark, tables))


def conform_text(spark: SparkSession, tables: str) -> DataFrame:
    return conform_ledger_text(ledger_calls(spark, tables))


NUMERIC_ARGS = tuple(item.name for item in ledger_layout().children if item.kind != "text")


def ledger_writes(calls: DataFrame, encoding: str = "ebcdic") -> tuple[DataFrame, DataFrame]:
    """(records, rejected): one record per call whose numbers read; the rest with reasons.

    A text that still has a character outside the code page when it is cut to its field is a
    reason too.  The calls are parsed once, into a stored table that both read.
    """
    arguments = calls.select("call_seq", "target_file", *ledger_text_columns(), *NUMERIC_ARGS)
    fitted = fit_records(arguments, ledger_layout(), encoding, "truncate", NUMBER_TEXT, keep=("call_seq", "target_file"))
    checked = written(fitted, run_folder(calls.sparkSession, "ledger_calls"))
    refusals = F.filter("problems", lambda problem: ~problem.endswith(":too_long"))
    rejected = checked.where("record is null").select("call_seq", "target_file", refusals.alias("problems"))
    return checked.where("record is not null").select("call_seq", "target_file", "record"), rejected


def ledger_records(spark: SparkSession, tables: str) -> DataFrame:
    """One 77-byte EBCDIC ledger record per writer call whose numbers read.

    Calls that give no record are listed, with the reason, in a rejects table.
    """
    records, rejected = ledger_writes(ledger_calls(spark, tables))
    rejected.write.mode("overwrite").parquet(run_folder(spark, "ledger_calls_rejected"))
    return records.select("call_seq", "record")


def ledger_writer_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay every ledger writer call in call order: each appends one ASCII record to its file."""
    folder = run_folder(spark, "ledger_replay")
    records, rejected = ledger_writes(ledger_calls(spark, tables), "ascii")
    rejected.write.mode("overwrite").parquet(f"{folder}_rejected")
    placed = positions_within(records, ["target_file"], "call_seq", out="record_no")
    return publish_with_extract(placed.select("target_file", "record_no", "call_seq", "record"), folder, 77, "append")


def extract_append(spark: SparkSession, tables: str) -> DataFrame:
    """Append the ledger records to an extract folder twice; read back record copies.

    The folder does not exist before the first append, which creates it; the
    second adds the same records again without touching the first.
    """
    folder = run_folder(spark, "ledger_append")
    records, _ = ledger_writes(ledger_calls(spark, tables))
    for _ in range(2):
        write_extract(records.select("record"), folder, 77, "append")
    back = cut_records(read_extract_folder(spark, folder), 77)
    return back.groupBy("record").agg(F.count(F.lit(1)).alias("copies"))


# ------------------------------------------------------ simple transactions ---


def is_append(mode: Column) -> Column:
    """Modes starting with 'A' or 'a' append; every other mode rewrites the file."""
    return F.upper(F.substring(mode, 1, 1)) == "A"


def trxn_writer_replay(spark: SparkSession, tables: str) -> DataFrame:
    """Replay simple-writer calls in call order; return every target file's final records.

    An accepted rewrite call empties its target first, so a file's final
    content is its last accepted rewrite (if any) and every accepted call
    after it.  That cut-off is one aggregate per file, and record positions
    come from a range-partitioned numbering, so a file receiving most calls
    is still spread over many tasks.
    """
    calls = source_table(spark, tables, TRXN_POSTINGS)
    # Numbers are conformed once, behind a generator boundary, so the filters
    # below test finished values.
    conformed = computed_once(
        calls.select(
            "call_seq",
            "target_file",
            is_append(F.col("write_mode")).alias("append"),
            fit_text(F.col("trxn_dt"), 8).alias("trxn_dt"),
            fit_text(F.col("trxn_tm"), 6).alias("trxn_tm"),
            F.col("trxn_id").alias("arg_trxn_id"),
            F.col("trxn_amnt").alias("arg_trxn_amnt"),
        ),
        trxn_id=fit_integer(F.col("arg_trxn_id"), 9).cast("int"),
        trxn_amnt=fit_number(F.col("arg_trxn_amnt"), 7, 2),
    ).drop("arg_trxn_id", "arg_trxn_amnt")
    problems = F.array_compact(
        F.array(
            F.when(F.col("trxn_amnt").isNull(), F.lit("trxn_amnt is not a number")),
            F.when(F.col("trxn_id").isNull(), F.lit("trxn_id is not a number")),
            *(F.when(~is_encodable(F.col(name), "ascii"), F.lit(f"{name} is not encodable")) for name in ("trxn_dt", "trxn_tm")),
        )
    )
    folder = run_folder(spark, "trxn_replay")
    # The parsed calls feed the rejects, the rewrite cut-off, the join and the numbering.
    checked = written(conformed.withColumn("problems", problems), f"{folder}_calls")
    checked.where(F.size("problems") > 0).select("call_seq", "target_file", "problems").write.mode("overwrite").parquet(
        f"{folder}_rejected"
    )
    accepted = checked.where(F.size("problems") == 0)
    last_rewrite = (
        accepted.where(~F.col("append")).groupBy("target_file").agg(F.max("call_seq").alias("from_seq"))
    )
    surviving = accepted.join(last_rewrite, "target_file", "left").where(
        F.col("from_seq").isNull() | (F.col("call_seq") >= F.col("from_seq"))
    )
    layout = trxn_layout()
    record = F.concat(
        packed_bytes(F.col("trxn_id"), 5, 0, False, "trxn_id"),
        text_bytes(F.col("trxn_dt"), 8, "ascii"),
        text_bytes(F.col("trxn_tm"), 6, "ascii"),
        packed_bytes(F.col("trxn_amnt"), 5, 2, True, "trxn_amnt"),
    )
    placed = positions_within(
        surviving.select("target_file", "call_seq", record.alias("record")), ["target_file"], "call_seq", out="record_no"
    )
    final = placed.select("target_file", "record_no", *layout_columns(layout, F.col("record"), "ascii"), "record")
    return publish_with_extract(final, folder, 24, "overwrite")


def publish_with_extract(table: DataFrame, folder: str, record_length: int, mode: str) -> DataFrame:
    """Write ``table`` once as Parquet, then its records as one extract file per target.

    The extract files and the returned table are both read from the written
    Parquet, so the job's plan runs once and its lineage ends there.
    """
    result = written(table, f"{folder}_table")
    write_extract(
        result.withColumn("target", F.regexp_replace("target_file", "^/+", "")),
        folder,
        record_length,
        mode,
        target_col="target",
        position_col="record_no",
    )
    return result


# ---------------------------------------------------- expected-result SQL ---
# What the conform jobs return, as plain SQL over ledger_postings (DuckDB
# dialect), for tests to compare the Spark jobs with.


def _number_sql(arg: str, int_digits: int, scale: int, signed: bool) -> str:
    text = f"trim({arg})"
    body = f"replace({text}, '-', '')"
    valid = (
        f"regexp_full_match({text}, "
        "'-?([0-9]+([.][0-9]*)?|[.][0-9]+)|([0-9]+([.][0-9]*)?|[.][0-9]+)-')"
    )
    whole = f"right(repeat('0', {int_digits}) || split_part({body}, '.', 1), {int_digits})"
    digits = whole
    if scale:
        frac = f"CASE WHEN contains({body}, '.') THEN split_part({body}, '.', 2) ELSE '' END"
        digits = f"{whole} || '.' || rpad(substr({frac}, 1, {scale}), {scale}, '0')"
    sign = f"CASE WHEN {'true' if signed else 'false'} AND (starts_with({text}, '-') OR ends_with({text}, '-')) THEN '-' ELSE '' END"
    dtype = f"DECIMAL({int_digits + scale}, {scale})" if scale else "BIGINT"
    return f"CASE WHEN {valid} THEN CAST({sign} || {digits} AS {dtype}) END"


CONFORM_NUMBERS_SQL = f"""
SELECT call_seq,
       {_number_sql("acct_id", 12, 0, False)} AS acct_id,
       {_number_sql("trxn_amt", 7, 2, True)} AS trxn_amt,
       CAST({_number_sql("trxn_date", 8, 0, False)} AS INTEGER) AS trxn_date,
       CAST({_number_sql("trxn_time", 6, 0, False)} AS INTEGER) AS trxn_time,
       CAST({_number_sql("post_date", 8, 0, False)} AS INTEGER) AS post_date,
       CAST({_number_sql("post_time", 6, 0, False)} AS INTEGER) AS post_time
FROM ledger_postings
"""

CONFORM_TEXT_SQL = """
SELECT call_seq,
       rpad(substr(trxn_id, 1, 10), 10, ' ') AS trxn_id,
       rpad(substr(trxn_type, 1, 1), 1, ' ') AS trxn_type,
       rpad(substr(currency_code, 1, 3), 3, ' ') AS currency_code,
       rpad(substr(channel_code, 1, 3), 3, ' ') AS channel_code,
       rpad(substr(trxn_desc, 1, 20), 20, ' ') AS trxn_desc
FROM ledger_postings
"""
