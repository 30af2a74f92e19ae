"""Synthetic simple transactions, and the command line that writes them as an extract.

``generate_transactions`` builds ``n`` transactions with consecutive ids from
``base_id``, times within the 30 days before ``as_of`` and amounts between
-5000.00 and 5000.00.  Every value is integer hash arithmetic on the row id,
so the same arguments give the same rows however the range is partitioned,
and nothing reads a clock or an unseeded random source.

    python -m ledgerloom.plans.generator N OUTPUT {rewrite,append} \\
        [--encoding ebcdic|ascii] [--seed S] [--base-id B] [--as-of YYYY-MM-DDTHH:MM:SS]
"""

from __future__ import annotations

import argparse
import sys
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..layouts import trxn_layout
from ..operators.encode import encode_records
from ..sources.extracts import write_extract

WINDOW_SECONDS = 30 * 86400
MAX_CENTS = 500_000


def generate_transactions(spark: SparkSession, n: int, base_id: int = 1, as_of: datetime | None = None, seed: int = 0) -> DataFrame:
    """(trxn_id, trxn_dt, trxn_tm, trxn_amnt) for ``n`` made-up transactions."""
    as_of = as_of or datetime(2025, 12, 31, 23, 59, 59)
    epoch = int(as_of.replace(tzinfo=timezone.utc).timestamp()) if as_of.tzinfo is None else int(as_of.timestamp())
    if n < 0 or base_id < 0 or base_id + n > 999_999_999:
        raise ValueError("ids must stay within the 9 packed digits of the layout")
    ids = spark.range(n)
    back = F.pmod(F.xxhash64(F.lit(seed), F.lit("time"), F.col("id")), F.lit(WINDOW_SECONDS))
    cents = F.pmod(F.xxhash64(F.lit(seed), F.lit("amount"), F.col("id")), F.lit(2 * MAX_CENTS + 1)) - F.lit(MAX_CENTS)
    seconds = F.lit(epoch) - back
    day = F.floor(seconds / 86400).cast("int")
    tod = (seconds % 86400).cast("int")
    time_text = F.concat(
        F.lpad(F.floor(tod / 3600).cast("string"), 2, "0"),
        F.lpad((F.floor(tod / 60) % 60).cast("string"), 2, "0"),
        F.lpad((tod % 60).cast("string"), 2, "0"),
    )
    return ids.select(
        (F.col("id") + F.lit(base_id)).cast("int").alias("trxn_id"),
        F.date_format(F.date_from_unix_date(day), "yyyyMMdd").alias("trxn_dt"),
        time_text.alias("trxn_tm"),
        (cents.cast(T.DecimalType(12, 0)) / F.lit(100)).cast(T.DecimalType(9, 2)).alias("trxn_amnt"),
    )


def write_transactions(transactions: DataFrame, folder: str, mode: str, encoding: str = "ebcdic") -> None:
    """Pack transactions into 24-byte records and write (``rewrite``) or add (``append``) them."""
    modes = {"rewrite": "overwrite", "append": "append"}
    if mode not in modes:
        raise ValueError(f"unknown mode {mode!r}: use rewrite or append")
    records = encode_records(transactions, trxn_layout(), encoding, keep=())
    write_extract(records, folder, trxn_layout().length, modes[mode])


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    p = argparse.ArgumentParser(prog="ledgerloom.plans.generator", description="Write made-up simple transactions as an extract.")
    p.add_argument("num_records", type=int)
    p.add_argument("output", help="extract folder")
    p.add_argument("mode", choices=["rewrite", "append"])
    p.add_argument("--encoding", default="ebcdic")
    p.add_argument("--seed", type=int, default=0)
    p.add_argument("--base-id", type=int, default=1)
    p.add_argument("--as-of", default=None, help="end of the 30-day window, YYYY-MM-DDTHH:MM:SS")
    args = p.parse_args(argv)
    as_of = datetime.fromisoformat(args.as_of) if args.as_of else None
    session = spark or SparkSession.builder.appName("generate-transactions").getOrCreate()
    rows = generate_transactions(session, args.num_records, args.base_id, as_of, args.seed)
    write_transactions(rows, args.output, args.mode, args.encoding)
    return 0


if __name__ == "__main__":
    sys.exit(main())
