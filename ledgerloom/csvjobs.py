"""Command line for the two CSV jobs.

    python -m ledgerloom.csvjobs active-customers INPUT OUTPUT
    python -m ledgerloom.csvjobs daily-merchant-counts INPUT OUTPUT [--lenient]

``active-customers`` keeps customer rows whose status is exactly ``active``,
recodes status and writes headered CSV.  ``daily-merchant-counts`` counts card
transactions per calendar date and merchant; an unreadable date fails the job
unless ``--lenient`` is given.  Both replace earlier output.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans.cards import active_customers_job, daily_merchant_counts_job


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    p = argparse.ArgumentParser(prog="ledgerloom.csvjobs", description="Run a customer or card-transaction CSV job.")
    sub = p.add_subparsers(dest="job", required=True)
    customers = sub.add_parser("active-customers")
    customers.add_argument("input")
    customers.add_argument("output")
    counts = sub.add_parser("daily-merchant-counts")
    counts.add_argument("input")
    counts.add_argument("output")
    counts.add_argument("--lenient", action="store_true", help="unreadable dates become null instead of failing")
    args = p.parse_args(argv)
    session = spark or SparkSession.builder.appName(args.job).getOrCreate()
    if args.job == "active-customers":
        active_customers_job(session, args.input, args.output)
    else:
        daily_merchant_counts_job(session, args.input, args.output, strict=not args.lenient)
    return 0


if __name__ == "__main__":
    sys.exit(main())
