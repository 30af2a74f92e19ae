"""Command-line converter: a folder of fixed-length extract files to Parquet.

    python -m ledgerloom.cli --input DIR --copybook FILE.cpy --output DIR \\
        [--record-length N] [--encoding EBCDIC|ASCII|cp500|...] [--opener MODULE:FUNCTION]

The copybook gives the layout and, unless ``--record-length`` overrides it,
the record length; a longer record length skips trailing padding and a
shorter one is an error.  ``EBCDIC`` means code page 037.  Files that are not
a whole number of records are listed in ``<output>_rejected`` and not loaded.
A rerun replaces the output.  Each file is read in record-aligned byte ranges
by many tasks, so one very large file does not land on a single core.  The
input can be on any storage that ``pyarrow`` opens, such as ``s3://``, or that
the function named by ``--opener`` does.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .copybook import CopybookError, parse_copybook
from .functions.codepage import codec_name
from .plans.extracts import convert_folder
from .sources.extracts import resolve_record_length


def build_parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerloom.cli", description="Convert fixed-length extract files to Parquet.")
    p.add_argument("--input", required=True, help="folder of extract files (read recursively)")
    p.add_argument("--copybook", required=True, help="copybook file describing one record")
    p.add_argument("--output", required=True, help="Parquet output folder (replaced)")
    p.add_argument("--record-length", type=int, default=None, help="bytes per record (default: from the copybook)")
    p.add_argument("--encoding", default="EBCDIC", help="text encoding: EBCDIC (code page 037), ASCII or a code page")
    p.add_argument("--opener", default="", help="function that opens the input's storage, as module:function")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        with open(args.copybook, encoding="utf-8") as fh:
            layout = parse_copybook(fh.read())
        length = resolve_record_length(layout, args.record_length)
        encoding = args.encoding.lower()
        codec_name(encoding)
    except (OSError, CopybookError, ValueError) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 2
    session = spark or SparkSession.builder.appName("extract-to-parquet").getOrCreate()
    convert_folder(session, args.input, layout, args.output, encoding, length, opener=args.opener)
    print(f"wrote {args.output} ({length}-byte records); rejected files listed in {args.output}_rejected")
    return 0


if __name__ == "__main__":
    sys.exit(main())
