"""Re-encode folders of ASCII extract files for the mainframe, file by file.

    python -m ledgerloom.plans.reencode --input DIR --copybook FILE.cpy --output DIR \\
        [--code-page cp037] [--view NAME] [--opener MODULE:FUNCTION]

Every byte of a text or display field is read as Latin-1 and written as that
character in the code page; packed and binary fields keep their bytes.  A record
keeps its length and place, so a file is re-encoded in byte ranges by many tasks,
each of which writes its piece straight to its place in the target file.  A
target gets its name when all of its pieces are written.  Storage without that (object
stores) gets each file from one task, in one stream of bounded pieces.
"""

from __future__ import annotations

import argparse
import os
import sys
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..copybook import CopybookError, Layout, parse_copybook
from ..functions.codepage import codec_name
from ..operators.transcode import byte_runs
from ..sources.extract_sink import source_files, storage
from ..workspace import run_folder, written

SUFFIX = ".ebcdic"
#: Bytes of a file that one task re-encodes, and that it holds at once.
TASK_BYTES, PIECE_BYTES = 128 * 1024 * 1024, 8 * 1024 * 1024


def code_page_table(code_page: str) -> np.ndarray:
    """The byte of ``code_page`` for each Latin-1 byte; a code page that lacks one of the characters is refused."""
    try:
        return np.frombuffer(bytes(range(256)).decode("latin-1").encode(codec_name(code_page)), np.uint8)
    except UnicodeEncodeError as error:
        raise ValueError(f"code page {code_page!r} has no {error.object[error.start]!r}") from error


def text_bytes(layout: Layout, view: str | None = None) -> np.ndarray:
    """Whether each byte of a record belongs to text, which the code page changes."""
    return np.concatenate([np.full(size, is_text) for _, size, is_text in byte_runs(layout, view)])


def recoded(data: bytes, is_text: np.ndarray, table: np.ndarray) -> bytes:
    records = np.frombuffer(data, np.uint8).reshape(-1, len(is_text))
    return np.where(is_text, table[records], records).tobytes()


def reencode_folder(
    spark: SparkSession,
    source: str,
    target: str,
    layout: Layout,
    code_page: str = "cp037",
    view: str | None = None,
    opener: str = "",
) -> DataFrame:
    """Re-encode every file below ``source`` to ``target``; ``file, target, status, records`` for each.

    A target is named like its source, with ``.ebcdic`` at the end, in the same
    subfolder.  Files that aren't a whole number of records are ``ragged``: they have no
    target and 0 records, and the others go on.  Empty files give empty files.  The source folder is only
    read.  A rerun replaces targets of the same names; one that fails leaves hidden pieces behind.  ``view`` picks one of a layout's
    overlapping record views.
    """
    table, is_text = code_page_table(code_page), text_bytes(layout, view)
    files = source_files(source, opener)
    target_system, target_root = storage(target, opener)
    in_place = isinstance(target_system, fs.LocalFileSystem)
    length, run = layout.length, uuid.uuid4().hex[:12]
    piece = max(PIECE_BYTES - PIECE_BYTES % length, length)
    share = max(TASK_BYTES - TASK_BYTES % length, length) if in_place else sys.maxsize

    stem = storage(source, opener)[1].strip("/")

    def name(path: str) -> str:
        below = path[path.index(stem) + len(stem) :].strip("/") or path.rpartition("/")[2]
        return (below.partition("?")[0] if "://" in path else below) + SUFFIX

    rows = [(path, name(path), size, size % length == 0) for path, size, _ in files]
    listed = spark.createDataFrame(rows, "file string, name string, size bigint, whole boolean")
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(share).cast("bigint")))
    ranges = listed.where("whole").select("file", "name", "size", starts.alias("start")).repartition("file", "start")

    def staged(file: str) -> str:
        folder, _, last = f"{target_root.rstrip('/')}/{file}".rpartition("/")
        return f"{folder}/.{last}-{run}" if in_place else f"{folder}/{last}"

    def reencode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = storage(target, opener)[0]
        for batch in batches:
            for row in batch.to_pylist():
                path, end = staged(row["name"]), min(row["start"] + share, row["size"])
                source_system, source_path = storage(row["file"], opener)
                with source_system.open_input_file(source_path) as data:
                    pieces = (recoded(data.read_at(min(piece, end - at), at), is_text, table) for at in range(row["start"], end, piece))
                    if in_place:
                        os.makedirs(os.path.dirname(path), exist_ok=True)
                        with open(path, "wb", opener=lambda name, _: os.open(name, os.O_WRONLY | os.O_CREAT, 0o666)) as out:
                            out.seek(row["start"])
                            out.writelines(pieces)
                    else:
                        with system.open_output_stream(path) as out:
                            for part in pieces:
                                out.write(part)
            yield batch.select(["file"])

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("name").to_pylist():
                # A repeated task finds its files published already.
                if os.path.exists(staged(file)):
                    os.replace(staged(file), f"{target_root.rstrip('/')}/{file}")
            yield batch.select(["file"])

    log = run_folder(spark, "reencoded")
    written(ranges.mapInArrow(reencode, "file string"), f"{log}/ranges")
    if in_place:
        written(listed.where("whole").select("file", "name").mapInArrow(publish, "file string"), f"{log}/published")
    status = F.when(F.col("whole"), "converted").otherwise("ragged").alias("status")
    place = F.when(F.col("whole"), F.concat(F.lit(target.rstrip("/") + "/"), "name")).alias("target")
    return listed.select("file", place, status, F.when(F.col("whole"), F.expr(f"size div {length}")).otherwise(0).alias("records"))


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerloom.plans.reencode", description="Re-encode a folder of ASCII extract files.")
    parser.add_argument("--input", required=True, help="folder of extract files (read recursively)")
    parser.add_argument("--copybook", required=True, help="copybook file describing one record")
    parser.add_argument("--output", required=True, help="folder for the re-encoded files")
    parser.add_argument("--code-page", default="cp037", help="code page of the re-encoded text")
    parser.add_argument("--view", default=None, help="record view to follow, if the copybook has several")
    parser.add_argument("--opener", default="", help="function that opens other storage, as module:function")
    args = parser.parse_args(argv)
    session = spark or SparkSession.builder.appName("reencode-extracts").getOrCreate()
    try:
        with open(args.copybook, encoding="utf-8") as file:
            layout = parse_copybook(file.read())
        report = reencode_folder(session, args.input, args.output, layout, args.code_page, args.view, args.opener)
    except (OSError, CopybookError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 2
    for row in report.where("status = 'ragged'").toLocalIterator():
        print(f"not a whole number of {layout.length}-byte records: {row.file}", file=sys.stderr)
    print(f"re-encoded {report.where(F.col('status') == 'converted').count()} files to {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
