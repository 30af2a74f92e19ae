"""Reading and storing the tables that the text operators work on."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.workspace import run_folder, source_table

#: Characters handed to one call of a tokenizer, model or regular expression pass.
SLICE_CHARS = 1 << 20


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return source_table(spark, tables, "documents")


def pages(spark: SparkSession, tables: str) -> DataFrame:
    return source_table(spark, tables, "pages")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared checkpoint folder and read it back.

    What follows then starts from files every executor can reach: a lost
    executor costs the tasks it was running, not the work before them.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_if_exists(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def slices(texts: list[str], limit: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges of ``texts`` holding about ``limit`` characters each, at least one text."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= limit:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def row_groups(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that few texts at a time are held as Python objects."""
    return (batch.slice(start, rows) for batch in batches for start in range(0, batch.num_rows, rows))


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of an Arrow batch, null as empty."""
    return [text or "" for text in batch.column(column).to_pylist()]


class Covered:
    """The characters of a text that spans cover, so that each new span is compared with all others at once."""

    def __init__(self, text: str, spans: Iterable[tuple[int, int]] = ()):
        self._marks = bytearray(len(text))
        for start, end in spans:
            self.add(start, end)

    def add(self, start: int, end: int) -> None:
        self._marks[start:end] = b"\1" * (end - start)

    def overlaps(self, start: int, end: int) -> bool:
        return self._marks.find(1, start, end) >= 0
