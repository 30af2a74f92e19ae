"""Prepare training data from crawled documents, stage by stage.

Each stage gets the Spark session, the documents its predecessor kept and the
tables folder (for labels and benchmark items), and returns a DataFrame.  Stages
are written as Parquet in between, so a failure costs one stage.

Null and empty texts have no words, so the quality rules drop them.  Repeated rows
are near duplicates of each other.  An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontaminate import drop_contaminated
from ledgerloom.llm.mixing import mix_documents
from ledgerloom.llm.personal_data import redact_documents
from ledgerloom.llm.quality import drop_low_quality
from ledgerloom.llm.simhash import first_of_each_group
from ledgerloom.llm.tables import documents, stored
from ledgerloom.workspace import source_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned quality rules reject."""
    return drop_low_quality(docs, source_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return first_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return drop_contaminated(docs, source_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights and deal them to shuffled shards."""
    return mix_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark_copies", drop_benchmark_copies),
    ("personal_data", redact_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed training corpus made from the ``documents`` table in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
