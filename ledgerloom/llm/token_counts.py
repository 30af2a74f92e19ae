"""Token counts of whole documents, encoding each distinct text once.

A cache table maps (tokenizer version, content) to a token count; both are
SHA-256 digests, of the tokenizer's file and of the normalised text.  A run
looks its distinct texts up, encodes only those the cache lacks, and appends
them.  Training corpora repeat themselves and are counted again after every
filter, so most texts of a later run are found.

Texts travel through one shuffle, after copies have been merged inside each
task, so a text that makes up a third of all rows still reaches one task once.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import documents, read_if_exists, slices, stored, texts_of
from ledgerloom.workspace import run_folder

CACHE_SCHEMA = "content binary, n_tokens bigint, tokenizer string"
#: Texts of more tokens than this don't fit one training sequence.
SEQUENCE_TOKENS = 1024


def null_as_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def _encoder(tokenizer_json: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Fill in ``n_tokens`` where it is null by encoding ``text``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for batch in batches:
            known = batch.column("n_tokens").to_pylist()
            missing = [i for i, n in enumerate(known) if n is None]
            texts = texts_of(batch)
            for start, end in slices([texts[i] for i in missing]):
                rows = missing[start:end]
                encoded = tokenizer.encode_batch_fast([texts[i] for i in rows], add_special_tokens=False)
                for i, encoding in zip(rows, encoded):
                    known[i] = len(encoding)
            is_new = [False] * len(known)
            for i in missing:
                is_new[i] = True
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array(known, pa.int64()), pa.array(is_new, pa.bool_())],
                names=["content", "n_tokens", "is_new"],
            )

    return encode


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str,
    normalise: Callable[[Column], Column] = null_as_empty,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, n_bytes, n_tokens`` of every row of ``docs``, in whole texts.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the machine that runs
    the job; executors get its content.  Special tokens are not added, and
    strings that look like one are read as the tokenizer's file says.
    ``normalise`` gives the text that is looked up and encoded; its result must
    not be null.  By default that is the text itself, null counting as empty
    (0 tokens).  Repeated rows, null ids and equal ids each keep their row; an
    empty table gives no rows.  Other columns of ``docs`` are not read.

    ``cache_path`` is a folder all executors reach.  Two runs that append the
    same text at once do no harm: equal entries are merged when read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    version = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    text = normalise(F.col(text_col))
    content = F.unhex(F.sha2(text, 256))

    cached = read_if_exists(spark, cache_path, CACHE_SCHEMA).where(F.col("tokenizer") == version)
    distinct = docs.select(content.alias("content"), text.alias("text")).groupBy("content").agg(F.first("text").alias("text"))
    looked_up = distinct.join(cached.groupBy("content").agg(F.max("n_tokens").alias("n_tokens")), "content", "left").select(
        "content", "n_tokens", F.when(F.col("n_tokens").isNull(), F.col("text")).alias("text")
    )
    counts = stored(
        looked_up.mapInArrow(_encoder(tokenizer_json), "content binary, n_tokens bigint, is_new boolean"), "token-counts"
    )
    counts.where("is_new").select("content", "n_tokens", F.lit(version).alias("tokenizer")).write.mode("append").partitionBy(
        "tokenizer"
    ).parquet(cache_path)

    rows = docs.select(F.col(id_col), F.octet_length(text).cast("bigint").alias("n_bytes"), content.alias("content"))
    return rows.join(counts.drop("is_new"), "content").select(id_col, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it overflows one training sequence.

    The tokenizer is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR`` names.
    The cache is this run's own; scheduled jobs pass :func:`count_tokens` a lasting one.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(documents(spark, tables), tokenizer, run_folder(spark, "token-cache"))
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
