"""Find training documents that contain benchmark items, copied or edited.

Runs of a few words mark the passages of documents that could hold an item.  Each item is
looked for by its rare runs: those that few items have, or the rarest quarter of its own
where it is made of common phrases.  An edit breaks some of them, and any other
proposes the pair, while a phrase that many items share proposes none.  Pairs with too few words in
common to reach the score are dropped.  The others are aligned word by
word (Smith-Waterman), which forgives inserted, dropped and replaced words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import documents, stored, texts_of
from ledgerloom.workspace import source_table

NGRAM_WORDS = 3
#: Share of an item's best possible alignment score from which a document counts as contaminated.
MIN_SCORE = 0.6
#: Benchmark n-grams that one pass over the documents looks for.
NGRAMS_PER_PASS = 2_000_000
#: Table cells of one alignment step.
ALIGN_CELLS = 1 << 21

#: A run of words that at most this many items have is rare.
RARE_ITEMS = 20
#: Share of an item's runs that mark it in any case, the rarest first.
SEED_SHARE = 0.25

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, which are written without spaces.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff"
_WORD, _HAS_UNSPACED = re.compile(r"\w+"), re.compile(f"[{_UNSPACED}]")
_WORD_OR_CHARACTER = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")


def words_of(text: str) -> list[str]:
    """Lower-case words without punctuation and symbols; in scripts without spaces, each character is one."""
    return (_WORD_OR_CHARACTER if _HAS_UNSPACED.search(text) else _WORD).findall(text.lower())


def word_codes(words: list[str]) -> np.ndarray:
    digest = xxhash.xxh64_intdigest
    return np.array([digest(w) for w in words], np.uint64)


def ngram_codes(codes: np.ndarray, n: int = NGRAM_WORDS) -> np.ndarray:
    """A number for each run of ``n`` words."""
    runs = np.zeros(max(len(codes) - n + 1, 0), np.uint64)
    for i in range(n):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + len(runs)]
    return runs


def items_table(benchmark: DataFrame) -> DataFrame:
    """``item_id, words, ngrams`` of items that have words; null texts have none.  Shorter items are one run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [word_codes(words_of(text)) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("item_id"),
                    pa.array([c.view(np.int64) for c in codes], pa.list_(pa.int64())),
                    pa.array([ngram_codes(c, min(len(c), NGRAM_WORDS)).view(np.int64) for c in codes], pa.list_(pa.int64())),
                ],
                names=["item_id", "words", "ngrams"],
            )

    kind = benchmark.schema["item_id"].dataType.simpleString()
    return benchmark.select("item_id", "text").mapInArrow(run, f"item_id {kind}, words array<bigint>, ngrams array<bigint>").where(F.size("words") > 0)


def rare_runs(items: DataFrame) -> DataFrame:
    """``item_id, ngram``: the runs of words by which each item is looked for."""
    runs = items.select("item_id", F.explode("ngrams").alias("ngram")).distinct()
    owners = runs.join(runs.groupBy("ngram").agg(F.count(F.lit(1)).alias("owners")), "ngram")
    item = Window.partitionBy("item_id")
    ranked = owners.withColumns({"rank": F.row_number().over(item.orderBy("owners", "ngram")), "size": F.count(F.lit(1)).over(item)})
    return ranked.where((F.col("owners") <= RARE_ITEMS) | (F.col("rank") <= F.ceil(F.col("size") * SEED_SHARE))).select("item_id", "ngram")


def _passages(sought: np.ndarray, reach: int, sizes: list[int]):
    """Cut documents down to the words within ``reach`` of a sought run of one of these ``sizes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One word of every document in a few hundred starts a sought n-gram; a bit table rules out the rest.
        seen = np.zeros(1 << 24, bool)
        seen[sought >> np.uint64(40)] = True
        known: dict[str, int] = {}
        digest = xxhash.xxh64_intdigest
        for batch in batches:
            found = []
            for row, text in enumerate(texts_of(batch)):
                words = words_of(text)
                for word in set(words).difference(known):
                    known[word] = digest(word)
                codes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
                if len(known) > 1_000_000:
                    known.clear()
                hits = []
                for size in sizes:
                    runs = ngram_codes(codes, size)
                    maybe = np.flatnonzero(seen[runs >> np.uint64(40)])
                    real = maybe[sought[np.minimum(np.searchsorted(sought, runs[maybe]), len(sought) - 1)] == runs[maybe]]
                    hits.append((real, runs[real]))
                at, runs = (np.concatenate(parts) for parts in zip(*hits))
                if not len(at):
                    continue
                order = np.argsort(at, kind="stable")
                at, runs = at[order], runs[order]
                cuts = np.flatnonzero(np.diff(at) > 2 * reach) + 1
                for group, shared in zip(np.split(at, cuts), np.split(runs, cuts)):
                    start, end = max(group[0] - reach, 0), group[-1] + NGRAM_WORDS + reach
                    found.append((row, int(start), codes[start:end].view(np.int64), np.unique(shared).view(np.int64)))
            rows = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows),
                    pa.array([f[1] for f in found], pa.int64()),
                    pa.array([f[2] for f in found], pa.list_(pa.int64())),
                    pa.array([f[3] for f in found], pa.list_(pa.int64())),
                ],
                names=["doc_id", "start", "words", "ngrams"],
            )

    return run


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of passage and item pairs: a match 1, a mismatch or gap -0.5 per word.

    All pairs advance together, one item word at a time.  Gaps inside the passage are
    taken along the row by a running maximum.
    """
    width = max(map(len, passages))
    left = np.zeros((len(passages), width), np.int64)
    here = np.zeros((len(passages), width), bool)
    for i, words in enumerate(passages):
        left[i, : len(words)], here[i, : len(words)] = words, True
    slope = 0.5 * np.arange(1, width + 1)
    row, best = np.zeros((len(passages), width + 1)), np.zeros(len(passages))
    for j in range(max(map(len, items))):
        live = np.array([j < len(words) for words in items])
        word = np.array([words[j] if j < len(words) else 0 for words in items], np.int64)
        step = np.where((left == word[:, None]) & here, 1.0, -0.5)
        fresh = np.maximum(np.maximum(row[:, :-1] + step, row[:, 1:] - 0.5), 0)
        fresh = np.maximum.accumulate(fresh + slope, axis=1) - slope
        row[live, 1:] = fresh[live]
        best = np.maximum(best, row.max(axis=1))
    return best


def _scores(min_score: float) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Score passage and item pairs; those with fewer words in common than ``min_score`` takes are left out."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            common = np.array([np.isin(item, passage).sum() / len(item) for passage, item in zip(batch["passage"], batch["item"])], float)
            batch = batch[common >= min_score]
            if len(batch):
                yield _aligned(batch)

    return run


def _aligned(batch: pd.DataFrame) -> pd.DataFrame:
    batch = batch.assign(cells=batch["passage"].map(len)).sort_values("cells")
    best, start = np.zeros(len(batch)), 0
    lengths = batch["cells"].to_numpy()
    while start < len(batch):
        end = start + 1
        while end < len(batch) and lengths[end] * (end + 1 - start) <= ALIGN_CELLS:
            end += 1
        best[start:end] = align(list(batch["passage"].iloc[start:end]), list(batch["item"].iloc[start:end]))
        start = end
    scores = best / batch["item"].map(len).to_numpy()
    return pd.DataFrame({"doc_id": batch["doc_id"], "item_id": batch["item_id"], "start_word": batch["start"], "score": scores})


def find_contamination(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id, item_id, score, start_word`` for each benchmark item found in each document.

    ``score`` is the alignment score as a share of a perfect copy's, and
    ``start_word`` where the best passage begins.  Clean documents have no row.
    Null and empty texts, of documents or items, match nothing; repeated rows
    give one row per id and item; without documents or items there are no rows.
    The benchmark is a query set: its n-grams go to every task, ``NGRAMS_PER_PASS``
    at a time, each share in a pass of its own over the documents.
    """
    spark = docs.sparkSession
    items = stored(items_table(benchmark), "benchmark-items")
    seeds = stored(rare_runs(items), "item-seeds")
    wanted = stored(seeds.select("ngram").distinct(), "benchmark-ngrams")
    reach, sizes = items.agg(F.coalesce(F.max(F.size("words")), F.lit(0)), F.collect_set(F.least(F.size("words"), F.lit(NGRAM_WORDS)))).first()
    count = wanted.count()
    rows = docs.select("doc_id", "text").where("doc_id is not null")
    kind = rows.schema["doc_id"].dataType
    schema = f"doc_id {kind.simpleString()}, start bigint, words array<bigint>, ngrams array<bigint>"
    passages = spark.createDataFrame([], schema)
    shares = -(-count // NGRAMS_PER_PASS)
    for share in range(shares):
        part = wanted.where(F.pmod("ngram", F.lit(shares)) == share).toPandas()["ngram"]
        sought = np.sort(part.to_numpy(np.int64).view(np.uint64))
        found = rows.mapInArrow(_passages(sought, reach, sizes), schema)
        passages = passages.union(found) if share else found
    passages = stored(passages, "passages")

    pairs = passages.select("doc_id", "start", F.explode("ngrams").alias("ngram")).join(seeds, "ngram").select("doc_id", "start", "item_id").distinct()
    aligned = (
        pairs.join(passages.select("doc_id", "start", F.col("words").alias("passage")), ["doc_id", "start"])
        .join(items.select("item_id", F.col("words").alias("item")), "item_id")
        .select("doc_id", "item_id", "start", "passage", "item")
        .mapInPandas(_scores(min_score), f"doc_id {kind.simpleString()}, item_id {items.schema['item_id'].dataType.simpleString()}, start_word bigint, score double")
    )
    best = F.max(F.struct("score", (-F.col("start_word")).alias("start")))
    found = aligned.where(F.col("score") >= min_score).groupBy("doc_id", "item_id").agg(best.alias("best"))
    return found.select("doc_id", "item_id", "best.score", (-F.col("best.start")).alias("start_word"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the documents in which a benchmark item was found.

    Texts are judged, not ids: rows without an id and rows that share one stay or go by what they say.
    """
    text_key = F.sha2(F.col("text"), 256)
    found = find_contamination(docs.select(text_key.alias("doc_id"), "text"), benchmark, min_score)
    found = stored(found.select(F.col("doc_id").alias("contaminated")).distinct(), "contaminated")
    return docs.join(found, text_key == F.col("contaminated"), "left_anti")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items found in the training documents."""
    return find_contamination(documents(spark, tables), source_table(spark, tables, "benchmark"))
