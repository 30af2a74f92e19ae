"""Quality rules for documents: text statistics and a learned, readable decision list.

The statistics are counted once per document.  A decision list is then learned
from labelled documents by sequential covering: a rule (a conjunction of
thresholds that marks bad text) is grown on one part of the labels, pruned on
the other, kept if it is precise enough, and the rows it covers are removed
before the next rule is sought.  The list becomes one ordered ``CASE WHEN``
expression, so applying it is a plain Spark projection anyone can read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerloom.llm.tables import documents, stored, texts_of
from ledgerloom.workspace import source_table

WINDOW_WORDS = 8
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_digits", "n_marks", "n_lines", "n_stutters")
_BLANKS = b" \t\n\v\f\r"
_UPPER = re.compile("[A-ZÀ-ÖØ-Þ]+")
_DIGITS = re.compile("[0-9]+")
_MARKS = re.compile("[!?]+")
_MULTIPLIERS = np.random.default_rng(8).integers(1, 1 << 63, WINDOW_WORDS, dtype=np.uint64) | np.uint64(1)

#: Labelled documents used for learning, at most; chosen by a hash of their ids.
MAX_LABELLED = 20_000
#: A base rule rejects documents with fewer words, or with a larger share of repeated words (in percent).
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30


def repeated_words(words: list[bytes], window: int = WINDOW_WORDS) -> int:
    """Words that lie in a run of ``window`` words found at least twice in ``words``."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(window):
        runs += codes[i : i + n] * _MULTIPLIERS[i]
    order = np.argsort(runs)
    same = runs[order[1:]] == runs[order[:-1]]
    if not same.any():
        return 0
    maybe = np.unique(np.concatenate([order[1:][same], order[:-1][same]])).tolist()
    found = Counter(tuple(words[i : i + window]) for i in maybe)
    steps = np.zeros(len(words) + 1, np.int64)
    for i in maybe:
        if found[tuple(words[i : i + window])] > 1:
            steps[i] += 1
            steps[i + window] -= 1
    return int((np.cumsum(steps) > 0).sum())


def text_counts(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text; all 0 for an empty one."""
    data = text.encode("utf-8", "replace")
    words = data.split()
    blanks = sum(data.count(b) for b in _BLANKS)
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - blanks,
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        sum(map(len, _UPPER.findall(text))),
        sum(map(len, _DIGITS.findall(text))),
        sum(map(len, _MARKS.findall(text))),
        len(lines),
        sum(map(eq, words, words[1:])),
    )


def _counted(texts: list[str]) -> list[pa.Array]:
    """One array for each of ``COUNTS``."""
    return [pa.array(column) for column in np.array([text_counts(text) for text in texts], np.int64).reshape(-1, len(COUNTS)).T]


def document_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the ``COUNTS`` of every row's whole text; null counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(id_col), *_counted(texts_of(batch, text_col))], names=[id_col, *COUNTS])

    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, " + ", ".join(f"{c} bigint" for c in COUNTS))


def rows_with_statistics(docs: DataFrame) -> DataFrame:
    """``row``, which holds a row of ``docs`` whole, and the ``COUNTS`` of its ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            texts = [text or "" for text in row.field("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([row, *_counted(texts)], names=["row", *COUNTS])

    rows = docs.select(F.struct("*").alias("row"))
    schema = StructType([*rows.schema, *(StructField(c, LongType()) for c in COUNTS)])
    return rows.mapInArrow(run, schema)


def features() -> dict[str, Column]:
    """Shares and means that rules may test, from the columns of :func:`document_statistics`."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": F.col("word_chars") / words,
        "symbols_per_word": F.col("n_symbols") / words,
        "repeated_share": F.col("n_repeat_words") / words,
        "stutter_share": F.col("n_stutters") / words,
        "duplicate_line_share": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "upper_share": F.col("n_upper") / chars,
        "digit_share": F.col("n_digits") / chars,
        "marks_per_word": F.col("n_marks") / words,
        "words_per_line": F.col("n_words") / F.greatest("n_lines", F.lit(1)),
    }


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, rows: pd.DataFrame) -> np.ndarray:
        values = rows[self.feature].to_numpy()
        return values > self.threshold if self.above else values <= self.threshold

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([c.holds(rows) for c in rule]) if rule else np.ones(len(rows), bool)


def _grow(rows: pd.DataFrame, bad: np.ndarray, max_conditions: int, cuts: int) -> Rule:
    """Add the condition with the best information gain (FOIL) until only bad rows are covered."""
    rule: Rule = ()
    inside = np.ones(len(rows), bool)
    while len(rule) < max_conditions and bad[inside].any() and not bad[inside].all():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        before, best = np.log2(p / (p + n)), (0.0, None)
        for feature in rows.columns:
            for threshold in np.unique(np.quantile(rows[feature][inside], np.linspace(0, 1, cuts))):
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    now = inside & condition.holds(rows)
                    hits, misses = bad[now].sum(), (~bad[now]).sum()
                    if hits and (gain := hits * (np.log2(hits / (hits + misses)) - before)) > best[0]:
                        best = (gain, condition)
        if best[1] is None:
            break
        condition = _between_values(best[1], rows[best[1].feature].to_numpy()[inside])
        rule += (condition,)
        inside &= condition.holds(rows)
    return rule


def _between_values(condition: Condition, values: np.ndarray) -> Condition:
    """The same cut of ``values``, moved halfway to the next one, which carries over better to other rows."""
    above = values[values > condition.threshold]
    if not len(above):
        return condition
    return replace(condition, threshold=float(values[values <= condition.threshold].max() + above.min()) / 2)


def _prune(rule: Rule, rows: pd.DataFrame, bad: np.ndarray) -> Rule:
    """The beginning of ``rule`` with the best balance of hits and false alarms on held-out rows."""

    def worth(part: Rule) -> float:
        inside = _covered(part, rows)
        return (bad[inside].sum() - 3.0 * (~bad[inside]).sum()) / max(inside.sum(), 1)

    return max((rule[:i] for i in range(len(rule), 0, -1)), key=worth)


def learn_decision_list(
    rows: pd.DataFrame,
    bad: np.ndarray,
    min_precision: float = 0.9,
    min_covered: int = 3,
    max_rules: int = 12,
    max_conditions: int = 4,
    cuts: int = 40,
) -> list[Rule]:
    """Ordered rules that mark bad rows, learned by sequential covering.

    A rule enters the list if at least ``min_covered`` of the rows left are
    covered and ``min_precision`` of them are bad.  Too few labels, labels of one kind or
    no separating statistic give an empty list, which rejects nothing.
    """
    held_out = np.random.default_rng(3).random(len(rows)) < 1 / 3
    left, rules = np.ones(len(rows), bool), []
    while len(rules) < max_rules:
        grow, prune = left & ~held_out, left & held_out
        if not bad[grow].any():
            break
        rule = _grow(rows[grow], bad[grow], max_conditions, cuts)
        if not rule:
            break
        if prune.any():
            rule = _prune(rule, rows[prune], bad[prune])
        inside = left & _covered(rule, rows)
        if inside.sum() < min_covered or bad[inside].mean() < min_precision:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def first_matching_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that covers a row, null if none does."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        condition = rule[0].column()
        for part in rule[1:]:
            condition &= part.column()
        verdict = F.when(condition, " and ".join(map(str, rule))).otherwise(verdict)
    return verdict


def base_failed() -> Column:
    """Whether a text is too short or repeats itself too much for any training set."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def labelled_sample(labels: DataFrame, max_labelled: int) -> DataFrame:
    """``doc_id, quality`` of at most ``max_labelled`` labels, chosen by a hash of their ids; null labels are ignored."""
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null").distinct()
    return stored(known.orderBy(F.xxhash64("doc_id"), "quality").limit(max_labelled), "labels")


def learn_rules(counted: DataFrame, sample: DataFrame, max_labelled: int, min_precision: float) -> list[Rule]:
    """The decision list for the labelled rows among ``counted`` (see :func:`document_statistics`)."""
    names = features()
    labelled = (
        counted.join(F.broadcast(sample), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "quality", *COUNTS)
        .limit(max_labelled)
        .select("quality", *(column.alias(name) for name, column in names.items()))
        .toPandas()
    )
    return learn_decision_list(labelled[list(names)], labelled["quality"].to_numpy() == 0, min_precision)


def score_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, min_precision: float = 0.9) -> DataFrame:
    """Statistics and verdict for every row of ``docs``: ``doc_id``, counts, ``base_failed``, ``rule``, ``kept``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); null labels are
    ignored.  At most ``max_labelled`` labels are used for learning.
    A null or empty text has no words and fails the base rule.  Repeated rows
    each get their verdict, an empty table gives no rows, and without labels
    only the base rule rejects.
    """
    counted = stored(document_statistics(docs), "text-statistics")
    rules = learn_rules(counted, labelled_sample(labels, max_labelled), max_labelled, min_precision)
    return counted.select("*", base_failed().alias("base_failed"), first_matching_rule(rules).alias("rule")).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED, min_precision: float = 0.9) -> DataFrame:
    """``docs`` without the rows that :func:`score_quality` doesn't keep.

    The rules are learned from the labelled documents first.  Then every row is
    judged where it lies, so texts aren't shuffled, and rows with a null or repeated id
    each get their own verdict.
    """
    sample = labelled_sample(labels, max_labelled)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    rules = learn_rules(document_statistics(labelled), sample, max_labelled, min_precision)
    return rows_with_statistics(docs).where(~base_failed() & first_matching_rule(rules).isNull()).select("row.*")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return score_quality(documents(spark, tables), source_table(spark, tables, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
