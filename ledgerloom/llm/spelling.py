"""Group words with their misspellings: words that one inserted, deleted or replaced letter turns into each other.

An index of letter grams of varying length proposes the pairs.  A gram is extended while it is frequent
among the words, so common beginnings and endings get long, selective grams.
One edit changes only the grams around it.  How many that can be is known for
every word, so its rarest grams, one more than that, include one that each
near word also has, as far from the beginning or from the end.  Only the
lists of those grams are merged, and the edit distance decides.

A gram is at most half as long as the shorter word of a pair.  Then an edit never reaches both
the first and the last gram, and no pair is missed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.tables import stored, texts_of

MIN_LETTERS, MIN_COUNT = 6, 5
#: A near word this many times as frequent is taken for the right form.
FORM_RATIO = 5
SHORTEST_GRAM, LONGEST_GRAM = 2, 8
#: Most frequent grams that are extended; they are sent to every task.
MAX_FREQUENT_GRAMS = 200_000
#: Grams in fewer words than this are never extended.
MIN_LIST = 50
#: Different words that a task counts before it passes them on.
HELD_WORDS = 500_000

_LETTERS = {*range(65, 91), *range(97, 123), *range(0xC0, 0x100)}
_TO_WORDS = bytes(b + 32 if 65 <= b < 91 else b if b in _LETTERS else 32 for b in range(256))


def letter_runs(text: str) -> list[bytes]:
    """The runs of Latin letters in ``text``, A-Z in lower case, as Latin-1 bytes."""
    return text.encode("latin-1", "replace").translate(_TO_WORDS).split(b" ")


def _count_runs(min_letters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def table(counts: Counter) -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in counts]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in texts_of(batch):
                counts.update(word for word in letter_runs(text) if len(word) >= min_letters)
                if len(counts) >= HELD_WORDS:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    return run


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` of the words in ``text`` with enough letters and occurrences."""
    counts = docs.select("text").mapInArrow(_count_runs(min_letters), "word string, n bigint")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """Grams that are in so many words that they are extended, with how many that is.

    Fewer than ``MAX_FREQUENT_GRAMS`` can be that frequent, however many words there are.
    """
    sizes = F.sequence(F.lit(SHORTEST_GRAM), F.least(F.lit(LONGEST_GRAM - 1), F.length("word")))
    sized = words.select("word", F.explode(sizes).alias("size"))
    starts = F.explode(F.sequence(F.lit(1), F.length("word") - F.col("size") + 1)).alias("start")
    total = sized.agg(F.sum(F.length("word") - F.col("size") + 1)).first()[0] or 0
    grams = sized.select("word", "size", starts).groupBy(F.substring("word", F.col("start"), F.col("size")).alias("gram")).count()
    return dict(map(tuple, grams.where(F.col("count") > max(MIN_LIST, total // MAX_FREQUENT_GRAMS)).collect()))


def variable_grams(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, str]]:
    """``(start, gram)`` at every letter, without those inside an earlier gram."""
    grams, covered = [], 0
    for start in range(len(word) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < min(start + longest, len(word)) and word[start:end] in frequent:
            end += 1
        if end > covered:
            grams.append((start, word[start:end]))
            covered = end
    return grams


def most_affected(grams: list[tuple[int, str]], letters: int, longest: int) -> int:
    """How many grams of a word one edit can change at most.

    An edit changes grams that hold it, and can create one of up to ``longest`` letters that
    covers others.  Replacing or deleting letter ``i`` changes all that inserting a letter before it does.
    """
    spans = [(start, start + len(gram)) for start, gram in grams]
    kept = (sum((end <= i and start <= i + 1 - longest) or (start > i and end > i + longest) for start, end in spans) for i in range(letters))
    at_end = sum(end < letters and start <= letters + 1 - longest for start, end in spans)
    return len(grams) - min(*kept, at_end)


def _index(frequent: Broadcast, min_letters: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The lists that each word is in, for pairs whose shorter word has ``size`` letters."""

    def rows(word: str) -> Iterator[tuple[int, int, str]]:
        known, letters = frequent.value, len(word)
        for size in (letters - 1, letters):
            if size < min_letters:
                continue
            longest = min(size // 2, LONGEST_GRAM)
            grams = variable_grams(word, known, longest)
            rarest = sorted((known.get(gram, 0), gram) for _, gram in grams)[: most_affected(grams, letters, longest) + 1]
            merged = {gram for _, gram in rarest}
            for start, gram in grams:
                if gram in merged:
                    yield size, start, gram
                    yield size, start - letters, gram

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(i, *row) for i, word in enumerate(batch.column("word").to_pylist()) for row in rows(word)]
            at, size, place, gram = map(list, zip(*found)) if found else ([], [], [], [])
            owners = batch.select(["word", "n"]).take(pa.array(at, pa.int64()))
            lists = [pa.array(size, pa.int32()), pa.array(place, pa.int32()), pa.array(gram, pa.string())]
            yield pa.RecordBatch.from_arrays([*owners.columns, *lists], names=["word", "n", "size", "place", "gram"])

    return run


def near_words(words: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """``word, n, near, near_n``: all ordered pairs of ``words`` (``word, n``) one edit apart.

    Words must be distinct and have ``min_letters`` letters, at least 4.
    """
    if min_letters < 2 * SHORTEST_GRAM:
        raise ValueError(f"words of fewer than {2 * SHORTEST_GRAM} letters can't be compared by grams")
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))
    schema = "word string, n bigint, size int, place int, gram string"
    index = stored(words.select("word", "n").mapInArrow(_index(frequent, min_letters), schema), "gram-lists")
    is_short = F.length("word") == F.col("size")
    short, other = index.where(is_short).alias("a"), index.withColumn("long", ~is_short).alias("b")
    # Words of equal length meet at the same place from the beginning; once is enough.
    once = F.col("b.long") | ((F.col("a.place") >= 0) & (F.col("a.word") < F.col("b.word")))
    same_list = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("size", "place", "gram")]
    pairs = short.join(other, [*same_list, once, F.levenshtein("a.word", "b.word", 1) == 1])
    found = pairs.select("a.word", "a.n", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return found.select(F.inline(both))


def roots_of(forms: DataFrame) -> DataFrame:
    """``word, root`` for every row of ``forms`` (``word, form``): where following the forms ends.

    Every pass doubles the steps that have been followed.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.select("word", "root")


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word in the texts of ``docs``.

    Words are runs of Latin letters, A-Z lower-cased.  ``n`` counts their
    occurrences and ``n_near`` the words one edit away.  ``form`` is the most frequent of those (of equally frequent
    ones the first in code-point order) if it occurs ``form_ratio`` times as often; otherwise it and ``form_n`` are null.
    ``root`` is where following the forms ends, the word itself if it has none.

    Null and empty texts have no words, repeated rows count each time, and an empty
    table gives no rows.  Columns other than ``text`` are not read.
    """
    words = stored(count_words(docs, min_letters, min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    nearest = near_words(words, min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    judged = stored(words.join(nearest, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best"), "near-words")
    is_form = -F.col("best.order") >= form_ratio * F.col("n")
    judged = judged.select("word", F.when(is_form, F.col("best.near")).alias("form"), "n", "n_near", F.when(is_form, -F.col("best.order")).alias("form_n"))
    roots = roots_of(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
