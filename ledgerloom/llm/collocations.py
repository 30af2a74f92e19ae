"""Find phrases whose words occur together far more often than by chance.

Frequent phrases are mined level by level.  A relation holds all word occurrences
in reading order.  Neighbouring occurrences of frequent phrases merge into
occurrences of phrases one word longer, these are counted by group, and the relation
keeps only what belongs to frequent groups before it is read for the next length.
It is written to the shared folder each time and gets smaller with every level.

The relation is stored as texts: one row per document, its pieces on lines of their own
and the dropped words replaced by line ends.  Counting happens inside each task first, so what is
shuffled is one row per phrase and task, whatever language or phrase is hot.  Most phrases are rare,
so short hashes of them are counted first, and only phrases with a frequent hash are counted as text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import documents, stored, texts_of

MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
#: A phrase is dropped if a longer one around it occurs at least this often, in percent.
ABSORBED_PERCENT = 100
NO_LANGUAGE = "und"
#: Bits of the filter that holds the frequent phrases of one length.  Fuller filters only drop fewer words.
FILTER_BITS = 26
#: Word occurrences that a task holds before it counts them, and bytes of a text that it splits at once.
HELD_WORDS, BLOCK = 4_000_000, 1 << 20

#: Stands for the end of a piece; the byte is in no UTF-8 text.
_BREAK = b"\xff"
_PIECE_ENDS = bytes(0xFF if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def word_blocks(text: str) -> Iterator[list[bytes]]:
    """The words of ``text``, A-Z in lower case, with a break after each piece; some whole pieces at a time."""
    data = text.encode().lower().translate(_PIECE_ENDS)
    start = 0
    while start < len(data):
        end = data.find(_BREAK, start + BLOCK) + 1 or len(data)
        yield [*data[start:end].replace(_BREAK, b" \xff ").split(), _BREAK]
        start = end


class WordNumbers(dict):
    """Words of one task by order of appearance; 0 is the break."""

    def __init__(self):
        self[_BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def phrase_starts(inside: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` words begin that are all ``inside`` a piece."""
    starts = inside.copy()
    for i in range(1, length):
        starts[:-i] &= inside[i:]
        starts[-i:] = False
    return np.flatnonzero(starts)


def phrase_hashes(digests: np.ndarray, at: np.ndarray, length: int, lang: str) -> np.ndarray:
    """A number for each phrase of ``length`` words that starts in ``at``, made from its language and words."""
    hashes = np.full(len(at), xxhash.xxh64_intdigest(lang), np.uint64)
    for i in range(length):
        hashes = (hashes ^ digests[at + i]) * _MIX
        hashes ^= hashes >> np.uint64(29)
    return hashes * _MIX


def _is_set(filter_bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    position = (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (filter_bits[position >> 6] >> (position & 63) & 1).astype(bool)


def _held(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[tuple[str, np.ndarray]]]]:
    """The words of a task and their numbers in reading order by language, so many at a time as fit in memory."""
    words, held, size = WordNumbers(), defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), texts_of(batch)):
            for block in word_blocks(text):
                held[lang].append(words.of(block))
                size += len(block)
                if size >= HELD_WORDS:
                    yield list(words), [(each, np.concatenate(numbers)) for each, numbers in held.items()]
                    words, held, size = WordNumbers(), defaultdict(list), 0
    if size:
        yield list(words), [(each, np.concatenate(numbers)) for each, numbers in held.items()]


def _digests(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _word_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = zip(batch.column("lang").to_pylist(), batch.column("phrase").to_pylist())
        hashes = [phrase_hashes(_digests([word.encode()]), np.zeros(1, np.int64), 1, lang) for lang, word in words]
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.empty(0, np.uint64), *hashes]).view(np.int64))], names=["hash"])


def _hash_counter(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the hashes of phrases of ``length`` words in each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, held in _held(batches):
            digests = _digests(words)
            hashes = [phrase_hashes(digests[numbers], phrase_starts(numbers > 0, length), length, lang) for lang, numbers in held]
            distinct, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(counts, pa.int64())], names=["hash", "n"])

    return run


def _counter(length: int, frequent: Broadcast | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases of ``length`` words whose hash is frequent in each task.

    For single words there is no filter yet, and the empty phrase counts all of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, held in _held(batches):
            digests = _digests(words) if frequent else None
            for lang, numbers in held:
                at = phrase_starts(numbers > 0, length)
                if frequent:
                    at = at[_is_set(frequent.value, phrase_hashes(digests[numbers], at, length, lang))]
                group = numbers[at]
                for i in range(1, length):
                    group = np.unique(group << 32 | numbers[at + i], return_inverse=True)[1]
                _, first, counts = np.unique(group, return_index=True, return_counts=True)
                columns = (map(words.__getitem__, numbers[at[first] + i].tolist()) for i in range(length))
                phrases = [b" ".join(phrase) for phrase in zip(*columns)]
                if length == 1:
                    phrases, counts = [*phrases, b""], np.append(counts, counts.sum())
                texts = pa.array(phrases, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang), len(phrases)), texts, pa.array(counts, pa.int64())], names=["lang", "phrase", "n"])

    return run


def _keeper(length: int, frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Keep words in runs of ``length + 1`` whose first and last ``length`` words are frequent phrases."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, int] = {}

        def kept(lang: str, words: list[bytes]) -> Iterator[bytes]:
            if len(known) > HELD_WORDS:
                known.clear()
            digests = np.fromiter((known.get(w) or known.setdefault(w, xxhash.xxh64_intdigest(w)) for w in words), np.uint64, len(words))
            at = phrase_starts(np.fromiter((w != _BREAK for w in words), bool, len(words)), length)
            found = np.zeros(len(words) + 1, bool)
            found[at] = _is_set(frequent.value, phrase_hashes(digests, at, length, lang))
            longer = found[:-1] & found[1:]
            keep = np.zeros(len(words) + 2, np.int8)
            for i in range(length + 1):
                keep[1 + i : -1] |= longer[: len(words) - i]
            edges = np.flatnonzero(np.diff(keep)).tolist()
            return (b" ".join(words[start:end]) for start, end in zip(edges[::2], edges[1::2]))

        for batch in batches:
            langs = batch.column("lang").to_pylist()
            texts = [b"\n".join(run for block in word_blocks(text) for run in kept(lang, block)) for lang, text in zip(langs, texts_of(batch))]
            filled = [i for i, text in enumerate(texts) if text]
            yield pa.RecordBatch.from_arrays(
                [pa.array([langs[i] for i in filled], pa.string()), pa.array([texts[i] for i in filled], pa.binary()).cast(pa.string())],
                names=["lang", "text"],
            )

    return run


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """A bit set of fixed size in which the first bits of each ``hash`` are set.

    It is put together on the cluster; the driver gets ``2**FILTER_BITS / 64`` numbers at most.
    """
    position = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    cells = (
        hashes.select(F.shiftright(position, 6).alias("cell"), position.bitwiseAND(63).cast("int").alias("bit"))
        .groupBy("cell")
        .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
        .toArrow()
    )
    found = np.zeros((1 << FILTER_BITS) // 64, np.int64)
    found[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return found


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> DataFrame:
    """``lang, phrase, words, n``: phrases of up to ``max_words`` words that occur ``min_count`` times or more.

    The empty phrase (0 words) has the number of all words of its language.
    Occurrences may overlap and never go across ``.,;:!?`` or a line end.
    """
    sc = docs.sparkSession.sparkContext
    relation = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    enough = F.col("n") >= min_count

    def counted(length: int, frequent: Broadcast | None) -> DataFrame:
        counts = relation.mapInArrow(_counter(length, frequent), "lang string, phrase string, n bigint").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        words = F.when(F.col("phrase") == "", 0).otherwise(length).alias("words")
        return stored(counts.where(enough | (F.col("phrase") == "")).select("lang", "phrase", words, "n"), "frequent-phrases")

    levels = [counted(1, None)]
    frequent = sc.broadcast(hash_filter(levels[0].where("words > 0").select("lang", "phrase").mapInArrow(_word_hashes, "hash bigint")))
    for length in range(2, max_words + 1):
        if not frequent.value.any():
            break
        relation = stored(relation.mapInArrow(_keeper(length - 1, frequent), "lang string, text string"), "phrase-occurrences")
        hashes = relation.mapInArrow(_hash_counter(length), "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))
        frequent = sc.broadcast(hash_filter(hashes.where(enough)))
        levels.append(counted(length, frequent))
    return reduce(DataFrame.union, levels)


def _part(start: Column, length: Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def score_phrases(phrases: DataFrame, absorbed_percent: int = ABSORBED_PERCENT) -> DataFrame:
    """``lang, phrase, a, l, r, n, score`` of the phrases of two words and more in ``phrases``.

    A phrase that occurs ``a`` times is cut in two parts that occur ``l`` and ``r`` times; among ``n``
    words they would meet ``l * r / n`` times by chance.  The score is a thousand times the count over that, rounded down,
    for the cut with the lowest score, the earliest of equal ones.  Phrases inside a
    longer one that occurs (nearly) as often are left out.
    """
    several = phrases.where("words > 1")
    cuts = several.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.withColumns({"first": _part(F.lit(1), F.col("cut")), "rest": _part(F.col("cut") + 1, F.col("words") - F.col("cut"))})
    count_of = lambda part, name: phrases.select("lang", F.col("phrase").alias(part), F.col("n").alias(name))
    totals = phrases.where("words = 0").select("lang", "n")
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    parts = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    scored = parts.withColumns({"above": exact("a") * 1000 * exact("n"), "below": exact("l") * exact("r")}).withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))

    places = F.expr("flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1), start -> struct(start, size))))")
    inner = several.where("words > 2").select("lang", "phrase", "n", F.explode(places).alias("place"))
    around = inner.groupBy("lang", _part(F.col("place.start"), F.col("place.size")).alias("phrase")).agg(F.max("n").alias("longer"))
    own = lowest.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed_percent))
    return own.select("lang", "phrase", "a", "lowest.l", "lowest.r", "n", "lowest.score")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of every language in ``docs``.

    Words are what stands between spaces and tabs, A-Z lower-cased.  Documents without a language
    count as ``und``; null and empty texts have no words.  Repeated rows count
    each time.  Equal scores are ordered by count, then by phrase.  An empty table gives no rows.
    Columns other than ``lang`` and ``text`` are not read.
    """
    scored = score_phrases(frequent_phrases(docs, min_count, max_words))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(documents(spark, tables))
