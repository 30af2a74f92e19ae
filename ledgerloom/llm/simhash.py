"""SimHash fingerprints of documents and the near-duplicate groups they form.

Two 64-bit fingerprints that differ in at most ``d`` bits are found without
comparing all pairs.  A fingerprint is cut into so few segments that one of them
differs by one bit at most.  Every segment is indexed once per bit with that bit
left out (a deletion variant), so the two fingerprints share a variant: an
equality join proposes the pair and the bit distance decides.

Copies collapse to one fingerprint first.  Near copies of one document crowd
into few fingerprints that lie one bit apart; those are joined into clusters
before the search, which then only compares different clusters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.tables import documents, stored, texts_of

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
#: Shingles whose bits are counted at once.
_BLOCK = 1 << 16
#: Above this many fingerprints a variant alone is shared by chance too often.
WIDE_KEYS_FROM = 1 << 21


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of ``text``: bit b is 1 if more than half the shingle hashes have it set.

    Words are runs of characters other than ASCII white space, A-Z lower-cased.
    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    last = max(len(words) - shingle_words + 1, 1)
    first_bytes = starts[:last].tolist()
    end_bytes = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    for i in range(0, last, _BLOCK):
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(first_bytes[i : i + _BLOCK], end_bytes[i : i + _BLOCK])], ">u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > last).tobytes(), "big")


def _fingerprints_of(id_col: str, text_col: str, shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text, shingle_words) for text in texts_of(batch, text_col)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(prints.view(np.int64))], names=[id_col, "print"])

    return run


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, print`` for every row of ``docs``: its fingerprint as a signed 64-bit number."""
    rows = docs.select(id_col, text_col)
    kind = rows.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(_fingerprints_of(id_col, text_col, shingle_words), f"`{id_col}` {kind}, print bigint")


def _cuts(parts: int, width: int = BITS) -> list[tuple[int, int]]:
    """``parts`` nearly equal (first bit, width) pieces of ``width`` bits."""
    at = [width * i // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(at, at[1:])]


def _signed(bits: int) -> Column:
    """64 bits as the signed number Spark stores them in."""
    return F.lit(bits - (1 << BITS) if bits >> (BITS - 1) else bits)


def _bits(value: Column, first: int, width: int) -> Column:
    return F.shiftrightunsigned(value, first).bitwiseAND(_signed((1 << width) - 1))


def _without_segment(value: Column, first: int, width: int) -> Column:
    """The bits of ``value`` outside a segment, moved together."""
    below = _bits(value, 0, first) if first else F.lit(0).cast("bigint")
    if first + width == BITS:
        return below
    return F.shiftleft(F.shiftrightunsigned(value, first + width), first).bitwiseOR(below)


def variant_keys(value: Column, max_distance: int, wide: bool) -> Column:
    """The keys of a fingerprint, one per slot; two within ``max_distance`` bits share at least one.

    With n segments, the one that differs least differs in ``max_distance // n``
    bits at most; n is the smallest for which that is one bit.  ``wide`` keys
    also hold a piece of the other segments: those differ in ``max_distance`` bits at
    most, so one of ``max_distance + 1`` pieces is equal.
    """
    keys = []
    for first, width in _cuts(max_distance // 2 + 1):
        segment, rest = _bits(value, first, width), _without_segment(value, first, width)
        for bit in range(width):
            variant = segment.bitwiseAND(_signed((1 << width) - 1 ^ 1 << bit))
            pieces = [_bits(rest, *cut) for cut in _cuts(max_distance + 1, BITS - width)] if wide else [F.lit(0)]
            keys += [F.xxhash64(F.lit(len(keys) + i), variant, piece) for i, piece in enumerate(pieces)]
    return F.array(*keys)


def first_shared_slot(difference: Column, max_distance: int, wide: bool) -> Column:
    """The first slot in which two fingerprints with these differing bits have the same key.

    A pair meets in every slot it shares; taking it in the first alone gives it once.
    """
    pieces = max_distance + 1 if wide else 1
    slot = None
    for first, width in _cuts(max_distance // 2 + 1):
        segment, rest = _bits(difference, first, width), _without_segment(difference, first, width)
        bit = F.when(segment == 0, 0).otherwise(F.bit_count(segment - 1))
        here = (bit + first) * pieces
        usable = F.bit_count(segment) <= 1
        if wide:
            equal = [_bits(rest, *cut) == 0 for cut in _cuts(pieces, BITS - width)]
            here += F.coalesce(*(F.when(same, i) for i, same in enumerate(equal)))
        slot = F.when(usable, here) if slot is None else slot.when(usable, here)
    return slot


def _one_bit_apart(prints: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of fingerprints that differ in one bit: one has an even number of ones."""
    even = F.bit_count("print") % 2 == 0
    flipped = [F.col("print").bitwiseXOR(_signed(1 << b)) for b in range(BITS)]
    flips = prints.where(even).select(F.col("print").alias("a"), F.explode(F.array(*flipped)).alias("b"))
    return flips.join(prints.where(~even).select(F.col("print").alias("b")), "b").select("a", "b")


def print_groups(prints: DataFrame, max_distance: int = MAX_DISTANCE, wide: bool | None = None) -> DataFrame:
    """``print, root`` for distinct fingerprints: those linked by steps of ``max_distance`` bits share a root.

    ``wide`` keys propose fewer wrong pairs and make more index rows; by default the
    number of fingerprints decides.  The groups are the same either way.
    """
    if max_distance == 0:
        return prints.select("print", F.col("print").alias("root"))
    if wide is None:
        wide = prints.count() > WIDE_KEYS_FROM
    clusters = connected_components(_one_bit_apart(prints)).select(F.col("node").alias("print"), F.col("root").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    labelled = stored(
        prints.join(clusters, "print", "left")
        .select("print", F.coalesce("cluster", "print").alias("cluster"))
        .join(sizes, "cluster", "left")
        .select("print", "cluster", F.coalesce("size", F.lit(1)).alias("size")),
        "clusters",
    )
    same_key = Window.partitionBy("key")
    shared = stored(
        labelled.select("print", "cluster", "size", F.posexplode(variant_keys(F.col("print"), max_distance, wide)).alias("slot", "key"))
        .select(
            "key",
            "slot",
            "print",
            "cluster",
            F.min("cluster").over(same_key).alias("low"),
            F.max("cluster").over(same_key).alias("high"),
            F.max(F.struct("size", "cluster")).over(same_key)["cluster"].alias("largest"),
        )
        .where("low < high"),
        "shared-variants",
    )
    a, b = shared.where("cluster != largest").alias("a"), shared.alias("b")
    difference = F.col("a.print").bitwiseXOR(F.col("b.print"))
    close = (F.bit_count(difference) <= max_distance) & (F.col("a.slot") == first_shared_slot(difference, max_distance, wide))
    once = (F.col("b.cluster") == F.col("b.largest")) | (F.col("a.cluster") < F.col("b.cluster"))
    links = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.cluster") != F.col("b.cluster")) & once & close)
    merged = connected_components(links.select(F.col("a.cluster").alias("a"), F.col("b.cluster").alias("b")).distinct())
    return labelled.join(merged.withColumnRenamed("node", "cluster"), "cluster", "left").select("print", F.coalesce("root", "cluster").alias("root"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, print, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id among the documents that can be reached
    over links of at most ``max_distance`` bits.  Null and empty texts have
    fingerprint 0 and link like any other.  Repeated rows are kept; null ids
    belong to groups but never name one unless all ids in it are null.  An
    empty table gives no rows.  Other columns of ``docs`` are not read.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min(id_col).alias("smallest")), "distinct-fingerprints")
    groups = stored(print_groups(distinct.select("print"), max_distance), "fingerprint-groups")
    named = distinct.join(groups, "print")
    # Written first: joined to a finished table, a group with very many fingerprints can be split over tasks.
    names = stored(named.groupBy("root").agg(F.min("smallest").alias("component_id")), "group-names")
    components = stored(named.join(names, "root").select("print", "component_id"), "components")
    return prints.join(components, "print").select(id_col, "print", "component_id")


def first_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest ``doc_id`` stays.

    Rows that share an id stay or go together, and rows without an id stay: no id says which of them to drop.
    """
    groups = near_duplicates(docs, shingle_words, max_distance)
    is_first = F.bool_or(F.col("doc_id") == F.col("component_id"))
    others = groups.groupBy("doc_id").agg(is_first.alias("is_first")).where("not is_first").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(documents(spark, tables))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
