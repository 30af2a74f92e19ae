"""Mix the documents of several sources to target weights.

1. Every source gets a target number of words from its weight; a target stops
   at ``max_repeats`` times its source, and the excess goes to the others.
2. A source's documents fall into blocks by a hash of their ids.  Whole blocks
   are taken, in a random order, until the target is met; the block in which
   it is reached is split again, and its last part is filled document by document.
3. The blocks taken are dealt to output shards through a splitting tree: each
   node halves its shards and draws, from a multivariate hypergeometric
   distribution, how many blocks of every source go left.  So each shard holds
   its exact share of blocks, composed as if all blocks had been shuffled.
4. Every shard draws its blocks from each source's permuted list, no two shards
   the same ones, and orders its documents by a hash.

All random choices are hashes of ids and ``seed``: reruns agree, and a lost
task is repeated exactly.  Documents are never gathered by source; what is
gathered are blocks, of which a source has ``BLOCKS`` at most.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.tables import documents, stored

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SHARDS = 16
#: Blocks of a source, and parts of the block that is split, at most.
BLOCKS = 1024
#: Documents in a block of a small source, about.
BLOCK_DOCUMENTS = 64
#: A plan of at most so many blocks is sent to every task; a larger one is joined by shuffling.
BROADCAST_BLOCKS = 200_000
#: Words in one file of a shard, about; a larger shard is written as several files, by several tasks.
FILE_WORDS = 16_000_000
WORD = r"[^\x20\x09-\x0D]+"


def uniform(*parts: Column | str | int) -> Column:
    """A number in [0, 1) that depends on ``parts`` alone."""
    hashed = F.xxhash64(*(F.lit(p) if isinstance(p, int) else p for p in parts))
    return F.shiftrightunsigned(hashed, 11) / F.lit(float(1 << 53))


def part_of(parts: Column, *keys: Column | str | int) -> Column:
    return F.floor(uniform(*keys) * parts).cast("int")


def source_targets(sizes: DataFrame, weights: Sequence[float], total_share: float, max_repeats: int) -> DataFrame:
    """One row per source: its number, documents, words and target words.

    Sources are numbered by code point, null last, and weigh ``weights`` in turn.
    A target is weight times a common level, or the source's limit if that is
    less; the level is the one at which all targets add up to the total.  The
    table has one row per source, so windows over it are small.
    """
    stats = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("docs"), F.sum("size").alias("source_size"))
    everything = Window.partitionBy()
    numbered = stats.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    limited = numbered.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(max_repeats))
    fullest_first = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    onward = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(everything) * float(total_share)
    level = (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levelled = limited.withColumn("level", level).withColumn("rank", F.row_number().over(fullest_first))
    unlimited = F.col("level") * F.col("weight") <= F.col("limit")
    final_level = F.min(F.when(unlimited, F.struct("rank", "level"))).over(everything)["level"]
    target = F.least(F.col("limit"), F.coalesce(final_level * F.col("weight"), F.col("limit")))
    return levelled.withColumn("target", target).select(
        "source", "source_no", "source_size", "target", F.least(F.lit(BLOCKS), F.ceil(F.col("docs") / BLOCK_DOCUMENTS)).cast("int").alias("blocks")
    )


def _up_to(df: DataFrame, group: str, unit: str, seed: int) -> DataFrame:
    """Add ``before``: the words of the units that come earlier in the random order of their group."""
    order = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(seed), group, unit), unit).rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))


def hypergeometric(total: Column, marked: Column, draws: Column, *keys: Column | str | int) -> Column:
    """How many marked items are among ``draws`` of ``total``, drawn at random without replacement.

    Walks over the possible values, each with its weight relative to the first, and keeps
    a value with the chance its weight has among those seen.  Values more than nine
    standard deviations from the mean are left out.
    """
    n = F.greatest(total, F.lit(1)).cast("double")
    mean = draws * marked / n
    spread = 9 * F.sqrt(mean * (n - marked) / n * (n - draws) / F.greatest(n - 1, F.lit(1.0))) + 1
    low = F.greatest(F.lit(0), draws + marked - total, F.floor(mean - spread)).cast("bigint")
    high = F.greatest(low, F.least(draws, marked, F.ceil(mean + spread)).cast("bigint"))

    def step(state: Column, value: Column) -> Column:
        seen = state["seen"] + state["weight"]
        ratio = (marked - value) * (draws - value) / ((value + 1.0) * (total - marked - draws + value + 1.0))
        return F.struct(
            (state["weight"] * ratio).alias("weight"),
            seen.alias("seen"),
            F.when(uniform(*keys, value) * seen < state["weight"], value).otherwise(state["pick"]).alias("pick"),
        )

    start = F.struct(F.lit(1.0).alias("weight"), F.lit(0.0).alias("seen"), low.alias("pick"))
    return F.aggregate(F.sequence(low, high), start, step, lambda state: state["pick"])


def shard_quotas(blocks: DataFrame, shards: int, seed: int) -> DataFrame:
    """``source_no, shard, quota``: how many of a source's blocks each shard gets.

    ``blocks`` has ``source_no`` and ``taken``, the number of blocks a source gives.
    """
    root = blocks.agg(F.array_sort(F.collect_list(F.struct("source_no", "taken"))).alias("quotas"))
    nodes = root.select(F.lit(0).alias("first"), F.lit(shards).alias("width"), "quotas")
    for _ in range((shards - 1).bit_length()):
        half = F.floor(F.col("width") / 2).cast("int")
        held = F.aggregate("quotas", F.lit(0).cast("bigint"), lambda n, q: n + q["taken"])

        def draw(state: Column, quota: Column) -> Column:
            left = hypergeometric(state["total"], quota["taken"], state["draws"], seed, F.col("first"), F.col("width"), quota["source_no"])
            return F.struct(
                (state["total"] - quota["taken"]).alias("total"),
                (state["draws"] - left).alias("draws"),
                F.concat(state["left"], F.array(left)).alias("left"),
            )

        start = F.struct(
            held.alias("total"), F.floor(held * half / F.col("width")).cast("bigint").alias("draws"), F.array().cast("array<bigint>").alias("left")
        )
        drawn = nodes.select("first", "width", "quotas", half.alias("half"), F.aggregate("quotas", start, draw, lambda s: s["left"]).alias("left"))
        lefts = F.zip_with("quotas", "left", lambda q, n: F.struct(q["source_no"].alias("source_no"), n.alias("taken")))
        rights = F.zip_with("quotas", "left", lambda q, n: F.struct(q["source_no"].alias("source_no"), (q["taken"] - n).alias("taken")))
        sides = F.array(
            F.struct(F.col("first"), F.col("half").alias("width"), lefts.alias("quotas")),
            F.struct((F.col("first") + F.col("half")).alias("first"), (F.col("width") - F.col("half")).alias("width"), rights.alias("quotas")),
        )
        nodes = drawn.select(F.explode(sides).alias("node")).select("node.*").where("width > 0")
    return nodes.select(F.col("first").alias("shard"), F.inline("quotas")).select("source_no", "shard", F.col("taken").alias("quota"))


@dataclass
class MixPlan:
    """Which shards get the documents of each block, and which documents of split blocks are in."""

    targets: DataFrame
    blocks: DataFrame
    filled: DataFrame
    seed: int

    def assign(self, docs: DataFrame) -> DataFrame:
        """``row, source_size, target, shards`` for every row of ``docs``, which ``row`` holds whole.

        The plan has at most ``BLOCKS`` rows for a source, so ``docs`` usually stays where it is.
        """
        small = F.broadcast if self.blocks.count() <= BROADCAST_BLOCKS else lambda table: table
        rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("name"))
        targets = self.targets.select("source", "source_no", F.col("blocks").alias("parts"))
        placed = rows.join(small(targets), F.col("name").eqNullSafe(F.col("source"))).select(
            "row", "id", "source_no", part_of(F.col("parts"), F.lit(self.seed), "id").alias("block")
        )
        filled = self.filled.select("source_no", F.col("doc_id").alias("id"), "extra")
        given = F.when(F.col("is_split") & F.col("extra").isNull(), F.slice("shards", F.lit(1), F.col("rounds"))).otherwise(F.col("shards"))
        return (
            placed.join(small(self.blocks), ["source_no", "block"])
            .join(filled, ["source_no", "id"], "left")
            .select("row", "source_size", "target", given.alias("shards"))
        )


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: the words of every row; null texts have none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    return stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")


def plan_mix(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeats: int = MAX_REPEATS,
    shards: int = SHARDS,
    seed: int = 0,
) -> MixPlan:
    """The plan for documents of the given ``sizes`` (see :func:`document_sizes`).

    Null sources are one source.  Rows with equal ids are taken or left
    together.  A source without words has target 0.
    """
    targets = stored(source_targets(sizes, weights, total_share, max_repeats), "source-targets")
    placed = stored(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
            "doc_id", "size", "source_no", part_of(F.col("blocks"), F.lit(seed), "doc_id").alias("block")
        ),
        "document-blocks",
    )

    # Whole rounds of a source, then blocks in random order while they fit.
    rest = F.when(F.col("source_size") > 0, F.col("target") % F.col("source_size")).otherwise(0.0)
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    needs = targets.select("source_no", rest.alias("rest"), rounds.alias("rounds"))
    blocks = placed.groupBy("source_no", "block").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs"))
    ordered = stored(_up_to(blocks, "source_no", "block", seed).join(needs, "source_no"), "blocks")
    whole = F.col("before") + F.col("words") <= F.col("rest")
    split = ordered.where(~whole & (F.col("before") < F.col("rest"))).select(
        "source_no", "block", (F.col("rest") - F.col("before")).alias("rest"), F.least(F.lit(BLOCKS), F.ceil(F.col("docs") / BLOCK_DOCUMENTS)).alias("parts")
    )

    # The block in which the target is reached is split into parts, the part into documents.
    inside = stored(
        placed.join(split, ["source_no", "block"]).withColumn("part", part_of(F.col("parts"), F.lit(seed + 1), "doc_id")), "split-blocks"
    )
    parts = inside.groupBy("source_no", "block", "rest", "part").agg(F.sum("size").alias("words"))
    parts = _up_to(parts, "source_no", "part", seed + 1)
    members = inside.join(parts.select("source_no", "part", "before", "words"), ["source_no", "part"])
    fits = members.where("before + words <= rest").select("source_no", "doc_id")
    last = (
        members.where("before < rest and before + words > rest")
        .groupBy("source_no")
        .agg(
            F.max(F.col("rest") - F.col("before")).alias("room"),
            F.array_sort(F.collect_list(F.struct(F.xxhash64(F.lit(seed), "doc_id").alias("at"), "doc_id", "size"))).alias("docs"),
        )
    )

    def fill(state: Column, doc: Column) -> Column:
        fit = doc["size"] <= state["room"]
        return F.struct(
            F.when(fit, state["room"] - doc["size"]).otherwise(state["room"]).alias("room"),
            F.when(fit, F.concat(state["ids"], F.array(doc["doc_id"]))).otherwise(state["ids"]).alias("ids"),
        )

    kind = sizes.schema["doc_id"].dataType.simpleString()
    start = F.struct(F.col("room"), F.array().cast(f"array<{kind}>").alias("ids"))
    filled = last.select("source_no", F.explode(F.aggregate("docs", start, fill, lambda s: s["ids"])).alias("doc_id"))
    extra = stored(fits.union(filled).distinct().withColumn("extra", F.lit(True)), "filled-documents")

    # Deal blocks to shards; a block that is taken twice is dealt twice.
    some = F.col("rounds") + (F.col("before") < F.col("rest")).cast("int")
    copies = ordered.where(some > 0).select("source_no", "block", F.explode(F.sequence(F.lit(1), some)).alias("copy"))
    order = Window.partitionBy("source_no").orderBy(F.xxhash64(F.lit(seed), "source_no", "block", "copy"), "block", "copy")
    copies = stored(copies.withColumn("place", F.row_number().over(order)), "block-copies")
    quotas = shard_quotas(copies.groupBy("source_no").agg(F.count(F.lit(1)).alias("taken")), shards, seed)
    upto = F.sum("quota").over(Window.partitionBy("source_no").orderBy("shard"))
    ranges = quotas.withColumn("end", upto).where("quota > 0")
    dealt = ranges.select("source_no", "shard", F.explode(F.sequence(F.col("end") - F.col("quota") + 1, F.col("end"))).alias("place"))
    block_shards = copies.join(dealt, ["source_no", "place"]).groupBy("source_no", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("copy", "shard"))), lambda c: c["shard"]).alias("shards")
    )
    plan = stored(
        ordered.join(block_shards, ["source_no", "block"], "left")
        .join(targets.select("source_no", "source_size", "target"), "source_no")
        .select(
            "source_no",
            "block",
            "source_size",
            "target",
            "rounds",
            (~whole & (F.col("before") < F.col("rest"))).alias("is_split"),
            F.coalesce("shards", F.array().cast("array<int>")).alias("shards"),
        ),
        "mix-plan",
    )
    return MixPlan(targets, plan, extra, seed)


def mix_documents(docs: DataFrame, shards: int = SHARDS, seed: int = 0, file_words: int = FILE_WORDS, **options) -> DataFrame:
    """The mixed corpus: the columns of ``docs`` and ``shard``, one row per copy, shuffled inside each shard.

    A shard falls into random parts of about ``file_words`` words, each shuffled by
    one task, so tasks don't grow with the corpus.
    A column of ``docs`` named ``shard`` is replaced.  An empty table gives no rows.
    """
    sizes = document_sizes(docs)
    plan = plan_mix(sizes, shards=shards, seed=seed, **options)
    mixed_total = plan.targets.agg(F.coalesce(F.sum("target"), F.lit(0.0))).first()[0]
    files = max(math.ceil(mixed_total / (shards * file_words)), 1)
    copies = plan.assign(docs).select("row", F.posexplode("shards").alias("copy", "shard"))
    dealt = copies.withColumn("file", part_of(F.lit(files), F.lit(seed + 2), "row.doc_id", "copy")).repartition("shard", "file")
    mixed = dealt.sortWithinPartitions("shard", "file", F.xxhash64(F.lit(seed), "row.doc_id", "copy"))
    return mixed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "shard"), "shard")


def mixed_words(docs: DataFrame, **options) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, size, source_size, target, taken, shards``.

    ``shards`` lists the output shards that get the document, one entry per copy;
    ``taken`` is its size times their number.  An empty table gives no rows.
    """
    sizes = document_sizes(docs)
    assigned = plan_mix(sizes, **options).assign(sizes)
    taken = F.col("row.size") * F.size("shards")
    return assigned.select("row.doc_id", "row.size", "source_size", "target", taken.alias("taken"), "shards")


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the training mix takes from every document, and in which shards they go."""
    return mixed_words(documents(spark, tables))
