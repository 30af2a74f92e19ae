"""Profile the fields of extract files: blanks, unreadable numbers, distinct values and ranges.

Fields come from the copybook, whatever its groups, arrays and overlays.  Equal
values of a field are counted together in every task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..copybook import Item, Layout
from ..layouts import custmast_layout, feed_layout, ledger_layout, trxn_layout
from ..operators.decode import RecordCodec
from ..sources.extracts import encoding_flag
from ..sources.landing import cut_records
from .extracts import landed
from .statements import BOOKINGS

NUMBER = T.DecimalType(22, 2)
FEED_VIEWS = {"H": "hdr_rec", "D": "dtl_rec", "T": "trl_rec"}


def elementary_fields(node, shift: int = 0, view: str | None = None) -> Iterator[tuple[Item, int, str | None]]:
    """Every named elementary item below ``node``, once per array slot: the item, the slot's shift and its top-level view."""
    for slot in range(node.occurs or 1):
        base = shift + slot * node.size
        if isinstance(node, Item):
            if not node.filler:
                yield node, base, view
        else:
            for child in node.children:
                yield from elementary_fields(child, base, view)


def profile_fields(records: DataFrame, layout: Layout, encoding: str | None = None, views: Mapping[str, str] | None = None) -> DataFrame:
    """One row per elementary field of ``layout`` for ``file, record_no, record`` rows.

    ``views`` names the overlays by record type, the record's first character; their
    fields count only records of that type.  A field without values has a row too.
    ``distinct_values`` leaves out blank text and unreadable numbers.
    """
    codec = RecordCodec(F.col("record"), encoding_flag(encoding))
    types = {view: kind for kind, view in (views or {}).items()}
    fields = [field for node in layout.children for field in elementary_fields(node, view=node.name)]
    values = []
    for item, shift, view in fields:
        value, is_text = codec.item(item, shift), item.kind == "text"
        entry = F.struct(
            F.lit(item.name).alias("field"),
            F.lit(is_text).alias("is_text"),
            (value if is_text else F.lit(None).cast("string")).alias("text"),
            (F.lit(None) if is_text else value).cast(NUMBER).alias("number"),
        )
        values.append(F.when(F.substring(codec.text, 1, 1) == types[view], entry) if view in types else entry)
    single = records.select(F.explode(F.array(*values)).alias("value")).where("value is not null").select("value.*")
    counted = single.groupBy("field", "is_text", "text", "number").agg(F.count("*").alias("copies"))
    blank, unreadable = F.col("is_text") & (F.col("text") == ""), ~F.col("is_text") & F.col("number").isNull()
    profile = counted.groupBy("field").agg(
        F.sum("copies").alias("value_count"),
        F.sum(F.when(blank, F.col("copies"))).alias("blank"),
        F.sum(F.when(unreadable, F.col("copies"))).alias("unreadable"),
        F.count_if(~blank & ~unreadable).alias("distinct_values"),
        F.min("number").alias("lowest"),
        F.max("number").alias("highest"),
    )
    names = records.sparkSession.createDataFrame([(name,) for name in dict.fromkeys(item.name for item, *_ in fields)], "field string")
    counts = [F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("value_count", "blank", "unreadable", "distinct_values")]
    return names.join(profile, "field", "left").select("field", *counts, "lowest", "highest")


def extract_field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Every field of the landed transaction, ledger, customer and feed files."""
    sources = {
        "trxn": (trxn_layout(), ["trxn_extract"], None),
        "ledger": (ledger_layout(), ["ledger_extract", BOOKINGS], None),
        "custmast": (custmast_layout(), ["custmast_extract"], None),
        "feed": (feed_layout(), ["ledger_feed"], FEED_VIEWS),
    }
    profiles = []
    for name, (layout, files, views) in sources.items():
        records = reduce(DataFrame.union, [cut_records(landed(spark, tables, table), layout.length) for table in files])
        profiles.append(profile_fields(records, layout, views=views).select(F.lit(name).alias("layout"), "*"))
    return reduce(DataFrame.union, profiles)
