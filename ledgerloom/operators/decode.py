"""Raw fixed-length records to typed, nested columns.

``decode_records`` turns a table with a binary ``record`` column into the
columns a copybook declares, in one projection: text fields become strings,
packed, display and binary numbers become exact numbers, groups become
structs, ``OCCURS`` becomes an array of fixed size (unrolled, so no lambda
leaves code generation) and each ``REDEFINES`` view becomes a sibling struct
over the same bytes.  ``FILLER`` produces no column.

Because everything is one projection of built-in expressions, Catalyst prunes
the decoders of columns a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..copybook import Item, Layout
from ..functions.codepage import bytes_to_text, bytes_to_text_by_flag, codec_name, is_latin1
from ..functions.fields import DIGIT_ZONE, binary_value, display_from_bytes, display_value, packed_value

# EBCDIC code pages whose digits are the bytes F0-F9.
EBCDIC_DIGIT_ZONE_CODECS = {"cp037", "cp273", "cp500", "cp1026", "cp1140"}


class RecordCodec:
    """Builds decode expressions for one layout over one record column.

    Text fields are cut from the record decoded once as text (Spark shares
    that decode between the fields of one projection); display digits are
    checked on the hex form of their own bytes, so numbers never depend on a
    code page translation.
    """

    def __init__(self, record: Column, encoding: str | Column = "ebcdic"):
        self.record = record
        self.encoding = encoding
        if isinstance(encoding, Column):
            self.text = bytes_to_text_by_flag(record, encoding)
        else:
            self.text = bytes_to_text(record, encoding)

    def _raw(self, offset: int, size: int) -> Column:
        return F.substring(self.record, offset + 1, size)

    def _text(self, offset: int, size: int) -> Column:
        return F.substring(self.text, offset + 1, size)

    def _display(self, item: Item, offset: int) -> Column:
        raw = self._raw(offset, item.size)
        dtype = item.spark_type()
        if isinstance(self.encoding, Column):
            return F.when(
                self.encoding, display_from_bytes(raw, item.size, DIGIT_ZONE["ebcdic"], dtype, item.scale)
            ).otherwise(display_from_bytes(raw, item.size, DIGIT_ZONE["ascii"], dtype, item.scale))
        if is_latin1(self.encoding):
            return display_from_bytes(raw, item.size, DIGIT_ZONE["ascii"], dtype, item.scale)
        if codec_name(self.encoding) in EBCDIC_DIGIT_ZONE_CODECS:
            return display_from_bytes(raw, item.size, DIGIT_ZONE["ebcdic"], dtype, item.scale)
        return display_value(self._text(offset, item.size), 0, item.size, dtype, item.scale)

    def item(self, item: Item, shift: int = 0) -> Column:
        off = item.offset + shift
        dtype = item.spark_type()
        if item.kind == "text":
            return F.rtrim(self._text(off, item.size))
        if item.kind == "display":
            return self._display(item, off)
        if item.kind == "packed":
            return packed_value(self.record, off, item.size, dtype, item.scale)
        if item.kind == "binary":
            return binary_value(self.record, off, item.size, dtype, item.scale, item.signed)
        raise ValueError(f"unknown field kind {item.kind}")

    def node(self, node, shift: int = 0) -> Column:
        """One element of a node (ignoring its OCCURS)."""
        if isinstance(node, Item):
            return self.item(node, shift)
        fields = [self.column(child, shift).alias(child.name) for child in node.children if not child.filler]
        return F.struct(*fields)

    def column(self, node, shift: int = 0) -> Column:
        """The node's column: an array of elements when it OCCURS."""
        if node.occurs:
            return F.array(*[self.node(node, shift + i * node.size) for i in range(node.occurs)])
        return self.node(node, shift)


def layout_columns(layout: Layout, record: Column, encoding: str | Column = "ebcdic") -> list[Column]:
    """Named columns for every non-FILLER top-level item of ``layout``."""
    codec = RecordCodec(record, encoding)
    return [codec.column(node).alias(node.name) for node in layout.children if not node.filler]


def decode_records(
    raw: DataFrame,
    layout: Layout,
    encoding: str | Column = "ebcdic",
    keep: tuple[str, ...] = ("file", "record_no"),
    record_col: str = "record",
) -> DataFrame:
    """Decode ``raw[record_col]`` with ``layout``; ``keep`` columns lead the output.

    ``encoding`` is a code page name, or a boolean column that is true for
    rows whose text is EBCDIC code page 037 (others are read as Latin-1).
    """
    record = F.col(record_col)
    return raw.select(*[F.col(c) for c in keep], *layout_columns(layout, record, encoding))


def trim_counted(array: Column, count: Column, slots: int) -> Column:
    """The first ``count`` entries of a fixed-size array.

    A count above the number of slots keeps them all, zero gives an empty
    array and a null count gives null.
    """
    return F.when(count.isNotNull(), F.slice(array, F.lit(1), F.least(count, F.lit(slots))))


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns``, evaluated once per row behind a one-row generator.

    Catalyst pushes a filter below the projection that defines the columns it
    tests, substituting their full expressions, and filters get no common
    subexpression elimination.  A generator is a boundary filters on its
    output cannot cross, so derived values that read many fields are worked
    out once and filters test the finished values.
    """
    bundle = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(bundle)))
