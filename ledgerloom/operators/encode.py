"""Typed columns back to fixed-length records.

``encode_records`` is the inverse of ``decode_records``: for every row it
concatenates the bytes of each field of a layout, in layout order, into one
binary ``record``.  Text is cut or space-padded to its width and written in the
code page; packed, display and binary numbers are written in their storage
format; ``FILLER`` and missing array slots become spaces.  A null number fails
the job rather than writing bytes that would read back as something else.

A layout with ``REDEFINES`` has several views of the same bytes, so the caller
names the ``view`` to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..copybook import Group, Item, Layout
from ..functions.fields import binary_bytes, display_bytes, packed_bytes, space_bytes, text_bytes


def _item_bytes(item: Item, value: Column, encoding: str, on_overflow: str) -> Column:
    if item.filler:
        return space_bytes(item.size, encoding)
    if item.kind == "text":
        return text_bytes(value, item.size, encoding)
    if item.kind == "packed":
        return packed_bytes(value, item.size, item.scale, item.signed, item.name, on_overflow)
    if item.kind == "display":
        return display_bytes(value, item.size, encoding, item.name, on_overflow)
    if item.kind == "binary":
        return binary_bytes(value, item.size, item.name, on_overflow)
    raise ValueError(f"unknown field kind {item.kind}")


def _element_bytes(node, value: Column, encoding: str, on_overflow: str) -> list[Column]:
    if isinstance(node, Item):
        return [_item_bytes(node, value, encoding, on_overflow)]
    parts: list[Column] = []
    pos = node.offset
    for child in node.children:
        if child.redefines:
            continue
        if child.offset > pos:
            parts.append(space_bytes(child.offset - pos, encoding))
        child_value = F.lit(None) if child.filler else value.getField(child.name)
        parts.extend(_node_bytes(child, child_value, encoding, on_overflow))
        pos = child.offset + child.size * (child.occurs or 1)
    if node.offset + node.size > pos:
        parts.append(space_bytes(node.offset + node.size - pos, encoding))
    return parts


def _node_bytes(node, value: Column, encoding: str, on_overflow: str) -> list[Column]:
    if not node.occurs:
        return _element_bytes(node, value, encoding, on_overflow)
    parts = []
    for i in range(node.occurs):
        element = F.get(value, i)
        encoded = F.concat(*_element_bytes(node, element, encoding, on_overflow))
        parts.append(F.when(element.isNull(), space_bytes(node.size, encoding)).otherwise(encoded))
    return parts


def record_bytes(
    layout: Layout,
    encoding: str = "ebcdic",
    view: str | None = None,
    source: Column | None = None,
    on_overflow: str = "raise",
) -> Column:
    """One binary column: the record of each row, ``layout.length`` bytes long.

    A number that doesn't fit its field fails the job; with ``on_overflow="truncate"``
    its high digits, or the sign an unsigned field can't hold, are dropped.

    Fields are taken from top-level columns named like the layout's items, or
    from the struct ``source`` when given.
    """
    redefining = [n for n in layout.children if n.redefines]
    if redefining and view is None:
        raise ValueError("this layout has REDEFINES views; name the view to write")
    parts: list[Column] = []
    pos = 0
    for node in layout.children:
        if redefining:
            if node.name != view:
                continue
        elif node.redefines:
            continue
        if node.offset > pos:
            parts.append(space_bytes(node.offset - pos, encoding))
        if node.filler:
            value = F.lit(None)
        elif source is not None:
            value = source.getField(node.name)
        elif redefining:
            if isinstance(node, Group):
                value = F.struct(*[F.col(c.name) for c in node.children if not c.filler])
            else:
                value = F.col(node.name)
        else:
            value = F.col(node.name)
        parts.extend(_node_bytes(node, value, encoding, on_overflow))
        pos = node.offset + node.size * (node.occurs or 1)
    if layout.length > pos:
        parts.append(space_bytes(layout.length - pos, encoding))
    return F.concat(*parts)


def encode_records(
    df: DataFrame,
    layout: Layout,
    encoding: str = "ebcdic",
    keep: tuple[str, ...] = ("file", "record_no"),
    view: str | None = None,
    on_overflow: str = "raise",
) -> DataFrame:
    """``(*keep, record)``: each row packed into one record of ``layout``."""
    return df.select(*[F.col(c) for c in keep], record_bytes(layout, encoding, view, on_overflow=on_overflow).alias("record"))
