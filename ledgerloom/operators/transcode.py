"""Re-encoding the text of fixed-length records without touching binary fields.

A record mixes text (PIC X and display digits), which depends on the code
page, with packed and binary numbers, which do not.  ``transcode_records``
rebuilds each record from slices: runs of text bytes are re-encoded from the
source to the target code page, runs of binary bytes are copied unchanged.
Adjacent slices of the same kind are merged, so a record costs only a few
``substring`` calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..copybook import Item, Layout
from ..functions.codepage import recode_bytes


def _leaves(node, shift: int = 0):
    copies = node.occurs or 1
    for i in range(copies):
        base = shift + i * node.size
        if isinstance(node, Item):
            yield node.offset + base, node.size, node.kind in ("text", "display")
        else:
            for child in node.children:
                if not child.redefines:
                    yield from _leaves(child, base)


def byte_runs(layout: Layout, view: str | None = None) -> list[tuple[int, int, bool]]:
    """(offset, size, is_text) runs covering the whole record, merged by kind."""
    nodes = [n for n in layout.children if (n.name == view if view else not n.redefines)]
    leaves = sorted(x for n in nodes for x in _leaves(n))
    runs: list[list] = []
    pos = 0
    for off, size, text in leaves:
        if off > pos:
            runs.append([pos, off - pos, True])
        if runs and runs[-1][2] == text and runs[-1][0] + runs[-1][1] == off:
            runs[-1][1] += size
        else:
            runs.append([off, size, text])
        pos = off + size
    if pos < layout.length:
        runs.append([pos, layout.length - pos, True])
    merged: list[list] = []
    for run in runs:
        if merged and merged[-1][2] == run[2] and merged[-1][0] + merged[-1][1] == run[0]:
            merged[-1][1] += run[1]
        else:
            merged.append(run)
    return [tuple(r) for r in merged]


def transcode_bytes(record: Column, layout: Layout, source: str, target: str, view: str | None = None) -> Column:
    parts = []
    for off, size, text in byte_runs(layout, view):
        piece = F.substring(record, off + 1, size)
        parts.append(recode_bytes(piece, source, target) if text else piece)
    return F.concat(*parts)


def transcode_records(
    raw: DataFrame,
    layout: Layout,
    source: str = "ascii",
    target: str = "ebcdic",
    keep: tuple[str, ...] = ("file", "record_no"),
    view: str | None = None,
) -> DataFrame:
    """``(*keep, record)`` with text fields moved from ``source`` to ``target``."""
    return raw.select(*keep, transcode_bytes(F.col("record"), layout, source, target, view).alias("record"))
