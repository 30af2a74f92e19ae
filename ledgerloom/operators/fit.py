"""Fitting any table to the fields of a copybook, with a reason for every value that doesn't fit.

Columns bind to fields by name.  Text is padded with spaces, and numbers may be given as text.
A value can be ``too_long`` for its field, ``not_a_number`` where one is needed, or
``not_encodable``: it has a character that the code page lacks.  One bad value costs
its own record, never the job.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..copybook import Group, Item, Layout
from ..functions.codepage import is_encodable
from ..functions.conform import fit_number
from ..functions.fields import binary_bytes, display_bytes, packed_bytes, space_bytes, text_bytes

OVERFLOW_CHOICES = ("fail", "reject", "truncate")
DIGITS = r"^[0-9]+\z"


def more_digits(number: Column, digits: int) -> Column:
    """Whether a number's text has more than ``digits`` digits before the point, leading zeros aside."""
    return F.length(F.ltrim(F.translate(F.substring_index(number, ".", 1), "-", ""), F.lit("0"))) > digits


def fields_of(nodes: tuple, length: int, start: int = 0) -> Iterator[Item | int]:
    """The fields of a record in order, and the number of bytes wherever none lies between them."""
    at = start
    for node in nodes:
        if node.redefines:
            continue
        if node.occurs:
            raise ValueError(f"{node.name} repeats; a flat table has no columns for that")
        if node.offset > at:
            yield node.offset - at
        if isinstance(node, Group):
            yield from fields_of(node.children, node.size, node.offset)
        else:
            yield node.size if node.filler else node
        at = node.offset + node.size
    if start + length > at:
        yield start + length - at


def _fitted_text(item: Item, encoding: str) -> tuple[Column, dict[str, Column]]:
    text = F.coalesce(F.col(item.name).cast("string"), F.lit(""))
    known = is_encodable(text, encoding)
    problems = {"too_long": F.length(F.rtrim(text)) > item.size, "not_encodable": ~known}
    return text_bytes(F.when(known, text), item.size, encoding), problems


def _fitted_number(item: Item, encoding: str, numbers: str) -> tuple[Column, dict[str, Column]]:
    text = F.trim(F.col(item.name).cast("string"))
    known = F.coalesce(text.rlike(numbers), F.lit(False))
    whole_digits = item.digits - item.scale
    value = F.coalesce(F.when(known, fit_number(text, whole_digits, item.scale, item.signed)), F.lit(0))
    problems = {"too_long": known & more_digits(text, whole_digits), "not_a_number": ~known}
    if item.kind == "packed":
        return packed_bytes(value, item.size, item.scale, item.signed, item.name), problems
    if item.scale:
        value = (value * 10**item.scale).cast("decimal(38,0)")
    if item.kind == "display":
        return display_bytes(value, item.size, encoding, item.name), problems
    return binary_bytes(value, item.size, item.name), problems


def fit_records(
    table: DataFrame, layout: Layout, encoding: str = "ebcdic", on_overflow: str = "fail", numbers: str = DIGITS, keep: tuple[str, ...] = ()
) -> DataFrame:
    """``*keep, record, problems`` for every row of ``table``.

    ``problems`` are sorted ``column:reason`` texts.  A value that isn't a number or can't be encoded leaves
    ``record`` null.  ``on_overflow`` rules values that are too long: ``fail`` stops the job, ``reject``
    leaves ``record`` null too, ``truncate`` drops the end of a text or the high digits of a number.
    ``numbers`` is the pattern that the text of a number must have, surrounding spaces aside; null is none.
    """
    if on_overflow not in OVERFLOW_CHOICES:
        raise ValueError(f"on_overflow is one of {', '.join(OVERFLOW_CHOICES)}, not {on_overflow!r}")
    parts, found = [], {}
    for field in fields_of(layout.children, layout.length):
        if isinstance(field, int):
            parts.append(space_bytes(field, encoding))
            continue
        part, problems = _fitted_text(field, encoding) if field.kind == "text" else _fitted_number(field, encoding, numbers)
        parts.append(part)
        found |= {(field.name, reason): condition for reason, condition in problems.items()}
    reasons = lambda chosen: F.array_compact(F.array(*[F.when(c, F.lit(f"{name}:{reason}")) for (name, reason), c in sorted(found.items()) if chosen(reason)]))
    problems = F.array_sort(reasons(lambda _: True))
    refused = F.size(reasons(lambda reason: reason != "too_long" or on_overflow == "reject")) > 0
    record = F.when(~refused, F.concat(*parts))
    if on_overflow == "fail":
        too_long = reasons(lambda reason: reason == "too_long")
        record = F.when(F.size(too_long) > 0, F.raise_error(F.array_join(too_long, ", ")).cast("binary")).otherwise(record)
    return table.select(*keep, record.alias("record"), problems.alias("problems"))
