"""Column expressions that read and write single COBOL fields.

Decoders take the raw record (binary) or its decoded text and return typed
values; every byte pattern that does not fit the field gives null instead of
an error, because record overlays read bytes of the wrong kind by design.
Encoders do the reverse and produce binary of exactly the field's size.
All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .codepage import text_to_bytes

# Sign nibbles of a packed decimal: C, A, E and F are positive, D and B
# negative.  Any other nibble, or a non-digit in a digit position, makes the
# field invalid.
NEGATIVE_SIGNS = ("B", "D")


def _slice(record: Column, offset: int, size: int) -> Column:
    return F.substring(record, offset + 1, size)


def text_value(text: Column, offset: int, size: int) -> Column:
    """PIC X: the characters of the field with trailing spaces removed."""
    return F.rtrim(_slice(text, offset, size))


def _with_point(digits: Column, width: int, scale: int) -> Column:
    if scale == 0:
        return digits
    return F.concat(F.substring(digits, 1, width - scale), F.lit("."), F.substring(digits, width - scale + 1, scale))


def packed_from_hex(hex_text: Column, size: int, dtype: T.DataType, scale: int) -> Column:
    """Packed decimal from the upper-case hex of its ``size`` bytes."""
    nibbles = 2 * size - 1
    valid = hex_text.rlike(f"^[0-9]{{{nibbles}}}[A-F]$")
    sign = F.when(F.substring(hex_text, 2 * size, 1).isin(*NEGATIVE_SIGNS), F.lit("-")).otherwise(F.lit(""))
    number = F.concat(sign, _with_point(F.substring(hex_text, 1, nibbles), nibbles, scale))
    return F.when(valid, number.try_cast(dtype))


def packed_value(record: Column, offset: int, size: int, dtype: T.DataType, scale: int = 0) -> Column:
    """COMP-3: two digits per byte, the last nibble the sign."""
    return packed_from_hex(F.hex(_slice(record, offset, size)), size, dtype, scale)


def display_value(text: Column, offset: int, size: int, dtype: T.DataType, scale: int = 0) -> Column:
    """PIC 9 display: one digit character per byte of decoded text; anything else gives null."""
    digits = _slice(text, offset, size)
    valid = digits.rlike(f"^[0-9]{{{size}}}$")
    return F.when(valid, _with_point(digits, size, scale).try_cast(dtype))


# Zone nibble of a display digit byte: F in EBCDIC (F0-F9), 3 in ASCII (30-39).
DIGIT_ZONE = {"ebcdic": "F", "ascii": "3"}


def display_from_bytes(raw: Column, size: int, zone: str, dtype: T.DataType, scale: int = 0) -> Column:
    """PIC 9 display digits straight from the field's bytes, for one code page's digit zone.

    One pattern check on the hex form; once it passes, every zone nibble is
    the same letter or digit, so the digits are the hex with zones removed
    (EBCDIC, zone F) or the bytes read as Latin-1 (ASCII, zone 3).
    """
    hex_text = F.hex(raw)
    valid = hex_text.rlike(f"^({zone}[0-9]){{{size}}}$")
    digits = F.translate(hex_text, zone, "") if zone == "F" else F.decode(raw, "ISO-8859-1")
    return F.when(valid, _with_point(digits, size, scale).try_cast(dtype))


def binary_value(record: Column, offset: int, size: int, dtype: T.DataType, scale: int = 0, signed: bool = False) -> Column:
    """COMP: a big-endian binary integer, unsigned unless ``signed``."""
    hex_text = F.hex(_slice(record, offset, size))
    unsigned = F.conv(hex_text, 16, 10).cast(T.DecimalType(38, 0))
    value = unsigned
    if signed:
        value = F.when(F.substring(hex_text, 1, 1) >= F.lit("8"), unsigned - F.lit(Decimal(2 ** (8 * size)))).otherwise(unsigned)
    if scale:
        value = value / F.lit(Decimal(10**scale))
    return value.try_cast(dtype)


def hex_upper(record: Column, offset: int, size: int) -> Column:
    return F.hex(_slice(record, offset, size))


# ---------------------------------------------------------------- writing ---


def text_bytes(value: Column, size: int, encoding: str) -> Column:
    """PIC X: first ``size`` characters, right-padded with spaces; null is spaces."""
    return text_to_bytes(F.rpad(F.coalesce(value.cast("string"), F.lit("")), size, " "), encoding)


def _require(value: Column, message: str) -> Column:
    return F.when(value.isNull(), F.raise_error(F.lit(message)))


def _fitting_digits(number: Column, width: int, on_overflow: str, name: str) -> Column:
    """The digits of a number's plain text, zero-filled on the left to ``width``.

    More digits than that fail the job, or lose the high ones with ``truncate``.
    """
    if on_overflow not in ("raise", "truncate"):
        raise ValueError(f"on_overflow is 'raise' or 'truncate', not {on_overflow!r}")
    digits = F.translate(number.cast("string"), "-.", "")
    kept = F.right(F.concat(F.lit("0" * width), digits), F.lit(width))
    if on_overflow == "truncate":
        return kept
    too_long = F.length(F.ltrim(digits, F.lit("0"))) > width
    return F.when(too_long, F.raise_error(F.concat(F.lit(f"{name} has {width} digits; this doesn't fit: "), number.cast("string")))).otherwise(kept)


def _unsigned(value: Column, on_overflow: str, name: str) -> Column:
    """``value`` for a field without a sign: negative numbers fail, or lose their sign with ``truncate``."""
    if on_overflow == "truncate":
        return F.abs(value)
    negative = F.raise_error(F.concat(F.lit(f"{name} has no sign; this doesn't fit: "), value.cast("string")))
    return F.when(value < 0, negative.cast("decimal(38,0)")).otherwise(value)


def packed_bytes(
    value: Column, size: int, scale: int = 0, signed: bool = True, name: str = "field", on_overflow: str = "raise"
) -> Column:
    """COMP-3 bytes of a number.  A null number fails the job.

    Signed fields get sign nibble C (zero or positive) or D (negative);
    unsigned ones F.  A number that doesn't fit fails the job too, unless
    ``on_overflow`` is ``truncate``: then high digits are dropped, as COBOL does.
    """
    nibbles = 2 * size - 1
    exact = value.cast(T.DecimalType(38, scale))
    digits = _fitting_digits(exact if signed else _unsigned(exact, on_overflow, name), nibbles, on_overflow, name)
    if signed:
        sign = F.when(value < 0, F.lit("D")).otherwise(F.lit("C"))
    else:
        sign = F.lit("F")
    packed = F.unhex(F.concat(digits, sign))
    return F.coalesce(packed, _require(value, f"null value for packed field {name}").cast("binary"))


def display_bytes(value: Column, size: int, encoding: str, name: str = "field", on_overflow: str = "raise") -> Column:
    """PIC 9 display digits of a non-negative integer, zero-filled on the left."""
    digits = _fitting_digits(_unsigned(value.cast(T.DecimalType(38, 0)), on_overflow, name), size, on_overflow, name)
    encoded = text_to_bytes(digits, encoding)
    return F.coalesce(encoded, _require(value, f"null value for display field {name}").cast("binary"))


def binary_bytes(value: Column, size: int, name: str = "field", on_overflow: str = "raise") -> Column:
    """COMP: ``size`` bytes, big-endian, of a non-negative integer."""
    whole = _unsigned(value.cast("bigint"), on_overflow, name).cast("bigint")
    hex_text = F.right(F.concat(F.lit("0" * 2 * size), F.hex(whole)), F.lit(2 * size))
    if on_overflow == "raise" and size < 8:
        too_large = F.raise_error(F.concat(F.lit(f"{name} has {size} bytes; this doesn't fit: "), value.cast("string")))
        hex_text = F.when(whole >= F.lit(1 << 8 * size), too_large).otherwise(hex_text)
    return F.coalesce(F.unhex(hex_text), _require(value, f"null value for binary field {name}").cast("binary"))


def space_bytes(size: int, encoding: str) -> Column:
    return text_to_bytes(F.lit(" " * size), encoding)
