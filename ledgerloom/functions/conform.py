"""Fitting caller text to fixed-size record fields, the way a COBOL MOVE does.

Writers receive every value as text.  Text fields keep their first n
characters and are padded with spaces.  Numeric text is trimmed, may carry a
leading or trailing minus sign, and must otherwise be digits with at most one
point; extra decimals are cut toward zero and integer digits beyond the
field's size are dropped from the left (the unrounded assignment of
``COMPUTE`` without ``ON SIZE ERROR``).  Text that is not a number gives null,
which callers treat as a rejected call.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign in front or behind (not both), digits with at most one point,
# at least one digit.
NUMBER_TEXT = r"^(-?([0-9]+(\.[0-9]*)?|\.[0-9]+)|([0-9]+(\.[0-9]*)?|\.[0-9]+)-)\z"


def fit_text(value: Column, width: int) -> Column:
    """First ``width`` characters, right-padded with spaces (null becomes spaces)."""
    return F.rpad(F.coalesce(value, F.lit("")), width, " ")


def number_is_valid(value: Column) -> Column:
    return F.trim(value).rlike(NUMBER_TEXT)


def fit_number(value: Column, int_digits: int, scale: int = 0, signed: bool = True) -> Column:
    """Numeric text as ``decimal(int_digits + scale, scale)``, or null if not a number."""
    text = F.trim(value)
    valid = text.rlike(NUMBER_TEXT)
    negative = text.startswith("-") | text.endswith("-")
    body = F.translate(text, "-", "")
    has_point = F.instr(body, ".") > 0
    int_part = F.substring_index(body, ".", 1)
    frac_part = F.when(has_point, F.substring_index(body, ".", -1)).otherwise(F.lit(""))
    # Zero-fill on the left, then keep the low digits: high digits are dropped.
    kept_int = F.right(F.concat(F.lit("0" * int_digits), int_part), F.lit(int_digits))
    digits = kept_int
    if scale:
        digits = F.concat(kept_int, F.lit("."), F.rpad(F.substring(frac_part, 1, scale), scale, "0"))
    sign = F.when(negative & F.lit(signed), F.lit("-")).otherwise(F.lit(""))
    dtype = T.DecimalType(int_digits + scale, scale)
    return F.when(valid, F.concat(sign, digits).try_cast(dtype))


def fit_integer(value: Column, digits: int, signed: bool = False) -> Column:
    """Numeric text as a whole number of at most ``digits`` digits (bigint), or null."""
    return fit_number(value, digits, 0, signed).cast("bigint")
