"""Lenient text-to-number casts that keep ANSI mode on.

Raw CSV cells arrive as text with stray spaces, signs, trailing decimal
points and junk.  ``lenient_int`` accepts optional spaces, an optional sign
and digits with at most one decimal point, truncates toward zero, and gives
null for anything else or for values outside the 32-bit range.  The integer
part is taken from the text itself, so no floating-point rounding is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlens.functions.columns import as_column

# Accepted shape: spaces, optional sign, digits with at most one decimal point, spaces.
LENIENT_NUMBER_PATTERN = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *\z"
_INTEGER_PART_PATTERN = r"^ *([+-]?[0-9]*)"


def lenient_int(col: str | Column) -> Column:
    """Integer value of a text cell, or null when it is not a plain number.

    Text made only of spaces, signs and digits is what an ANSI ``try_cast``
    parses with exactly this rule, so only the rest (decimal points, junk)
    pays for the regular expressions.
    """
    text = as_column(col)
    plain = F.translate(text, " +-0123456789", "") == F.lit("")
    integer_part = F.regexp_extract(text, _INTEGER_PART_PATTERN, 1)
    # ".5" or "-.5" carry no integer digits: their truncated value is 0.
    no_digits = ~integer_part.rlike("[0-9]")
    truncated = F.when(no_digits, F.lit(0)).otherwise(integer_part.try_cast("int"))
    return F.when(plain, text.try_cast("int")).when(text.rlike(LENIENT_NUMBER_PATTERN), truncated)


def strict_long(col: str | Column) -> Column:
    """64-bit value of an optionally signed run of decimal digits, else null.

    Text of signs and digits only is parsed by an ANSI ``try_cast``, which
    accepts exactly one optional sign followed by digits within 64 bits.
    """
    text = as_column(col)
    return F.when(F.translate(text, "+-0123456789", "") == F.lit(""), text.try_cast("bigint"))
