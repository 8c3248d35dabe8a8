"""Clamping, equal-width classes and logarithmic colour positions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlens.functions.columns import as_column

# Tolerance subtracted before taking the ceiling, so that a value on an
# upper edge stays in the lower bin (right-closed bins, as R's hist uses).
EDGE_TOLERANCE = 1e-7


def clamp(col: str | Column, lo: float | Column, hi: float | Column) -> Column:
    """Hold a value within ``[lo, hi]``; null stays null (``greatest`` alone would skip it)."""
    c = as_column(col)
    low = lo if isinstance(lo, Column) else F.lit(lo)
    high = hi if isinstance(hi, Column) else F.lit(hi)
    return F.when(c.isNotNull(), F.least(F.greatest(c, low), high))


def equal_width_bin(col: str | Column, lo: Column, hi: Column, n: int) -> Column:
    """Right-closed bin number 1..n of a value over ``[lo, hi]``.

    The minimum falls in bin 1; a value on an inner edge goes to the lower
    bin.  When ``hi == lo`` every value is in bin ``ceil(n / 2)``.
    """
    x = as_column(col)
    raw = F.ceil((x - lo) * F.lit(n) / (hi - lo) - F.lit(EDGE_TOLERANCE))
    binned = F.least(F.lit(n), F.greatest(F.lit(1), raw))
    middle = F.lit((n + 1) // 2)
    return (
        F.when(x.isNull() | lo.isNull() | hi.isNull(), F.lit(None))
        .when(hi == lo, middle)
        .otherwise(binned)
        .cast("int")
    )


def bin_lower(bin_col: Column, lo: Column, hi: Column, n: int) -> Column:
    """Lower edge ``lo + (bin - 1)(hi - lo)/n`` of a bin."""
    return lo + (bin_col - 1) * (hi - lo) / F.lit(n)


def bin_upper(bin_col: Column, lo: Column, hi: Column, n: int) -> Column:
    """Upper edge ``lo + bin(hi - lo)/n`` of a bin."""
    return lo + bin_col * (hi - lo) / F.lit(n)


def log_position(col: str | Column, lo: Column, hi: Column) -> Column:
    """Place a positive value on a log scale between the positive ``lo`` and ``hi``.

    Null for null or non-positive values; 0.5 when ``lo == hi``.
    """
    v = as_column(col)
    span = F.log10(hi) - F.log10(lo)
    return (
        F.when(v.isNull() | (v <= 0), F.lit(None).cast("double"))
        .when(hi == lo, F.lit(0.5))
        .otherwise((F.log10(v) - F.log10(lo)) / span)
    )


def colour_stop(position: Column, stops: int = 10) -> Column:
    """Index of the colour stop at or below a position, for ``stops`` stops."""
    return F.floor(position * F.lit(stops - 1)).cast("int")


def label_for_class(class_col: Column, labels: list[str] | None) -> Column:
    """The class-th label (1-based), or null without labels or class."""
    if not labels:
        return F.lit(None).cast("string")
    return F.try_element_at(F.array(*[F.lit(s) for s in labels]), class_col)


def colour_ramp(start: str, end: str, n: int = 100) -> list[str]:
    """``n`` hex colours interpolated linearly in RGB from ``start`` to ``end``.

    Labels for ``label_for_class``: class 1 gets ``start``, class ``n`` gets
    ``end``.  Channels are rounded down.
    """
    def channels(hex_colour: str) -> list[int]:
        h = hex_colour.lstrip("#")
        return [int(h[i:i + 2], 16) for i in (0, 2, 4)]

    a, b = channels(start), channels(end)
    out = []
    for i in range(n):
        rgb = [x + (y - x) * i // max(1, n - 1) for x, y in zip(a, b)]
        out.append("#" + "".join(f"{v:02X}" for v in rgb))
    return out
