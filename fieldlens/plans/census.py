"""County census shares: clamped values, shade classes and histograms.

Each county carries a stored map ordinal (``position``); values are joined
to map shapes by it, never by scan order.  A share is clamped to a range,
then put in one of 100 equal-width classes over the observed range of the
clamped values, and optionally given the shade label of its class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.functions.scale import clamp, colour_ramp, equal_width_bin, label_for_class
from fieldlens.operators.histogram import equal_width_histogram, with_bounds

# The four census shares, in table order.
SHARES = ["white", "black", "hispanic", "asian"]
CLASSES = 100
# Darkest shade of each share's colour ramp (ramps start at white).
SHARE_COLOURS = {"white": "#006400", "black": "#000000", "hispanic": "#FF8C00", "asian": "#9400D3"}


def shade_labels(measure: str) -> list[str]:
    """The 100 shades from white to the share's colour, for ``choropleth_classes``."""
    return colour_ramp("#FFFFFF", SHARE_COLOURS[_check(measure)], CLASSES)


def _check(measure: str) -> str:
    if measure not in SHARES:
        raise ValueError(f"unknown measure {measure!r}; choose one of {SHARES}")
    return measure


def choropleth_classes(
    counties: DataFrame,
    measure: str = "white",
    lo: float = 0.0,
    hi: float = 100.0,
    labels: list[str] | None = None,
    class_range: tuple[float, float] | None = None,
) -> DataFrame:
    """Per county: value, clamped value, class 1..100 and optional shade label.

    Classes span the observed range of the clamped values, so the palette
    is fully used; pass ``class_range`` (for example the clamp bounds) to
    span a fixed range instead, as a legend drawn for that range expects.
    """
    _check(measure)
    if labels is not None and len(labels) != CLASSES:
        raise ValueError(f"expected {CLASSES} shade labels")
    clamped = counties.select(
        "position", "name", F.col(measure).alias("value"), clamp(measure, lo, hi).alias("clamped")
    )
    if class_range is None:
        scaled = with_bounds(clamped, clamped, "clamped")
    else:
        scaled = clamped.select("*", F.lit(float(class_range[0])).alias("_lo"), F.lit(float(class_range[1])).alias("_hi"))
    classed = scaled.select(
        "position", "name", "value", "clamped",
        equal_width_bin(F.col("clamped"), F.col("_lo"), F.col("_hi"), CLASSES).alias("class"),
    )
    return classed.withColumn("shade", label_for_class(F.col("class"), labels))


def classes_long(counties: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    """One row per (county, share) with value, clamped value and class.

    Each share is classed over its own clamped range; the ranges are a
    four-row aggregate joined back on the share name.
    """
    long = counties.select(
        "position",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in SHARES])).alias("s"),
    ).select("position", "s.measure", "s.value")
    clamped = long.withColumn("clamped", clamp("value", lo, hi))
    ranges = clamped.groupBy("measure").agg(F.min("clamped").alias("lo"), F.max("clamped").alias("hi"))
    joined = clamped.join(F.broadcast(ranges), "measure", "left")
    cls = equal_width_bin(F.col("clamped"), F.col("lo"), F.col("hi"), CLASSES)
    return joined.select("position", "measure", "value", "clamped", cls.alias("class"))


def share_histogram(counties: DataFrame, measure: str = "white", n: int = 30) -> DataFrame:
    """Equal-width histogram of one unclamped share."""
    _check(measure)
    return equal_width_histogram(counties, measure, n)


def join_to_shapes(shapes: DataFrame, classes: DataFrame) -> DataFrame:
    """Attach each county's class and shade to its map shape by the stored ordinal.

    Shapes without a county row keep null values; the ordinal is a stored
    key on both sides, never a scan position.
    """
    return shapes.join(classes.drop("name"), "position", "left")


def coloured_shapes(
    shapes: DataFrame, counties: DataFrame, measure: str = "white", lo: float = 0.0, hi: float = 100.0
) -> DataFrame:
    """Every map shape with its county's share, class and colour.

    Classes span all counties, also those without a shape; a shape without a
    county, or whose county has no value, stays uncoloured.
    """
    classes = choropleth_classes(counties, measure, lo, hi, shade_labels(measure))
    return join_to_shapes(shapes, classes).select("position", "name", "value", "class", "shade", "outline")
