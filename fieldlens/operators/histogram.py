"""Equal-width histograms between the observed minimum and maximum."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fieldlens.functions.columns import as_column
from fieldlens.functions.scale import bin_lower, bin_upper, equal_width_bin

MAX_BINS = 50


def value_bounds(values: DataFrame, column: str) -> tuple[Column, Column]:
    """Scalar subqueries for the smallest and largest value of ``column``.

    Both read one aggregate, which Spark evaluates once and reuses; nothing
    is collected by the caller and the plan stays lazy.
    """
    bounds = values.select(
        F.struct(F.min(column).alias("lo"), F.max(column).alias("hi")).alias("b")
    ).scalar()
    return bounds.getField("lo"), bounds.getField("hi")


def with_bounds(df: DataFrame, values: DataFrame, column: str, lo: str = "_lo", hi: str = "_hi") -> DataFrame:
    """``df`` with the smallest and largest ``column`` of ``values`` as two columns.

    Projecting the scalar bounds once keeps per-row expressions that use
    them several times (bins, edges, scale positions) referring to plain
    columns; Catalyst keeps that projection separate instead of repeating
    the subquery inside each expression.
    """
    low, high = value_bounds(values, column)
    return df.select("*", low.alias(lo), high.alias(hi))


def equal_width_histogram(df: DataFrame, value: str | Column, n: int = 30) -> DataFrame:
    """Counts of the non-null values in ``n`` right-closed equal-width bins.

    Bin 1 also holds the minimum; when all values are equal they all go to
    bin ``ceil(n / 2)``; with no values every count is 0 and edges are null.  Every bin 1..n is returned, empty ones with count 0,
    with its ``lower`` and ``upper`` edge.  Counting is a partial aggregate on
    at most ``n`` keys, so the shuffle is tiny whatever the data size.
    """
    if not 1 <= n <= MAX_BINS:
        raise ValueError(f"n must be between 1 and {MAX_BINS}")
    values = df.select(as_column(value).alias("x")).where(F.col("x").isNotNull())
    if isinstance(values.schema["x"].dataType, IntegralType):
        # few distinct whole numbers: counted once, they give the bounds as well as the bins
        values = values.groupBy("x").agg(F.count(F.lit(1)).alias("rows"))
    else:
        values = values.select("x", F.lit(1).alias("rows"))
    values = values.select(F.col("x").cast("double").alias("x"), "rows")
    # naming the count keeps both uses of the table alike, so that Spark evaluates it once
    counted = F.when(F.col("rows") > 0, F.col("x"))
    bounds = values.select(F.struct(F.min(counted).alias("lo"), F.max(counted).alias("hi")).alias("b")).scalar()
    bounded = values.select("x", "rows", bounds.alias("b")).select("x", "rows", "b.lo", "b.hi")
    counts = bounded.groupBy(equal_width_bin(F.col("x"), F.col("lo"), F.col("hi"), n).alias("bin")).agg(F.sum("rows").alias("count"))
    # every bin, also an empty one, has a row; a join would repeat the bin test in both scans
    bins = values.sparkSession.range(1, n + 1).select(F.col("id").cast("int").alias("bin"), F.lit(0).cast("long").alias("count"))
    b, lo, hi = F.col("bin"), F.col("b.lo"), F.col("b.hi")
    return (
        counts.unionByName(bins).groupBy("bin").agg(F.sum("count").alias("count"))
        .coalesce(1).sortWithinPartitions("bin")
        .select("*", bounds.alias("b"))
        .select(b, bin_lower(b, lo, hi, n).alias("lower"), bin_upper(b, lo, hi, n).alias("upper"), "count")
    )
