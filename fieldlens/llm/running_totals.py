"""Prefix sums over a stored global order without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_start(rows: DataFrame, value: str, by: str | None = None) -> DataFrame:
    """Add ``start``: the sum of ``value`` over all earlier rows (of the same ``by``).

    ``rows`` carry ``position`` from :func:`fieldlens.llm.storage.in_order`.
    Each range partition is summed on its own; only one total per partition
    goes into the ordered sum over all of them.
    """
    keys = ["part"] + ([by] if by else [])
    rows = rows.withColumn("part", F.shiftright("position", 33))
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("total"))
    earlier_parts = Window.partitionBy(*([by] if by else [])).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, F.coalesce(F.sum("total").over(earlier_parts), F.lit(0)).alias("before"))
    earlier_rows = Window.partitionBy(*keys).orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.sum(value).over(earlier_rows), F.lit(0))
    return (
        rows.withColumn("inside", inside)
        .join(totals, keys)
        .withColumn("start", F.col("before") + F.col("inside"))
        .drop("part", "before", "inside")
    )
