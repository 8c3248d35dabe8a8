"""Top-k rows, globally and per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total ``order``, numbered 1..k.

    ``orderBy(...).limit(k)`` becomes a TakeOrderedAndProject: each task
    keeps its own k best rows and only those reach the final merge.  The
    rank is then numbered over at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group under a total ``order``.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so a hot group sends at most k rows per input task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
