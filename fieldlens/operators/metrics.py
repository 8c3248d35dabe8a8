"""Regression metrics and correlation matrices as aggregates."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rmse(label: str | Column, prediction: str | Column) -> Column:
    """Root mean squared error as an aggregate expression."""
    y = F.col(label) if isinstance(label, str) else label
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return F.sqrt(F.avg(F.pow(y - p, 2)))


def correlation_long(df: DataFrame, columns: list[str], names: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, in long form.

    Rows with a missing value are left out. All products are summed together in
    one matrix, so hundreds of columns take no more passes than two.  The diagonal
    is 1; a constant column gives null off the diagonal, and so does an empty table.
    """
    names = names or columns
    complete = df.select(*[F.col(c).cast("double").alias(f"x{k}") for k, c in enumerate(columns)]).dropna()
    vectors = VectorAssembler(inputCols=complete.columns, outputCol="features").transform(complete).select("features")
    vectors.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        known = [] if vectors.isEmpty() else Correlation.corr(vectors, "features").first()[0].toArray().tolist()
    finally:
        vectors.unpersist()
    cells = []
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            value = 1.0 if i == j else known[i][j] if known else math.nan
            cells.append((a, b, None if math.isnan(value) else max(-1.0, min(1.0, value))))
    return df.sparkSession.createDataFrame(cells, "feature_a string, feature_b string, corr double")
