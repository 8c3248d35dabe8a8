"""Intermediate tables on storage that every executor sees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.session import shared_work_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Path of a fresh folder below the session's ``spark.checkpoint.dir``."""
    return shared_work_dir(spark, purpose)


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` once and read them back.

    What follows starts from the files, so a lost executor costs only its
    running tasks and nothing is computed twice.
    """
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_order(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort globally by ``keys`` and number the rows in ``position``.

    Positions ascend with the keys but leave gaps: the upper bits name the
    range partition and the lower 33 count inside it. Store the result before
    using positions, because a second evaluation may cut the ranges elsewhere.
    """
    return (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("position", F.monotonically_increasing_id())
    )
