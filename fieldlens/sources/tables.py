"""Access to the Parquet tables a job reads."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table; columns are pruned and filters pushed by Catalyst."""
    return spark.read.parquet(table_path(folder, name))


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet files at ``path`` (wildcards allowed), or no rows where nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
