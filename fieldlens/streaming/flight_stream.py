"""Streaming cleaning of yearly flight CSV files dropped into a folder.

Files are read under a fixed all-text schema with their header, cleaned
by the same column expressions as the batch job, and appended to a
Parquet table through the file sink, whose commit log makes every file
count exactly once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.plans.flights import CLEAN_COLUMNS, FLIGHT_FIELDS, clean_flights
from fieldlens.sources.tables import read_or_empty
from fieldlens.streaming.changelog import run_to_completion

CSV_SCHEMA = "record_id string, " + ", ".join(f"{c} string" for c in FLIGHT_FIELDS)

CLEAN_TYPES = {"CRSDepTime": "double", "UniqueCarrier": "string"}
CLEAN_SCHEMA = "record_id bigint, " + ", ".join(f"{c} {CLEAN_TYPES.get(c, 'int')}" for c in CLEAN_COLUMNS)


def read_flight_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """Raw flight rows from CSV files as they land (``record_id`` plus the 29 fields)."""
    reader = (
        spark.readStream.schema(CSV_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)  # fail on a file whose columns differ instead of reading by position
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.csv(landing)
    return raw.withColumn("record_id", F.col("record_id").try_cast("bigint"))


def start_cleaning(raw: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Clean each arriving file and append its rows to ``table``."""
    clean = clean_flights(raw)
    writer = clean.writeStream.format("parquet").option("path", table).outputMode("append")
    return run_to_completion(writer, checkpoint, available_now)


def cleaned_table(spark: SparkSession, table: str) -> DataFrame:
    """The appended rows, read through the sink's commit log."""
    return read_or_empty(spark, table, CLEAN_SCHEMA)
