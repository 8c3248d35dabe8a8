"""Streaming page-view totals: running per-project totals and hourly windows.

Log rows arrive as files in a landing folder under a fixed schema.  Each
micro-batch is parsed exactly like the batch parser; malformed lines go to
a quarantine (an exactly-once file sink) and never count.  Totals are kept
in the state store and written through the changelog sink, so a restart
resumes from the last committed batch: no file is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.functions.dates import instant_as_wall_clock
from fieldlens.plans.pagecounts import classify_lines, hour_of_dump_file
from fieldlens.sources.tables import read_or_empty
from fieldlens.streaming.changelog import changelog_writer, current_view, run_to_completion

LOG_SCHEMA = "dump_file string, dump_hour timestamp_ntz, arrived_at timestamp_ntz, line string"
TOTAL_COLUMNS = ["lines", "requests", "bytes"]
TOTAL_TYPES = "lines bigint, requests bigint, bytes bigint"
QUARANTINE_SCHEMA = "dump_file string, arrived_at timestamp_ntz, line string, reason string"


def read_log_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Log rows from files as they land (Parquet, fixed schema, oldest files first)."""
    reader = spark.readStream.schema(LOG_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def read_raw_log_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Log rows from raw hourly text files (``pagecounts-YYYYMMDD-HH0000``) as they land.

    The file name gives the file and its hour; the file's modification time
    (as UTC wall-clock time) stands for its arrival.
    """
    reader = spark.readStream.format("text")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(landing).select(
        F.col("_metadata.file_name").alias("dump_file"),
        instant_as_wall_clock("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )
    return raw.select("dump_file", hour_of_dump_file(F.col("dump_file")).alias("dump_hour"), "arrived_at", "line")


def _totals(df: DataFrame, keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("num_requests").alias("requests"),
        F.sum("content_size").alias("bytes"),
    )


def start_quarantine(lines: DataFrame, path: str, checkpoint: str, available_now: bool = True, wait: bool = True):
    """Append malformed lines, with their reason, to a quarantine table."""
    bad = classify_lines(lines).where(F.col("problem").isNotNull()).select(
        "dump_file", "arrived_at", "line", F.col("problem").alias("reason")
    )
    writer = bad.writeStream.format("parquet").option("path", path).outputMode("append")
    return run_to_completion(writer, checkpoint, available_now, wait)


def start_project_totals(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep per-project lines, requests and bytes current in ``table``."""
    parsed = classify_lines(lines).where(F.col("problem").isNull())
    totals = _totals(parsed, ["project_name"])
    writer = totals.writeStream.outputMode("update").foreachBatch(changelog_writer(table))
    return run_to_completion(writer, checkpoint, available_now)


def start_hourly_windows(lines: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep per (hour window of dump_hour, project) totals current in ``table``.

    Windows are keyed by the hour the counts cover, so a file arriving any
    time later still updates its own hour.
    """
    parsed = classify_lines(lines).where(F.col("problem").isNull())
    windows = _totals(parsed, [F.window("dump_hour", "1 hour").alias("w"), "project_name"]).select(
        F.col("w.start").alias("window_start"), "project_name", *TOTAL_COLUMNS
    )
    writer = windows.writeStream.outputMode("update").foreachBatch(changelog_writer(table))
    return run_to_completion(writer, checkpoint, available_now)


def quarantine_table(spark: SparkSession, path: str) -> DataFrame:
    """Malformed lines set aside so far."""
    return read_or_empty(spark, path, QUARANTINE_SCHEMA)


def project_totals_table(spark: SparkSession, table: str) -> DataFrame:
    """Current per-project totals."""
    return current_view(spark, table, ["project_name"], TOTAL_COLUMNS, schema=f"project_name string, {TOTAL_TYPES}")


def hourly_windows_table(spark: SparkSession, table: str) -> DataFrame:
    """Current per-hour, per-project totals."""
    schema = f"window_start timestamp_ntz, project_name string, {TOTAL_TYPES}"
    return current_view(spark, table, ["window_start", "project_name"], TOTAL_COLUMNS, schema=schema)
