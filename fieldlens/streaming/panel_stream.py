"""Streaming upsert of the country-by-day table from published rows.

Rows arrive late and out of order.  The keyed state holds, per
(iso_code, raw date), the maximum of (release_ts, 17 measures, continent,
location): the same rule as the batch merge of releases, and, being a
maximum, independent of arrival order.  No watermark is set, so late rows
are never dropped; the state is one row per key, the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.plans.panel import ALL_MEASURES, RAW_COLUMNS
from fieldlens.streaming.changelog import changelog_writer, current_view, run_to_completion

ROW_SCHEMA = (
    "iso_code string, continent string, location string, date string, "
    + ", ".join(f"{m} double" for m in ALL_MEASURES)
    + ", release_ts timestamp_ntz"
)
KEYS = ["iso_code", "date"]
ORDER = ["release_ts", *ALL_MEASURES, "continent", "location"]


def read_release_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Published rows from files as they land (Parquet, fixed schema)."""
    reader = spark.readStream.schema(ROW_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_upsert(rows: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Merge every arriving row into the keyed table."""
    best = rows.groupBy(*KEYS).agg(F.max(F.struct(*[F.col(c) for c in ORDER])).alias("_best"))
    flat = best.select(*KEYS, *[F.col("_best").getField(c).alias(c) for c in ORDER])
    writer = flat.writeStream.outputMode("update").foreachBatch(changelog_writer(table))
    return run_to_completion(writer, checkpoint, available_now)


def upserted_table(spark: SparkSession, table: str) -> DataFrame:
    """The keyed table's current rows, in the export's column order."""
    view = current_view(spark, table, KEYS, ORDER, schema=ROW_SCHEMA)
    return view.select(*RAW_COLUMNS)
