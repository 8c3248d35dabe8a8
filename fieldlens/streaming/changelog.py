"""An exactly-once keyed table fed by a streaming aggregate.

A stateful aggregate in ``update`` mode emits, per micro-batch, the full
current value of every key the batch touched.  Each batch is written to
its own ``batch_id`` partition with dynamic partition overwrite, so when a
batch is replayed after a failure it rewrites the same rows instead of
adding them twice.  The current table is the latest emitted row per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldlens.operators.latest import latest_by_key
from fieldlens.sources.tables import read_or_empty

BATCH_COLUMN = "batch_id"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending one idempotent partition per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    return write


def current_view(
    spark: SparkSession, path: str, keys: list[str], columns: list[str], snapshot: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """The latest emitted row of every key: the table's current state.

    ``schema`` (of keys and columns) lets a table be read before its first batch.
    With ``snapshot`` (written by ``write_snapshot``), only batches after the
    snapshot's last batch are read from the log (partition pruning on
    ``batch_id``), so reading stays proportional to the table, not to the
    stream's age.
    """
    log = read_or_empty(spark, path, f"{schema}, {BATCH_COLUMN} bigint") if schema else spark.read.parquet(path)
    if snapshot:
        base = spark.read.parquet(snapshot)
        since = base.agg(F.max(BATCH_COLUMN)).scalar()
        log = log.where(F.col(BATCH_COLUMN) > since).unionByName(base)
    latest = latest_by_key(log, keys, [BATCH_COLUMN], columns)
    return latest.select(*keys, *[c for c in columns if c not in keys])


def write_snapshot(spark: SparkSession, path: str, keys: list[str], columns: list[str], snapshot: str,
                   previous: str | None = None) -> None:
    """Write the current state, tagged with the last batch it includes, as a new table."""
    log = spark.read.parquet(path)
    if previous:
        base = spark.read.parquet(previous)
        since = base.agg(F.max(BATCH_COLUMN)).scalar()
        log = log.where(F.col(BATCH_COLUMN) > since).unionByName(base)
    latest = latest_by_key(log, keys, [BATCH_COLUMN], columns)
    latest.select(*keys, *[c for c in columns if c not in keys], BATCH_COLUMN).write.mode("errorifexists").parquet(snapshot)


def run_to_completion(writer, checkpoint: str, available_now: bool = True, wait: bool = True):
    """Start a query; with ``available_now`` it processes what is available and stops.

    ``wait`` blocks until such a query has finished; pass ``False`` to run
    several queries side by side and await their handles.
    """
    query = writer.option("checkpointLocation", checkpoint)
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="10 seconds")
    handle = query.start()
    if available_now and wait:
        handle.awaitTermination()
    return handle
