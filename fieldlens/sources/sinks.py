"""Writers for result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_json_new(df: DataFrame, path: str, files: int | None = 1) -> None:
    """Write JSON lines into a new folder; fails when ``path`` already exists.

    ``files`` coalesces small results into that many files (``None`` keeps
    the DataFrame's partitioning, for large results).
    """
    out = df.coalesce(files) if files else df
    out.write.mode("errorifexists").json(path)
