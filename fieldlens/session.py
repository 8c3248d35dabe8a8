"""Session helpers that read, and never override, the caller's settings."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which every executor sees.

    A machine-local temporary folder would not survive the loss of the executor
    that wrote it. Only a single-process local session may leave the setting out.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        # all tasks share this machine, so any folder of its own will do
        base = tempfile.mkdtemp(prefix="fieldlens-")
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return base


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for intermediate files (stream checkpoints, staged inputs) below :func:`shared_dir`."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def build_session(app_name: str = "fieldlens", master: str | None = None) -> SparkSession:
    """Session for the command-line entry points (the library itself never builds one)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
