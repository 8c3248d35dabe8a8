"""Eruption sample: waiting-time histogram and quartiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlens.operators.histogram import equal_width_histogram
from fieldlens.operators.quantiles import approx_quantiles

MEASURES = ["eruption_min", "waiting_min"]


def waiting_histogram(waits: DataFrame, n: int = 30) -> DataFrame:
    """Equal-width histogram of the non-null waiting times."""
    return equal_width_histogram(waits, "waiting_min", n)


def quartiles(waits: DataFrame) -> DataFrame:
    """Approximate quartiles of eruption length and waiting time."""
    long = waits.select(
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("v")) for m in MEASURES])).alias("s")
    ).select("s.measure", "s.v")
    return approx_quantiles(long, ["measure"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75}, count_col="rows")
