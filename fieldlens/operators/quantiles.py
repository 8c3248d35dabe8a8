"""Approximate quantiles with a bounded rank error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# percentile_approx keeps a Greenwald-Khanna summary whose rank error is at
# most n / accuracy; 10000 keeps it far inside a 1% rank bound.
DEFAULT_ACCURACY = 10000


def approx_quantiles(
    df: DataFrame,
    group: list[str],
    value: str,
    quantiles: dict[str, float],
    count_col: str | None = None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Per group, one column per named quantile of ``value`` (nulls ignored).

    Summaries are built per task and merged, so a hot group never has to
    fit in one task's memory as raw values.
    """
    names = list(quantiles)
    probs = [quantiles[n] for n in names]
    qs = F.percentile_approx(F.col(value), probs, accuracy).alias("_qs")
    aggs: list[Column] = [qs]
    if count_col:
        aggs.insert(0, F.count(F.col(value)).alias(count_col))
    out = df.groupBy(*group).agg(*aggs)
    cols = [F.col(c) for c in group]
    if count_col:
        cols.append(F.col(count_col))
    cols += [F.col("_qs")[i].alias(n) for i, n in enumerate(names)]
    return out.select(*cols)
