"""Keep one row per key: the largest under a lexicographic order.

``max(struct(order..., payload...))`` is associative, commutative and
idempotent, so it is computed as a partial aggregate before the shuffle,
gives the same answer whatever order batches are merged in, and merging a
batch twice changes nothing.  Struct comparison puts null below any value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: list[str], order: list[str], payload: list[str] | None = None) -> DataFrame:
    """Per key, the row whose ``order`` columns are largest (compared left to right).

    ``payload`` columns ride along and break remaining ties; the result has
    the key columns, then ``order`` and ``payload`` in the given order.
    """
    payload = [c for c in (payload or []) if c not in order and c not in keys]
    fields = order + payload
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best").getField(c).alias(c) for c in fields])
