"""Clock-time arithmetic on ``hhmm`` integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlens.functions.columns import as_column


def hhmm_to_hour(col: str | Column) -> Column:
    """Nearest whole hour (0 to 23, as a double) of an ``hhmm`` clock value.

    ``hh = t div 100`` and ``mm = t mod 100``; the hour is
    ``floor((60*hh + mm + 30) / 60) mod 24``.  Minute 30 rounds up, so 1630
    gives 17 and 2330 wraps to 0.  Minutes are not validated (1290 gives 14).
    Null input gives null.
    """
    t = as_column(col).cast("bigint")
    hh = F.floor(t / F.lit(100))
    mm = t - hh * 100
    minutes = hh * 60 + mm + 30
    return F.pmod(F.floor(minutes / F.lit(60)), F.lit(24)).cast("double")
