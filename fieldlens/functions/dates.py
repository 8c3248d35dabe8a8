"""Dates given as ISO text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldlens.functions.columns import as_column

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(col: str | Column) -> Column:
    """Strict ``yyyy-MM-dd`` calendar date; empty, malformed or impossible text gives null."""
    text = as_column(col)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def wall_clock_as_instant(col: str | Column) -> Column:
    """A zone-less timestamp as the instant with that wall-clock time in UTC.

    Event-time features such as watermarks need zone-aware timestamps.  The
    instant is built from the wall-clock fields in UTC, so no session time
    zone (or daylight-saving gap) is involved.
    """
    t = as_column(col)
    return F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.date_part(F.lit("SECOND"), t), F.lit("UTC")
    )


def instant_as_wall_clock(col: str | Column) -> Column:
    """The inverse of ``wall_clock_as_instant``."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(as_column(col)), _epoch())


def wall_clock_micros(col: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, exactly."""
    return F.unix_micros(wall_clock_as_instant(col))
