"""Column expressions: lenient casts, hour rounding, log lines, dates, scales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from fieldlens.functions.casts import lenient_int
from fieldlens.functions.clock import hhmm_to_hour
from fieldlens.functions.dates import parse_iso_date
from fieldlens.functions.logline import line_problem, split_fields
from fieldlens.functions.scale import clamp, colour_stop, equal_width_bin, log_position


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_lenient_int_accepts_untidy_numbers(spark):
    values = [" 7 ", "-12.7", "12.", "+3", ".5", "0.00", "0005", "0012", "-.5", "2147483647.9"]
    assert _eval(spark, values, lenient_int) == [7, -12, 12, 3, 0, 0, 5, 12, 0, 2147483647]


def test_lenient_int_rejects_junk(spark):
    values = ["NA", "", "1e2", "NaN", "3000000000", "5d", "1.2.3", "n/a", "+", ".", None, "1 2", "\t7"]
    assert _eval(spark, values, lenient_int) == [None] * len(values)


def test_hour_rounding_examples(spark):
    values = [29, 30, 1629, 1630, 1633, 2329, 2330, 2400, 1290, 0, None]
    assert _eval(spark, values, hhmm_to_hour, "int") == [0.0, 1.0, 16.0, 17.0, 17.0, 23.0, 0.0, 0.0, 14.0, 0.0, None]


def test_split_fields_counts_empty_and_drops_trailing(spark):
    lines = ["en A 1 10", "en  A 1", "en A 1 10   ", "", "en A 1 10 extra", "  "]
    sizes = _eval(spark, lines, lambda c: F.size(split_fields(c)))
    assert sizes == [4, 4, 4, 1, 5, 1]


def test_line_problems(spark):
    lines = ["en A 1 10 extra", "en A 1", "en A x 10", "en A 1.0 10", "en A +1 -10", "",
             "en A 1 99999999999999999999", "de B 0 0"]
    problems = _eval(spark, lines, lambda c: line_problem(split_fields(c)))
    assert problems == [None, "too_few_fields", "bad_number", "bad_number", None, "too_few_fields", "bad_number", None]


def test_iso_dates_are_strict(spark):
    values = ["2020-01-01", "2020-1-05", "2021-02-30", "2020-01-01x", "", " 2020-01-01", None, "2024-02-29"]
    got = _eval(spark, values, parse_iso_date)
    assert got == [dt.date(2020, 1, 1), None, None, None, None, None, None, dt.date(2024, 2, 29)]


def test_clamp_keeps_nulls(spark):
    assert _eval(spark, [5.0, 50.0, 95.0, None], lambda c: clamp(c, 20.0, 80.0), "double") == [20.0, 50.0, 80.0, None]


def test_bins_close_on_the_right(spark):
    got = _eval(spark, [0.0, 5.0, 6.0, 10.0, None], lambda c: equal_width_bin(c, F.lit(0.0), F.lit(10.0), 2), "double")
    assert got == [1, 1, 2, 2, None]


def test_constant_range_goes_to_middle_bin(spark):
    assert _eval(spark, [3.0], lambda c: equal_width_bin(c, F.lit(3.0), F.lit(3.0), 30), "double") == [15]
    assert _eval(spark, [3.0], lambda c: equal_width_bin(c, F.lit(3.0), F.lit(3.0), 7), "double") == [4]


def test_log_position(spark):
    got = _eval(spark, [0.0, 1.0, 10.0, 100.0, None, -5.0],
                lambda c: log_position(c, F.lit(1.0), F.lit(100.0)), "double")
    assert got == [None, 0.0, 0.5, 1.0, None, None]
    stops = _eval(spark, [1.0, 10.0, 100.0], lambda c: colour_stop(log_position(c, F.lit(1.0), F.lit(100.0))), "double")
    assert stops == [0, 4, 9]
    assert _eval(spark, [7.0], lambda c: log_position(c, F.lit(7.0), F.lit(7.0)), "double") == [0.5]


def test_wall_clock_round_trip_ignores_session_zone(spark):
    from fieldlens.functions.dates import instant_as_wall_clock, wall_clock_as_instant

    values = [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 11, 2, 1, 30), dt.datetime(1999, 12, 31, 23, 59, 59)]
    df = spark.createDataFrame([(v,) for v in values], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = [r[0] for r in df.select(instant_as_wall_clock(wall_clock_as_instant("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == values
