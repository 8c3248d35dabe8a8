"""Properties: expressions agree with plain-Python statements of their rules,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldlens.functions.casts import lenient_int
from fieldlens.functions.clock import hhmm_to_hour
from fieldlens.functions.logline import line_problem, split_fields
from fieldlens.plans import flights, pagecounts, panel

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def lenient_int_rule(text):
    if text is None or not re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *", text):
        return None
    body = text.strip(" ")
    sign = -1 if body.startswith("-") else 1
    digits = body.lstrip("+-").split(".")[0] or "0"
    value = sign * int(digits)
    return value if INT_MIN <= value <= INT_MAX else None


def split_rule(line):
    fields = line.split(" ")
    while len(fields) > 1 and fields[-1] == "":
        fields.pop()
    return fields


def problem_rule(line):
    fields = split_rule(line)
    if len(fields) < 4:
        return "too_few_fields"
    for f in fields[2:4]:
        if not re.fullmatch(r"[+-]?[0-9]+", f) or not LONG_MIN <= int(f) <= LONG_MAX:
            return "bad_number"
    return None


cells = st.one_of(
    st.text(alphabet=" +-.0123456789eNA\t", max_size=12),
    st.integers(min_value=-(10 ** 11), max_value=10 ** 11).map(str),
    st.from_regex(r" ?[+-]?[0-9]{0,11}(\.[0-9]{0,3})? ?", fullmatch=True),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(cells, min_size=1, max_size=60))
def test_lenient_int_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(lenient_int("v")).collect()]
    assert got == [lenient_int_rule(v) for v in values]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=9999), min_size=1, max_size=60))
def test_hour_matches_rule(spark, clocks):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(clocks)], "i int, v int")
    got = [r[0] for r in df.orderBy("i").select(hhmm_to_hour("v")).collect()]
    assert got == [float(((t // 100) * 60 + t % 100 + 30) // 60 % 24) for t in clocks]


words = st.text(alphabet="ab.:%_é", min_size=0, max_size=4)
numbers = st.one_of(st.integers(min_value=-(10 ** 20), max_value=10 ** 20).map(str), st.sampled_from(["1.0", "x", "+", "", "007"]))
lines = st.lists(st.one_of(words, numbers), min_size=0, max_size=6).map(" ".join)


@settings(max_examples=10, deadline=None)
@given(st.lists(lines, min_size=1, max_size=60))
def test_log_lines_match_rule(spark, texts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(texts)], "i int, v string")
    rows = df.orderBy("i").select(F.size(split_fields("v")), line_problem(split_fields("v"))).collect()
    assert [tuple(r) for r in rows] == [(len(split_rule(t)), problem_rule(t)) for t in texts]


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_ignore_partitioning(spark, sf_small):
    read = lambda name: spark.read.parquet(os.path.join(sf_small, f"{name}.parquet"))
    records, lines, rows = read("flight_records"), read("pagecount_lines"), read("country_days")
    assert _same(flights.clean_flights(records), flights.clean_flights(records.repartition(7)))
    assert _same(flights.clean_audit(records), flights.clean_audit(records.repartition(5, "Month")))
    assert _same(pagecounts.project_totals(pagecounts.parse_lines(lines)),
                 pagecounts.project_totals(pagecounts.parse_lines(lines.repartition(9))))
    assert _same(panel.prepare(rows), panel.prepare(rows.repartition(6)))


def bin_rule(x, lo, hi, n):
    import math

    if hi == lo:
        return (n + 1) // 2
    return min(n, max(1, math.ceil((x - lo) * n / (hi - lo) - 1e-7)))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.integers(min_value=-500, max_value=500).map(lambda v: v / 4), min_size=1, max_size=60),
       st.integers(min_value=1, max_value=50))
def test_bins_match_rule(spark, values, n):
    from fieldlens.functions.scale import equal_width_bin

    lo, hi = min(values), max(values)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = [r[0] for r in df.orderBy("i").select(equal_width_bin(F.col("v"), F.lit(lo), F.lit(hi), n)).collect()]
    assert got == [bin_rule(v, lo, hi, n) for v in values]
