"""Country-by-day panel: preparation, releases and dashboard tables."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import re
import statistics

from pyspark.sql import functions as F

from fieldlens import jobs
from fieldlens.plans import panel

T0 = dt.datetime(2021, 1, 1, 9, 0)
T1 = dt.datetime(2021, 5, 1, 9, 0)


def _rows(spark, rows):
    """Made-up export rows: (iso, location, date text, release_ts, {measure: value})."""
    out = []
    for iso, location, date, ts, values in rows:
        measures = [values.get(m) for m in panel.ALL_MEASURES]
        out.append((iso, "Europe" if iso != "AGG" else None, location, date, *measures, ts))
    schema = ("iso_code string, continent string, location string, date string, "
              + ", ".join(f"{m} double" for m in panel.ALL_MEASURES) + ", release_ts timestamp_ntz")
    return spark.createDataFrame(out, schema)


def test_prepare_keeps_latest_release_and_fills_zero(spark):
    rows = _rows(spark, [
        ("AAA", "Aland", "2021-01-01", T0, {"total_cases_per_million": 1.0}),
        ("AAA", "Aland", "2021-01-01", T0 + dt.timedelta(days=3), {"total_cases_per_million": 2.0}),
        ("AAA", "Aland", "2021-01-02", T0, {"total_cases_per_million": 5.0}),
        ("AAA", "Aland", "2021-01-02", T0, {"total_cases_per_million": 5.0}),   # exact repeat
        ("AAA", "Aland", "2021-01-03", T0, {"total_cases_per_million": 1.0}),
        ("AAA", "Aland", "2021-01-03", T0, {"total_cases_per_million": None, "reproduction_rate": 9.0}),
        ("AAA", "Aland", "2021-02-30", T0, {}),                                   # impossible date
        ("AGG", "All", "2021-01-01", T0, {}),
    ])
    got = {(r.iso_code, r.date): r for r in panel.prepare(rows).collect()}
    assert sorted(got) == [("AAA", dt.date(2021, 1, 1)), ("AAA", dt.date(2021, 1, 2)),
                           ("AAA", dt.date(2021, 1, 3)), ("AGG", dt.date(2021, 1, 1))]
    assert got[("AAA", dt.date(2021, 1, 1))].total_cases_per_million == 2.0
    # tie on release: larger first measure wins, null lowest
    assert got[("AAA", dt.date(2021, 1, 3))].total_cases_per_million == 1.0
    agg = got[("AGG", dt.date(2021, 1, 1))]
    assert agg.continent is None and agg.reproduction_rate == 0.0


def test_as_of_laws(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/country_days.parquet")
    latest = rows.agg(F.max("release_ts")).collect()[0][0]
    full = panel.prepare(rows)
    assert panel.as_of_release(rows, latest).exceptAll(full).count() == 0
    early = panel.as_of_release(rows, dt.datetime(2021, 1, 1)).count()
    late = panel.as_of_release(rows, dt.datetime(2022, 1, 1)).count()
    assert early <= late <= full.count()


def test_release_merge_is_idempotent_and_order_free(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/country_days.parquet")
    day = F.to_date("release_ts")
    first = rows.where(day < "2021-06-01")
    second = rows.where(day >= "2021-06-01")
    stepwise = panel.merge_releases(panel.merge_releases(first.limit(0), first), second)
    again = panel.merge_releases(stepwise, second)
    reverse = panel.merge_releases(panel.merge_releases(second.limit(0), second), first)
    full = panel.upsert_all_releases(rows)
    for table in (stepwise, again, reverse):
        assert table.exceptAll(full).count() == 0 and full.exceptAll(table).count() == 0


def test_median_day_of_rows(spark):
    rows = _rows(spark, [("AAA", "Aland", "2020-01-01", T0, {}), ("BBB", "Bor", "2020-01-04", T0, {})])
    bounds = panel.date_bounds(panel.prepare(rows)).collect()[0]
    assert bounds.median_day == dt.date(2020, 1, 2)
    assert (bounds.first_day, bounds.last_day) == (dt.date(2020, 1, 1), dt.date(2020, 1, 4))


def test_compare_entities_same_name_twice(spark, sf_small):
    prepared = jobs.panel_prepare(spark, sf_small)
    name = prepared.select("location").first()[0]
    once = panel.compare_entities(prepared, "reproduction_rate", name, name).count()
    assert once == prepared.where(F.col("location") == name).count()
    assert panel.compare_entities(prepared, "reproduction_rate", name, "No Such Place").count() == once


def test_revision_report_changed_flag(spark):
    rows = _rows(spark, [
        ("AAA", "Aland", "2021-01-01", T0, {"new_cases": 1.0}),
        ("AAA", "Aland", "2021-01-01", T0 + dt.timedelta(days=1), {"new_cases": 1.0}),
        ("AAA", "Aland", "2021-01-02", T0, {"new_cases": 1.0}),
        ("AAA", "Aland", "2021-01-02", T0 + dt.timedelta(days=1), {"new_cases": None}),
        ("AAA", "Aland", "2021-01-03", T0, {}),
        ("AAA", "Aland", "2021-01-03", T0, {}),
    ])
    got = {r.date: (r.releases, r.rows, r.changed) for r in panel.revision_report(rows).collect()}
    assert got == {"2021-01-01": (2, 2, False), "2021-01-02": (2, 2, True)}


def test_late_publications(spark):
    rows = _rows(spark, [
        ("AAA", "Aland", "2021-01-01", dt.datetime(2021, 1, 8, 0, 0), {}),
        ("AAA", "Aland", "2021-01-02", dt.datetime(2021, 1, 8, 23, 59), {}),
        ("AAA", "Aland", "bad", dt.datetime(2022, 1, 1), {}),
    ])
    got = [(r.date, r.days_late) for r in panel.late_publications(rows, 7).collect()]
    assert got == [(dt.date(2021, 1, 1), 7)]


def test_latest_value_skips_unreported_days(spark):
    rows = _rows(spark, [
        ("AAA", "Old name", "2021-01-01", T0, {"reproduction_rate": 1.5}),
        ("AAA", "New name", "2021-01-05", T0, {}),
        ("BBB", "Bor", "2021-01-01", T0, {}),
    ])
    got = {r.iso_code: (r.location, r.last_date, r.value) for r in panel.latest_value_per_location(rows, "reproduction_rate").collect()}
    assert got == {"AAA": ("New name", dt.date(2021, 1, 1), 1.5), "BBB": ("Bor", None, None)}


def test_series_points_total(spark, sf_small):
    packed = jobs.panel_series_packed(spark, sf_small)
    total = packed.select(F.sum(F.size("points"))).collect()[0][0]
    assert total == jobs.panel_prepare(spark, sf_small).count()
    for r in packed.collect():
        dates = [p.date for p in r.points]
        assert dates == sorted(dates)


def _files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")}


def test_merging_releases_one_by_one(spark, sf_small, scratch):
    rows = spark.read.parquet(f"{sf_small}/country_days.parquet")
    day = F.to_date("release_ts")
    batches = [rows.where(day >= "2022-01-01"), rows.where(day < "2021-01-01"),     # a late release comes second
               rows.where((day >= "2021-01-01") & (day < "2022-01-01"))]
    table = f"{scratch}/releases"
    for batch in batches:
        panel.merge_release_into(spark, table, batch)
    merged = panel.read_release_table(spark, table).select(*panel.RAW_COLUMNS)
    full = panel.upsert_all_releases(rows)
    assert merged.exceptAll(full).count() == 0 and full.exceptAll(merged).count() == 0
    panel.merge_release_into(spark, table, batches[1])       # a batch applied again
    again = panel.read_release_table(spark, table).select(*panel.RAW_COLUMNS)
    assert again.exceptAll(full).count() == 0 and full.exceptAll(again).count() == 0


def test_a_release_of_one_day_touches_one_month(spark, scratch):
    table = f"{scratch}/releases"
    days = ["2021-01-31", "2021-02-01", "2021-02-02", "2021-03-01", "", "2021-02-30"]
    panel.merge_release_into(spark, table, _rows(spark, [("AAA", "Aland", d, T0, {"reproduction_rate": 1.0}) for d in days]))
    earlier = _files(table)
    panel.merge_release_into(spark, table, _rows(spark, [("AAA", "Aland", "2021-02-02", T1, {"reproduction_rate": 2.0})]))
    panel.merge_release_into(spark, table, _rows(spark, []))
    later = _files(table)
    assert earlier.items() <= later.items()
    assert {os.path.basename(os.path.dirname(os.path.dirname(f))) for f in later.keys() - earlier.keys()} == {"month=2021-02"}
    rates = {r.date: r.reproduction_rate for r in panel.read_release_table(spark, table).collect()}
    assert rates == {d: 2.0 if d == "2021-02-02" else 1.0 for d in days}


def test_continent_median_within_rank_error(spark, sf_small):
    prepared = jobs.panel_prepare(spark, sf_small).where(F.col("continent").isNotNull())
    pdf = prepared.select("continent", "date", panel.DEFAULT_MEASURE).toPandas()
    groups = {k: sorted(v) for k, v in pdf.groupby(["continent", "date"])[panel.DEFAULT_MEASURE]}
    rows = jobs.panel_median_by_continent_approx(spark, sf_small).collect()
    assert len(rows) == len(groups)
    for r in rows:
        values = groups[(r.continent, r.date)]
        n = len(values)
        assert r.locations == n
        ranks = [i + 1 for i, x in enumerate(values) if x == r.median]
        assert any(abs(k - 0.5 * n) <= 0.01 * n + 1 for k in ranks)


def test_dashboard_choices_apply_together(spark):
    rows = _rows(spark, [("AAA", "Aland", "2021-01-01", T0, {"reproduction_rate": 1.5}),
                         ("AAA", "Aland", "2021-01-02", T0, {}), ("AGG", "World", "2021-01-02", T0, {})])
    prepared = panel.prepare(rows)
    assert panel.dashboard_rows(prepared).count() == 7 * 3
    assert panel.dashboard_rows(prepared, continent="Europe").count() == 7 * 2
    assert panel.dashboard_rows(prepared, measures=[]).count() == 0
    got = panel.dashboard_rows(prepared, ["reproduction_rate"] * 2, ["Aland", "Aland", "Nowhere"], last_day="2021-01-01")
    assert [(r.date, r.measure, r.label, r.value) for r in got.collect()] == [
        (dt.date(2021, 1, 1), "reproduction_rate", "Reproduction Rate", 1.5)]


def _courses(countries=40, days=90):
    """Made-up courses with gaps; some are flat in their first half, and some end there."""
    draw = random.Random(5)
    courses = {}
    for c in range(countries):
        last = days // 2 if c % 7 == 0 else days
        courses[f"C{c:02}"] = {
            d: 3.3 if c % 5 == 0 and d < days // 2 else math.sin(d / 9 + c) + draw.random()
            for d in range(last) if draw.random() < 0.8
        }
    courses["FLAT"] = dict.fromkeys(range(days), 0.1)
    return courses


def _course_rows(spark, courses):
    first = dt.date(2021, 1, 1)
    return _rows(spark, [(iso, iso, str(first + dt.timedelta(days=d)), T0, {panel.DEFAULT_MEASURE: x})
                         for iso, course in courses.items() for d, x in course.items()])


def test_similar_countries_match_all_pairs(spark):
    courses = _courses()
    expected = []
    for a in courses:
        partners = []
        for b in courses:
            shared = sorted(courses[a].keys() & courses[b].keys())
            xs, ys = [courses[a][d] for d in shared], [courses[b][d] for d in shared]
            if a != b and len(shared) >= 30 and min(xs) < max(xs) and min(ys) < max(ys):
                partners.append((-round(statistics.correlation(xs, ys), 9), b, len(shared)))
        expected += [(a, rank, b, -r, n) for rank, (r, b, n) in enumerate(sorted(partners)[:5], 1)]
    got = panel.similar_countries(_course_rows(spark, courses)).collect()
    assert sorted((r[0], r[1], r[2], round(r[3], 9), r[4]) for r in got) == sorted(expected)


def test_sums_of_country_pairs_are_not_shuffled(spark):
    found = panel.similar_countries(_course_rows(spark, _courses(6, 40)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(iso_code#\d+, similar_iso_code#\d+", plan), plan
