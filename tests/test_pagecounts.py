"""Page-view log parsing, reports and rankings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldlens import jobs
from fieldlens.plans import pagecounts

HOUR = dt.datetime(2025, 3, 3, 0, 0)


def _lines(spark, lines, dump_file="pagecounts-20250303-000000"):
    """Made-up log lines, all in one hourly file."""
    rows = [(dump_file, HOUR, HOUR + dt.timedelta(hours=1, minutes=i), line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "dump_file string, dump_hour timestamp_ntz, arrived_at timestamp_ntz, line string")


def test_parse_keeps_well_formed_rows(spark):
    lines = _lines(spark, ["en A 1 10 extra", "en A 1", "en A x 10", "en.b B 2 20", "EN C 3 30", "de D 4 40", ""])
    parsed = pagecounts.parse_lines(lines).collect()
    assert [(r.project_name, r.page_title, r.num_requests, r.content_size) for r in parsed] == [
        ("en", "A", 1, 10), ("en.b", "B", 2, 20), ("EN", "C", 3, 30), ("de", "D", 4, 40)]
    bad = {r.line: r.reason for r in pagecounts.bad_lines(lines).collect()}
    assert bad == {"en A 1": "too_few_fields", "en A x 10": "bad_number", "": "too_few_fields"}


def test_strict_mode_fails_on_a_bad_line(spark):
    lines = _lines(spark, ["en A 1 10", "en A x 10"])
    with pytest.raises(Exception, match="malformed log line"):
        pagecounts.parse_lines(lines, strict=True).collect()
    assert pagecounts.parse_lines(_lines(spark, ["en A 1 10"]), strict=True).count() == 1


def test_prefix_is_case_sensitive(spark):
    lines = _lines(spark, ["en A 1 10", "en.b B 2 20", "EN C 3 30", "de D 4 40", "en A 1 10", "bad"])
    r = pagecounts.report(lines, "en").collect()[0]
    assert (r.lines, r.projects, r.prefix_bytes) == (6, 4, 40)
    assert pagecounts.report(lines, "fr").collect()[0].prefix_bytes is None


def test_top_pages_ties_and_ranks(spark):
    lines = _lines(spark, ["en B 1 50", "en A 1 50", "en A 2 50", "en.d Z 9 10", "de X 1 99"])
    top = pagecounts.top_pages(pagecounts.parse_lines(lines), "en", 3).collect()
    assert [(t["rank"], t.page_title, t.num_requests) for t in top] == [(1, "A", 2), (2, "A", 1), (3, "B", 1)]
    by_requests = pagecounts.top_pages(pagecounts.parse_lines(lines), "en", 1, "num_requests").collect()
    assert by_requests[0].page_title == "Z"


def test_report_laws(spark, sf_small):
    totals = jobs.pagecount_project_totals(spark, sf_small).agg(F.sum("lines"), F.sum("bytes")).collect()[0]
    parsed = jobs.pagecount_parse(spark, sf_small).agg(F.count(F.lit(1)), F.sum("content_size")).collect()[0]
    assert tuple(totals) == tuple(parsed)
    bad = jobs.pagecount_bad_lines(spark, sf_small).count()
    raw = spark.read.parquet(f"{sf_small}/pagecount_lines.parquet").count()
    assert parsed[0] + bad == raw
    dedup = jobs.pagecount_dedup_lines(spark, sf_small).agg(F.sum("copies")).collect()[0][0]
    assert dedup == raw


def test_approx_distinct_within_bound(spark, sf_small):
    parsed = jobs.pagecount_parse(spark, sf_small)
    exact = {r.project_name: r.n for r in parsed.groupBy("project_name").agg(F.count_distinct("page_title").alias("n")).collect()}
    for r in jobs.pagecount_approx_distinct_pages(spark, sf_small).collect():
        n = exact[r.project_name]
        if n < 100:
            assert r.distinct_titles == n
        else:
            assert abs(r.distinct_titles - n) <= 0.05 * n


def test_request_quantiles_within_rank_error(spark, sf_small):
    pdf = jobs.pagecount_parse(spark, sf_small).select("project_name", "num_requests").toPandas()
    groups = {k: sorted(v) for k, v in pdf.groupby("project_name").num_requests}
    for r in jobs.pagecount_requests_quantiles_approx(spark, sf_small).collect():
        values = groups[r.project_name]
        n = len(values)
        assert r.lines == n and r.p50 <= r.p99
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks)


def test_read_raw_log_files(spark, scratch):
    path = f"{scratch}/pagecounts-20250303-050000"
    with open(path, "w") as f:
        f.write("en A 1 10\nde B 2 20\n")
    rows = pagecounts.read_log_files(spark, scratch).collect()
    assert {r.line for r in rows} == {"en A 1 10", "de B 2 20"}
    assert {r.dump_hour for r in rows} == {dt.datetime(2025, 3, 3, 5, 0)}
    assert {r.dump_file for r in rows} == {"pagecounts-20250303-050000"}


def test_write_parsed_and_quarantine(spark, scratch):
    lines = _lines(spark, ["en A 1 10", "en A x 10"])
    pagecounts.write_parsed_log(lines, f"{scratch}/parsed", f"{scratch}/quarantine")
    assert spark.read.parquet(f"{scratch}/parsed").count() == 1
    assert [r.log_day for r in spark.read.parquet(f"{scratch}/parsed").collect()] == [HOUR.date()]
    assert spark.read.parquet(f"{scratch}/quarantine").collect()[0].reason == "bad_number"


def test_strict_mode_fails_even_when_only_counting(spark):
    lines = _lines(spark, ["en A 1 10", "en A 1"])
    with pytest.raises(Exception, match="malformed log line"):
        pagecounts.parse_lines(lines, strict=True).count()
    with pytest.raises(Exception, match="malformed log line"):
        pagecounts.parse_lines(lines, strict=True).select("project_name").collect()


def test_daily_pages_count_repeated_deliveries_once(spark):
    first = _lines(spark, ["en A 1 10", "en A 2 10", "en A 2 10", "en B 5 1", "bad"])
    later = first.withColumn("arrived_at", F.col("arrived_at") + F.expr("interval 3 hours"))
    once, twice = pagecounts.daily_pages(first), pagecounts.daily_pages(first.unionAll(later))
    got = {r.page_title: r for r in once.collect()}
    assert got.keys() == {"A", "B"} and got["A"].requests == 3 and got["A"].bytes == 20
    assert got["A"].hourly == [3] + [0] * 23 and got["A"].day == HOUR.date()
    assert sorted(once.collect()) == sorted(twice.collect())


def test_rising_pages_need_the_day_before(spark):
    days = [dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2025, 3, 4)]
    rows = [(days[0], "en", "A", 5), (days[0], "en", "B", 5), (days[1], "en", "A", 7), (days[1], "en", "B", 5),
            (days[1], "en", "C", 2), (days[2], "en", "A", 90)]
    daily = spark.createDataFrame(rows, "day date, project_name string, page_title string, requests bigint")
    got = [tuple(r) for r in pagecounts.rising_pages(daily).orderBy("rank").collect()]
    assert got == [(days[1], "en", 1, "A", 7, 5, 2), (days[1], "en", 2, "C", 2, 0, 2)]


def test_spellings_of_a_title_meet(spark):
    # made-up titles: logged, canonical
    titles = {"K%C4%81": "K\u0101", "K%c4%81": "K\u0101", "K\u0101": "K\u0101", "a%20b": "a_b", "a_b": "a_b", "%2541": "%41", "50%": "50%",
              "%zz%4": "%zz%4", "a+b": "a+b", "%C4": "%C4", "%C4%20x": "%C4%20x", "%ED%A0%80": "%ED%A0%80", "%EF%BF%BD": "\ufffd", "%%41": "%A", "": ""}
    df = spark.createDataFrame(list(titles.items()), "logged string, canonical string")
    got = {r.logged: r.title for r in df.select("logged", pagecounts.canonical_title(F.col("logged")).alias("title")).collect()}
    assert got == titles
