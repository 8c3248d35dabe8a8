"""Streaming jobs: restarts neither lose nor repeat input."""

from __future__ import annotations

import datetime as dt
import os

from fieldlens import jobs
from fieldlens.plans import flights, pagecounts, panel
from fieldlens.streaming import flight_stream, pagecount_stream, panel_stream

from tests.test_flights import _header, _record, _records

HOUR = dt.datetime(2025, 3, 3, 0, 0)


def _write_csv(records_df, folder):
    (records_df.drop("source_file").coalesce(1).write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))


def test_flight_stream_survives_restarts(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    batches = [
        [_record(1), _record(2, Cancelled="1"), _header(3)],
        [_record(4, source="2004.csv"), _record(5, source="2004.csv", ArrDelay="NA")],
        [_record(6, source="2005.csv", TaxiOut=" 7 ")],
    ]
    for i, rows in enumerate(batches):
        _write_csv(_records(spark, rows), os.path.join(landing, f"file{i}"))
        raw = flight_stream.read_flight_stream(spark, os.path.join(landing, "*", "*.csv"))
        flight_stream.start_cleaning(raw, table, ckpt)          # a fresh start each time
    raw = flight_stream.read_flight_stream(spark, os.path.join(landing, "*", "*.csv"))
    flight_stream.start_cleaning(raw, table, ckpt)              # nothing new: nothing added
    got = sorted(r.record_id for r in flight_stream.cleaned_table(spark, table).collect())
    assert got == [1, 4, 6]
    every = _records(spark, [r for rows in batches for r in rows])
    expected = flights.clean_flights(every)
    assert flight_stream.cleaned_table(spark, table).exceptAll(expected).count() == 0


def _log_file(spark, folder, lines, arrival):
    """A made-up delivery of log lines for one hourly file."""
    rows = [("pagecounts-20250303-000000" if i % 2 else "pagecounts-20250303-010000",
             HOUR + dt.timedelta(hours=i % 2), arrival, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "dump_file string, dump_hour timestamp_ntz, arrived_at timestamp_ntz, line string")
    df.coalesce(1).write.parquet(folder)
    return df


def test_pagecount_totals_across_restarts(spark, scratch):
    landing = os.path.join(scratch, "landing")
    table, windows = os.path.join(scratch, "totals"), os.path.join(scratch, "windows")
    deliveries = [
        ["en A 1 10", "de B 2 20", "en A 1", "en.b C 3 30"],
        ["en A 1 10", "de B 2 20"],                       # re-delivered lines count again
        ["fr D 4 40", "en A x 1", "en E 5 50"],
    ]
    frames = []
    for i, lines in enumerate(deliveries):
        frames.append(_log_file(spark, os.path.join(landing, f"d{i}"), lines, HOUR + dt.timedelta(days=i)))
        stream = pagecount_stream.read_log_stream(spark, os.path.join(landing, "*"))
        pagecount_stream.start_project_totals(stream, table, os.path.join(scratch, "ckpt-t"))
        pagecount_stream.start_hourly_windows(stream, windows, os.path.join(scratch, "ckpt-w"))
        pagecount_stream.start_quarantine(stream, os.path.join(scratch, "bad"), os.path.join(scratch, "ckpt-q"))
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    batch = pagecounts.project_totals(pagecounts.parse_lines(everything))
    got = pagecount_stream.project_totals_table(spark, table)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0
    hourly = pagecounts.hourly_project_totals(pagecounts.parse_lines(everything)).withColumnRenamed("dump_hour", "window_start")
    got_w = pagecount_stream.hourly_windows_table(spark, windows)
    assert got_w.exceptAll(hourly).count() == 0 and hourly.exceptAll(got_w).count() == 0
    assert spark.read.parquet(os.path.join(scratch, "bad")).count() == 2


def _release(spark, folder, rows):
    """Made-up published rows: (iso, date text, release_ts, new_cases)."""
    full = []
    for iso, date, ts, value in rows:
        measures = {m: None for m in panel.ALL_MEASURES}
        measures["new_cases"] = value
        full.append((iso, "Europe", iso.lower(), date, *[measures[m] for m in panel.ALL_MEASURES], ts))
    df = spark.createDataFrame(full, panel_stream.ROW_SCHEMA)
    df.coalesce(1).write.parquet(folder)
    return df


def test_panel_upsert_out_of_order(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "table", "ckpt"))
    t = dt.datetime(2021, 1, 10)
    parts = [
        [("AAA", "2021-01-01", t + dt.timedelta(days=5), 2.0), ("BBB", "2021-01-01", t, 1.0)],
        [("AAA", "2021-01-01", t, 9.0), ("AAA", "2021-13-01", t, 3.0)],        # older release arrives late
        [("BBB", "2021-01-01", t, 4.0), ("AAA", "2021-01-01", t + dt.timedelta(days=5), 2.0)],
    ]
    frames = []
    for i, rows in enumerate(parts):
        frames.append(_release(spark, os.path.join(landing, f"r{i}"), rows))
        stream = panel_stream.read_release_stream(spark, os.path.join(landing, "*"))
        panel_stream.start_upsert(stream, table, ckpt)
    got = {(r.iso_code, r.date): r.new_cases for r in panel_stream.upserted_table(spark, table).collect()}
    assert got == {("AAA", "2021-01-01"): 2.0, ("BBB", "2021-01-01"): 4.0, ("AAA", "2021-13-01"): 3.0}
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    batch = panel.upsert_all_releases(everything)
    assert panel_stream.upserted_table(spark, table).exceptAll(batch).count() == 0


def test_raw_text_log_stream(spark, scratch):
    landing = os.path.join(scratch, "raw")
    os.makedirs(landing)
    # made-up hourly log files
    with open(os.path.join(landing, "pagecounts-20250303-050000"), "w") as f:
        f.write("en A 1 10\nde B 2 20\nbroken\n")
    with open(os.path.join(landing, "pagecounts-20250303-060000"), "w") as f:
        f.write("en A 3 30\n")
    stream = pagecount_stream.read_raw_log_stream(spark, landing, files_per_batch=1)
    table = os.path.join(scratch, "windows")
    pagecount_stream.start_hourly_windows(stream, table, os.path.join(scratch, "ckpt"))
    got = {(r.window_start.hour, r.project_name): r.requests for r in pagecount_stream.hourly_windows_table(spark, table).collect()}
    assert got == {(5, "en"): 1, (5, "de"): 2, (6, "en"): 3}


def test_changelog_snapshot_keeps_the_view(spark, scratch):
    from fieldlens.streaming.changelog import changelog_writer, current_view, write_snapshot

    log = os.path.join(scratch, "log")
    write = changelog_writer(log)
    write(spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long"), 0)
    write(spark.createDataFrame([("a", 5)], "k string, v long"), 1)
    snap = os.path.join(scratch, "snap1")
    write_snapshot(spark, log, ["k"], ["v"], snap)
    write(spark.createDataFrame([("b", 7), ("c", 1)], "k string, v long"), 2)
    write(spark.createDataFrame([("b", 7), ("c", 1)], "k string, v long"), 2)   # a replayed batch
    full = {r.k: r.v for r in current_view(spark, log, ["k"], ["v"]).collect()}
    fast = {r.k: r.v for r in current_view(spark, log, ["k"], ["v"], snapshot=snap).collect()}
    assert full == fast == {"a": 5, "b": 7, "c": 1}
    snap2 = os.path.join(scratch, "snap2")
    write_snapshot(spark, log, ["k"], ["v"], snap2, previous=snap)
    assert {r.k: r.v for r in current_view(spark, log, ["k"], ["v"], snapshot=snap2).collect()} == full


def _hourly_file(spark, folder, rows):
    """Made-up log rows: (hour offset, line)."""
    data = [(f"pagecounts-20250303-{h:02d}0000", HOUR + dt.timedelta(hours=h), HOUR + dt.timedelta(days=1), line)
            for h, line in rows]
    spark.createDataFrame(data, pagecount_stream.LOG_SCHEMA).coalesce(1).write.parquet(folder)


def test_hourly_windows_count_rows_however_late(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, p) for p in ("landing", "windows", "ckpt"))
    batches = [
        [(10, "en A 1 10"), (20, "en A 1 10")],
        [(12, "en A 5 10")],     # 8 hours behind the latest hour seen: kept
        [(21, "de B 1 10")],     # moves the watermark on
        [(2, "en A 7 10")],      # 19 hours late
    ]
    for i, rows in enumerate(batches):
        _hourly_file(spark, os.path.join(landing, f"b{i}"), rows)
        stream = pagecount_stream.read_log_stream(spark, os.path.join(landing, "*"))
        pagecount_stream.start_hourly_windows(stream, table, ckpt)
    got = {(r.window_start.hour, r.project_name): r.requests for r in pagecount_stream.hourly_windows_table(spark, table).collect()}
    assert got == {(10, "en"): 1, (20, "en"): 1, (12, "en"): 5, (21, "de"): 1, (2, "en"): 7}


def test_tables_of_streams_without_files_are_empty(spark, scratch, sf_tiny):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    lines = pagecount_stream.read_log_stream(spark, landing)
    pagecount_stream.start_project_totals(lines, f"{scratch}/totals", f"{scratch}/c1")
    pagecount_stream.start_hourly_windows(lines, f"{scratch}/hours", f"{scratch}/c2")
    pagecount_stream.start_quarantine(lines, f"{scratch}/bad", f"{scratch}/c3")
    panel_stream.start_upsert(panel_stream.read_release_stream(spark, landing), f"{scratch}/panel", f"{scratch}/c4")
    flight_stream.start_cleaning(flight_stream.read_flight_stream(spark, landing), f"{scratch}/flights", f"{scratch}/c5")
    tables = [pagecount_stream.project_totals_table(spark, f"{scratch}/totals"), pagecount_stream.hourly_windows_table(spark, f"{scratch}/hours"),
              pagecount_stream.quarantine_table(spark, f"{scratch}/bad"), panel_stream.upserted_table(spark, f"{scratch}/panel"),
              flight_stream.cleaned_table(spark, f"{scratch}/flights")]
    assert [t.collect() for t in tables] == [[]] * 5
    assert tables[4].schema == jobs.flights_clean(spark, sf_tiny).schema
