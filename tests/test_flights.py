"""Flight loading, cleaning, audit and summaries."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fieldlens import jobs
from fieldlens.plans import flights

FIELDS = flights.FLIGHT_FIELDS


def _record(record_id, source="2003.csv", **values):
    """A made-up raw flight record: defaults form a clean, on-time flight."""
    row = {c: "NA" for c in FIELDS}
    row.update(Year="2003", Month="1", DayofMonth="5", DayOfWeek="7", CRSDepTime="1630",
               UniqueCarrier="AA", CRSElapsedTime="60", ArrDelay="3", Distance="300",
               TaxiOut="9", Cancelled="0", CancellationCode=None)
    row.update(values)
    return (record_id, source, *[row[c] for c in FIELDS])


def _records(spark, rows):
    schema = "record_id bigint, source_file string, " + ", ".join(f"{c} string" for c in FIELDS)
    return spark.createDataFrame(rows, schema)


def _header(record_id, source="2003.csv"):
    return (record_id, source, *FIELDS)


def test_cleaning_order_and_reasons(spark):
    rows = [
        _record(1),
        _header(2),
        _record(3, Cancelled="1"),
        _record(4, Cancelled="NA"),
        _record(5, ArrDelay="NA"),
        _record(6, UniqueCarrier="NA"),           # the text NA is an ordinary carrier
        _record(7, CancellationCode=None),        # null code costs nothing
        _record(8, TaxiOut=" 12. "),
        _record(9, Month="5d"),
        _record(10, Cancelled="0.00"),
        _record(11, CRSDepTime="2400"),
    ]
    records = _records(spark, rows)
    clean = {r["record_id"]: r for r in flights.clean_flights(records).collect()}
    assert sorted(clean) == [1, 6, 7, 8, 10, 11]
    assert clean[6]["UniqueCarrier"] == "NA"
    assert clean[8]["TaxiOut"] == 12
    assert clean[1]["CRSDepTime"] == 17.0 and clean[11]["CRSDepTime"] == 0.0
    reasons = {r["record_id"]: r["reason"] for r in flights.rejected_records(records).collect()}
    assert reasons == {2: "header", 3: "cancelled", 4: "cancelled", 5: "incomplete", 9: "incomplete"}
    audit = flights.clean_audit(records).collect()[0]
    assert (audit.total_rows, audit.header_rows, audit.cancelled_rows, audit.incomplete_rows, audit.clean_rows) == (11, 1, 2, 2, 6)


def test_clean_columns_and_types(spark, sf_tiny):
    clean = jobs.flights_clean(spark, sf_tiny)
    assert clean.columns == ["record_id", *flights.CLEAN_COLUMNS]
    types = dict(clean.dtypes)
    assert types["CRSDepTime"] == "double" and types["UniqueCarrier"] == "string"
    assert all(types[c] == "int" for c in flights.INTEGER_COLUMNS)


def test_audit_laws(spark, sf_small):
    audit = jobs.flight_clean_audit(spark, sf_small).collect()
    for r in audit:
        assert r.total_rows == r.header_rows + r.cancelled_rows + r.incomplete_rows + r.clean_rows
    assert sum(r.clean_rows for r in audit) == jobs.flights_clean(spark, sf_small).count()
    rejected = jobs.flight_rejected_records(spark, sf_small)
    total = spark.read.parquet(os.path.join(sf_small, "flight_records.parquet")).count()
    assert rejected.count() + jobs.flights_clean(spark, sf_small).count() == total


def test_file_list_rules(spark):
    records = _records(spark, [_record(1, "2003.csv"), _header(2, "2003.csv"), _record(3, "2004.csv")])
    assert [r.record_id for r in flights.load_flight_records(records, ["2003.csv"]).collect()] == [1]
    with pytest.raises(ValueError):
        flights.load_flight_records(records, [])


def test_flight_csv_round_trip(spark, sf_tiny, scratch):
    records = spark.read.parquet(os.path.join(sf_tiny, "flight_records.parquet"))
    names = ["2003.csv", "2004.csv"]
    for name in names:
        (records.where(F.col("source_file") == name).drop("source_file").coalesce(1)
         .write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(scratch, name)))
    loaded = flights.read_flight_files(spark, scratch, names)
    expected = flights.load_flight_records(records, names)
    assert loaded.columns == expected.columns
    assert loaded.exceptAll(expected).count() == 0 and expected.exceptAll(loaded).count() == 0


def _write_unnumbered(records, folder, names):
    for name in names:
        (records.where(F.col("source_file") == name).select(*FIELDS).coalesce(1)
         .write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, name)))


def test_archive_numbers_never_change(spark, scratch, monkeypatch):
    # two identical flights, a repeated header, an empty and a missing field
    rows = [_record(k, name, Year=str(k // 2)) for k in range(40) for name in ("2003.csv", "2004.csv")]
    rows += [_header(90, "2003.csv"), _record(91, "2003.csv", TailNum=""), _record(92, "2003.csv", TailNum=None)]
    records = _records(spark, rows)
    names = ["2003.csv", "2004.csv"]
    _write_unnumbered(records, scratch, names)
    table, other = os.path.join(scratch, "table"), os.path.join(scratch, "other")
    flights.import_flight_files(spark, scratch, ["2004.csv"], table)
    earlier = flights.read_flight_archive(spark, table).collect()
    flights.import_flight_files(spark, scratch, names, table)
    flights.import_flight_files(spark, scratch, names[::-1], table)      # nothing new
    archive = flights.read_flight_archive(spark, table)
    assert set(earlier) <= set(archive.collect())
    assert archive.select("record_id").distinct().count() == archive.count() == 82
    loaded = flights.load_flight_records(records).drop("record_id")
    assert archive.drop("record_id").exceptAll(loaded).isEmpty() and loaded.exceptAll(archive.drop("record_id")).isEmpty()
    # blocks of 200 bytes instead of whole files
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        flights.import_flight_files(spark, scratch, names[::-1], other)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert set(flights.read_flight_archive(spark, other).collect()) == set(archive.collect())
    assert set(flights.read_flight_files(spark, scratch, names).collect()) == set(archive.collect())


def test_file_numbers_differ_even_where_hashes_do_not(monkeypatch):
    monkeypatch.setattr(flights, "MOST_FILES", 8)
    first = flights.file_numbers(["a", "b", "c"], {})
    more = flights.file_numbers(["h", "g", "f", "e", "d"], first)
    assert sorted(more.values()) == list(range(8)) and first.items() <= more.items()


def test_duplicate_groups_are_disjoint(spark, sf_small):
    groups = jobs.flight_duplicate_groups(spark, sf_small).collect()
    seen = set()
    for g in groups:
        assert g.copies == len(g.record_ids) >= 2
        assert g.first_record_id == g.record_ids[0] == min(g.record_ids)
        assert not seen.intersection(g.record_ids)
        seen.update(g.record_ids)


def test_preview_is_first_rows(spark, sf_small):
    preview = [r.record_id for r in jobs.flight_preview(spark, sf_small).collect()]
    first = [r.record_id for r in jobs.flights_clean(spark, sf_small).orderBy("record_id").limit(3).collect()]
    assert preview == first


def test_quantiles_within_rank_error(spark, sf_small):
    clean = jobs.flights_clean(spark, sf_small).select("UniqueCarrier", "ArrDelay").toPandas()
    for r in jobs.flight_delay_quantiles_approx(spark, sf_small).collect():
        values = sorted(clean[clean.UniqueCarrier == r.carrier].ArrDelay)
        n = len(values)
        assert r.flights == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(k - q * n) <= 0.01 * n + 1 for k in ranks), (r.carrier, q, v)


def test_histogram_counts_sum_to_rows(spark, sf_small):
    hist = jobs.flight_arrdelay_histogram(spark, sf_small).collect()
    assert [h.bin for h in hist] == list(range(1, 31))
    assert sum(h["count"] for h in hist) == jobs.flights_clean(spark, sf_small).count()


def test_duplicates_respect_null_positions(spark):
    rows = [
        _record(1, TailNum=None, FlightNum="7"),
        _record(2, TailNum="7", FlightNum=None),       # same text, other position: not a copy
        _record(3, TailNum=None, FlightNum="7", source="2004.csv"),
        _record(4),
        _record(5),
        _record(6),
    ]
    groups = sorted((g.first_record_id, g.copies, list(g.record_ids))
                    for g in flights.duplicate_groups(_records(spark, rows)).collect())
    assert groups == [(1, 2, [1, 3]), (4, 3, [4, 5, 6])]


def test_duplicate_members_match_groups(spark, sf_small):
    records = spark.read.parquet(os.path.join(sf_small, "flight_records.parquet"))
    packed = flights.duplicate_groups(records).select("first_record_id", "copies", F.explode("record_ids").alias("record_id"))
    members = flights.duplicate_members(records)
    assert members.exceptAll(packed).count() == 0 and packed.exceptAll(members).count() == 0


def test_all_files_are_loaded_by_default(spark):
    records = _records(spark, [_record(1), _record(2, source="2009.csv")])
    assert {r.source_file for r in flights.load_flight_records(records).collect()} == {"2003.csv", "2009.csv"}
