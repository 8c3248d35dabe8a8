"""Command-line entry points over files the test writes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from fieldlens import cli
from fieldlens.plans import flights, panel


def test_flights_clean_and_delay_from_csv(spark, sf_tiny, scratch, capsys):
    records = spark.read.parquet(os.path.join(sf_tiny, "flight_records.parquet"))
    names = ["2003.csv", "2004.csv", "2005.csv"]
    for name in names:
        (records.where(F.col("source_file") == name).drop("source_file").coalesce(1)
         .write.option("header", True).csv(os.path.join(scratch, "in", name)))
    out = os.path.join(scratch, "clean")
    assert cli.main(["flights-clean", "--folder", os.path.join(scratch, "in"), "--files", *names,
                     "--output", out, "--rejected", os.path.join(scratch, "rejected")]) == 0
    cleaned = spark.read.parquet(out)
    assert cleaned.count() > 0 and "TaxiOut" in cleaned.columns
    model = os.path.join(scratch, "model")
    assert cli.main(["flight-delay", "--folder", os.path.join(scratch, "in"), "--files", *names, "--save-model", model]) == 0
    assert "mean_rmse" in capsys.readouterr().out
    scored = os.path.join(scratch, "scored")
    assert cli.main(["flight-score", "--model", model, "--folder", os.path.join(scratch, "in"), "--files", names[0],
                     "--output", scored]) == 0
    assert spark.read.parquet(scored).where("prediction IS NULL").count() == 0


def test_job_command_writes_output(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "hist")
    assert cli.main(["job", "waiting_histogram", "--tables", sf_tiny, "--output", out]) == 0
    assert spark.read.parquet(out).count() == 30


def test_panel_prepare_from_csv(spark, sf_tiny, scratch):
    from fieldlens import jobs

    rows = spark.read.parquet(os.path.join(sf_tiny, "country_days.parquet"))
    rows.coalesce(1).write.option("header", True).csv(os.path.join(scratch, "export"))
    out, rejected = os.path.join(scratch, "panel"), os.path.join(scratch, "bad_dates")
    assert cli.main(["panel-prepare", "--csv", os.path.join(scratch, "export"), "--output", out, "--rejected", rejected]) == 0
    prepared = spark.read.parquet(out)
    expected = jobs.panel_prepare(spark, sf_tiny)
    assert prepared.exceptAll(expected).count() == 0 and expected.exceptAll(prepared).count() == 0
    bad = spark.read.parquet(rejected).count()
    total = rows.count()
    assert bad < total


def test_snapshots_partitioned_by_date(spark, sf_tiny, scratch):
    from fieldlens import jobs
    from fieldlens.plans import regions

    snaps = jobs.region_snapshot_all_days(spark, sf_tiny)
    out = os.path.join(scratch, "snapshots")
    regions.write_snapshots_by_date(snaps, out)
    folders = [d for d in os.listdir(out) if d.startswith("date=")]
    assert len(folders) == snaps.select("date").distinct().count()
    assert spark.read.parquet(out).count() == snaps.count()


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert any(line.startswith("flights_clean ") for line in lines)
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_job_parameters(spark, sf_tiny, scratch):
    out = os.path.join(scratch, "rows")
    assert cli.main(["job", "panel_dashboard_data", "--tables", sf_tiny, "--output", out,
                     "--set", "measures=reproduction_rate", "--set", "continent=Asia"]) == 0
    got = spark.read.parquet(out)
    assert {tuple(r) for r in got.select("measure", "continent").distinct().collect()} == {("reproduction_rate", "Asia")}
    assert cli.main(["job", "waiting_histogram", "--tables", sf_tiny, "--output", f"{out}-7", "--set", "bins=7"]) == 0
    assert spark.read.parquet(f"{out}-7").count() == 7
    with pytest.raises(SystemExit):
        cli.main(["job", "waiting_histogram", "--tables", sf_tiny, "--set", "colour=red"])


def test_archive_correlations_and_merges_from_csv(spark, sf_tiny, scratch):
    records = spark.read.parquet(f"{sf_tiny}/flight_records.parquet")
    names = ["2003.csv", "2004.csv"]
    for name in names:
        rows = records.where(records["source_file"] == name).select(*flights.FLIGHT_FIELDS).coalesce(1)
        rows.write.option("header", True).csv(f"{scratch}/{name}")
    for files in (names[:1], names):
        assert cli.main(["flight-archive", "--folder", scratch, "--files", *files, "--table", f"{scratch}/archive"]) == 0
    archive = flights.read_flight_archive(spark, f"{scratch}/archive")
    assert archive.count() == archive.select("record_id").distinct().count() == flights.load_flight_records(records, names).count()
    assert cli.main(["flight-correlations", "--folder", scratch, "--files", *names, "--output", f"{scratch}/correlations"]) == 0
    assert spark.read.json(f"{scratch}/correlations").count() == 49

    days = spark.read.parquet(f"{sf_tiny}/country_days.parquet")
    days.coalesce(1).write.option("header", True).csv(f"{scratch}/export")
    for _ in range(2):
        assert cli.main(["panel-merge", "--csv", f"{scratch}/export", "--table", f"{scratch}/panel"]) == 0
    assert panel.read_release_table(spark, f"{scratch}/panel").count() == panel.upsert_all_releases(days).count()
