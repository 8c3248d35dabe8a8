"""Physical plans: no Python evaluation, pruned scans, pushed filters."""

from __future__ import annotations

import inspect

import pytest

from fieldlens import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
BATCH_JOBS = [
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
    and name not in ("flight_delay_forest", "flight_delay_predictions", "flight_forest_importances", "flight_elastic_net",
                     "flight_delay_scoring", "flight_model_selection")
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plan(spark, sf_tiny, name):
    plan = _plan(getattr(jobs, name)(spark, sf_tiny))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_clean_reads_only_needed_columns(spark, sf_tiny):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = _plan(jobs.flights_clean(spark, sf_tiny))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    schema = plan.split("ReadSchema: struct<")[1].split(">")[0]
    columns = {field.split(":")[0] for field in schema.split(",")}
    assert columns == {"record_id", "Month", "DayOfWeek", "CRSDepTime", "UniqueCarrier", "CRSElapsedTime",
                       "ArrDelay", "Distance", "TaxiOut", "Cancelled"}


def test_release_filter_reaches_the_scan(spark, sf_tiny):
    import datetime as dt

    from fieldlens.plans import panel
    from fieldlens.sources.tables import read_table

    df = panel.as_of_release(read_table(spark, sf_tiny, "country_days"), dt.datetime(2021, 1, 1))
    pushed = _plan(df).split("PushedFilters: [")[1].split("]")[0]
    assert "LessThanOrEqual(release_ts" in pushed


def test_file_filter_reaches_the_scan(spark, sf_tiny):
    from fieldlens.plans import flights
    from fieldlens.sources.tables import read_table

    df = flights.load_flight_records(read_table(spark, sf_tiny, "flight_records"), ["2003.csv"])
    assert "In(source_file, [2003.csv])" in _plan(df) or "EqualTo(source_file,2003.csv)" in _plan(df)


def test_snapshot_day_reaches_the_scan(spark, sf_tiny):
    assert "EqualTo(date,2021-03-01)" in _plan(jobs.region_snapshot(spark, sf_tiny, day="2021-03-01"))
