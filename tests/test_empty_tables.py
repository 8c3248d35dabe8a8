"""Every job runs over empty tables; model fits refuse with a clear error."""

from __future__ import annotations

import inspect
import os

import pytest

from fieldlens import jobs

TABLES = ["flight_records", "pagecount_lines", "country_days", "map_features", "county_shares", "county_shapes", "geyser_waits"]
MODEL_JOBS = {"flight_delay_forest", "flight_delay_predictions", "flight_forest_importances", "flight_elastic_net",
              "flight_delay_scoring", "flight_model_selection"}
JOBS = [n for n, f in inspect.getmembers(jobs, inspect.isfunction) if not n.startswith("_") and f.__module__ == jobs.__name__]


@pytest.fixture(scope="module")
def empty_tables(spark, sf_tiny, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        spark.read.parquet(os.path.join(sf_tiny, f"{name}.parquet")).limit(0).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(spark, empty_tables, name):
    job = getattr(jobs, name)
    if name in MODEL_JOBS:
        with pytest.raises(ValueError, match="no rows to train on"):
            job(spark, empty_tables).collect()
        return
    rows = job(spark, empty_tables).collect()
    if name.endswith("histogram"):
        assert len(rows) == 30 and all(r["count"] == 0 for r in rows)
    elif name == "flight_feature_correlation_export":
        assert all(row["corr"] == (1.0 if row["feature_a"] == row["feature_b"] else None) for row in rows)
    elif name in ("pagecount_report", "panel_date_bounds"):
        assert all(not value for row in rows for value in row if isinstance(value, (int, float)))
    else:
        assert rows == [] or name in ("region_snapshot", "map_features_load")
