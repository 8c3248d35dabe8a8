"""Every job with expected-result SQL returns exactly the rows the SQL returns,
on the regular tables and on the small tables full of nulls and repeats."""

from __future__ import annotations

import os

import pytest

from fieldlens import jobs
from fieldlens.plans import expected_sql

from tests.compare import assert_same_rows
from tests.conftest import data_root


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_sql.available())
def test_job_matches_expected_sql(spark, name, tables):
    folder = os.path.join(data_root(), tables)
    job = getattr(jobs, name)
    assert_same_rows(job(spark, folder), folder, expected_sql.load(name))
