"""Each job that has reference SQL returns exactly the rows DuckDB returns for it."""

from __future__ import annotations

import pytest

from actiscope.plans import anomaly_jobs, engagement_jobs, quality_jobs
from actiscope.plans.reference_sql import reference_sql, reference_sql_names
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables_dir

JOB_MODULES = [engagement_jobs, anomaly_jobs, quality_jobs]


def _job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name):
    folder = tables_dir("sf0.01")
    got = _job(name)(spark, folder).collect()
    want = duckdb_rows(reference_sql(name), folder)
    assert len(want) > 0
    assert_same_rows(got, want, name)


def test_report_is_ordered_newest_first(spark):
    rows = engagement_jobs.monthly_activity_summary(spark, tables_dir("sf0.01")).collect()
    months = [r.year_month for r in rows]
    non_null = [m for m in months if m is not None]
    assert non_null == sorted(non_null, reverse=True)
    if None in months:
        assert months[0] is None
