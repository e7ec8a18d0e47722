"""Publishing findings once, and the resumable month-by-month backfill."""

from __future__ import annotations

import datetime as dt
import tempfile

from actiscope.operators import engagement
from actiscope.operators.anomalies import detect_anomalies
from actiscope.plans.backfill import MonthlyBackfill, never_seen, with_return
from actiscope.plans.publish import FINDINGS_DATASET, publish_findings
from actiscope.sources.tables import read_table
from tests.conftest import tables_dir

RUN = dt.datetime(2024, 6, 22, 9, 5)


def test_clean_table_publishes_nothing(spark, store):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), 1.0)] * 30, "ts timestamp_ntz, x double")
    alert, findings = publish_findings(detect_anomalies(df, "ts", as_of="2024-06-22"), "orders", RUN, store)
    assert alert.count() == 0 and findings.count() == 0
    assert not store.folder_exists(store.path(FINDINGS_DATASET))


def test_findings_are_written_once_and_alerted(spark, store):
    days = [dt.datetime(2024, 1, 1)] * 30 + [dt.datetime(1990, 1, 1)]
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1), d) for d in days], "ts timestamp_ntz, d timestamp_ntz")
    findings = detect_anomalies(df, "ts", as_of="2024-06-22")
    for _ in range(2):
        alert, stored = publish_findings(findings, "orders", RUN, store)
    assert [tuple(r) for r in alert.collect()] == [
        ("ORDERS_ANOMALIES_2024_06_22_0905", "Anomalies Found: ORDERS_ANOMALIES_2024_06_22_0905")
    ]
    assert spark.table("ORDERS_ANOMALIES_2024_06_22_0905").count() == stored.count() == 1


def test_backfill_resumes_to_the_same_report(spark):
    log = read_table(spark, tables_dir("sf0.001"), "activity_log")
    state = tempfile.mkdtemp(prefix="backfill-")
    MonthlyBackfill(log, state).run(stop_after=3)
    resumed = MonthlyBackfill(log, state)
    resumed.run()
    assert resumed.report().collect() == engagement.monthly_activity_summary(log).collect()


def test_months_added_after_a_finished_backfill_are_reported(spark):
    log = read_table(spark, tables_dir("sf0.001"), "activity_log")
    state = tempfile.mkdtemp(prefix="backfill-")
    last = log.agg({"activity_timestamp": "max"}).first()[0].replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    recent = log.where(log["activity_timestamp"] >= dt.datetime(2024, 3, 1))
    MonthlyBackfill(recent.where(recent["activity_timestamp"] < last), state).run()
    job = MonthlyBackfill(recent, state)
    job.run()
    assert job.report().collect() == engagement.monthly_activity_summary(recent).collect()


def test_backfill_joins_users_without_broadcasting_them(spark):
    some = spark.createDataFrame([("a",), ("b",), (None,)], "user_id string")
    other = spark.createDataFrame([("b",), ("c",), (None,)], "user_id string")
    new, returned = never_seen(some, other), with_return(some, other)
    assert [tuple(r) for r in new.collect()] == [("a",)]
    assert {tuple(r)[::2] for r in returned.collect()} == {("a", None), ("b", True), (None, None)}
    for df in (new, returned):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
