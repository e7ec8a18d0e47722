"""Successive scans, the scan of a stored table, visits and return scores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from actiscope.operators.returning import next_month_return_scores
from actiscope.operators.visits import activity_sessions
from actiscope.plans import anomaly_jobs, scan_history
from actiscope.sources.tables import read_table
from tests.conftest import tables_dir

LOG = "user_id string, activity_type string, activity_timestamp timestamp_ntz, product_id string, activity_details string"


def test_unresolved_findings_are_those_of_the_last_scan(spark):
    folder = tables_dir("sf0.001")
    for _ in range(2):
        history = scan_history.anomaly_scan_history(spark, folder)
    rows = history.collect()
    last = anomaly_jobs.anomaly_scan_device_pings(spark, folder).distinct().collect()
    assert {tuple(r)[:4] for r in rows if r.status != "resolved"} == {tuple(r) for r in last}
    assert sum(r.status != "resolved" for r in rows) == len(last)
    assert {r.status for r in rows} == {"new", "standing", "resolved"}


def test_a_column_added_to_the_stored_events_is_scanned(spark, store):
    spark.sql("CREATE DATABASE IF NOT EXISTS gate")
    store.database = "gate"
    times = spark.range(50).select(F.lit(dt.datetime(2024, 6, 1)).alias("At"), F.lit(None).cast("int").alias("added"))
    store.save(times, "events")
    findings, alert = scan_history.scan_stored_table(store, "events", "at", "2024-07-01", dt.datetime(2024, 7, 1, 6))
    assert [(r.column_name, r.value) for r in findings.collect()] == [("added", "100.00")]
    assert spark.table(f"gate.{alert.first().destination}").count() == 1


def test_events_are_scanned_once_however_often_it_runs(spark):
    counts = [scan_history.anomaly_scan_ingested_events(spark, tables_dir("sf0.001")).count() for _ in range(2)]
    stored = spark.table("feed_checks.INGESTED_EVENTS_ANOMALIES_2024_07_01_0600").count()
    assert counts == [stored, stored] and stored > 0


def test_a_pause_of_exactly_thirty_minutes_stays_in_the_visit(spark):
    start = dt.datetime(2024, 3, 31, 23, 50)
    after = [dt.timedelta(0), dt.timedelta(minutes=30), dt.timedelta(minutes=60, microseconds=1)]
    log = spark.createDataFrame([("u", "purchase", start + d, None, None) for d in after for _ in range(2)], LOG)
    visits = sorted(activity_sessions(log).collect())
    assert [(v.session_start, v.session_end, v.activities) for v in visits] == [
        (start, start + after[1], 2),
        (start + after[2], start + after[2], 1),
    ]


def test_return_scores_rank_users_and_ignore_later_rows(spark):
    log = read_table(spark, tables_dir("sf0.01"), "activity_log")
    end = dt.date(2024, 6, 1)
    scores = {r.user_id: r.return_score for r in next_month_return_scores(log, end).collect()}
    june = log.where("activity_timestamp >= '2024-06-01' AND activity_timestamp < '2024-07-01'")
    back = {r.user_id for r in june.select("user_id").distinct().collect()}
    yes, no = ([s for u, s in scores.items() if (u in back) == side] for side in (True, False))
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) >= 0.7 * len(yes) * len(no) > 0
    earlier = next_month_return_scores(log.where("activity_timestamp < '2024-06-01'"), end)
    assert {r.user_id for r in earlier.collect()} == set(scores)
