"""Cleaned tables: every row is published, quarantined or a dropped repeat, each once."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from actiscope.operators import anomalies, cleaning
from actiscope.plans import clean_jobs
from actiscope.sources.tables import read_table
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import tables_dir

T0 = dt.datetime(2024, 1, 15)


@pytest.mark.parametrize("inlined", [1000, 0])
def test_rows_carry_the_findings_of_their_cells(spark, monkeypatch, inlined):
    monkeypatch.setattr(anomalies, "INLINED", inlined)  # 0: rare texts are joined
    rows = [(i, T0, float(i % 3), "a", dt.date(2024, 1, 1)) for i in range(100)]
    rows += [(100, T0, 1000.0, "b", dt.date(1990, 1, 1)), (10**6, T0, float("nan"), None, None), (3, T0, 1.0, "a", dt.date(1990, 1, 1))]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz, x double, c string, d date")
    judged = cleaning.judge_rows(df, "ts", ignore=("id",), as_of="2024-06-22")
    found = {r.id: {tuple(x) for x in r.reasons} for r in judged.where("size(reasons) > 0").collect()}
    date = ("d", "DATE RANGE ISSUE")
    assert found == {100: {date, ("x", "ZSCORE > 3"), ("c", "CATEGORY FREQUENCY < 5%")}, 3: {date}}
    assert judged.count() == len(rows)


def test_many_rare_texts_give_the_findings_of_few(spark, monkeypatch):
    df = spark.createDataFrame([(T0, c) for c in ["a"] * 200 + ["b", "b", "c", None]], "ts timestamp_ntz, c string")
    few = anomalies.rare_categories(df, "ts").collect()
    monkeypatch.setattr(anomalies, "INLINED", 1)
    assert sorted(few) == sorted(anomalies.rare_categories(df, "ts").collect()) and len(few) == 3


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_every_ping_row_is_accounted_for(spark, scale):
    folder = tables_dir(scale)
    for _ in range(2):
        clean = clean_jobs.publish_clean_device_pings(spark, folder)
    pings = read_table(spark, folder, "device_pings")
    quarantined = clean_jobs.clean_store(spark, folder).read("device_pings_quarantine")
    cells = ["ping_id", F.col("received_at").cast("string")]
    count = lambda df: Counter(map(tuple, df.select(*cells).collect()))
    left = count(pings) - count(quarantined)
    first = {}
    for ping, received in left:
        first[ping] = min(received, first.get(ping, received))
    assert count(clean) == Counter(first.items())
    assert count(quarantined) <= count(pings) and clean.exceptAll(pings).isEmpty()
    columns = quarantined.select(F.explode("reasons").alias("r")).select("r.*").distinct().collect()
    assert columns and not {r.column_name for r in columns} & {"ping_id", "device_id", "pinged_at"}


def test_the_clean_log_holds_each_action_once(spark):
    folder = tables_dir("sf0.01")
    clean = clean_jobs.publish_clean_activity_log(spark, folder)
    assert_same_rows(clean.collect(), duckdb_rows(clean_jobs.CLEAN_ACTIVITY_LOG_SQL, folder))
    log = read_table(spark, folder, "activity_log")
    quarantined = clean_jobs.clean_store(spark, folder).read("activity_log_quarantine")
    assert quarantined.drop("reason").exceptAll(log).isEmpty()
    likely = log.where("trim(user_id) != '' AND activity_timestamp BETWEEN '2000-01-01' AND '2024-07-01'")
    assert quarantined.count() + likely.count() == log.count()
