"""Stores that share a session, repeated keys, sketches, scores, forecasts and wall-clock times."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F
from actiscope.operators.anomalies import column_catalog, zscore_outliers
from actiscope.operators.forecast import forecast_monthly_row_counts
from actiscope.operators.iterative import iterative_zscore_outliers
from actiscope.operators.joins import anti_join_existing
from actiscope.plans import quality_jobs
from actiscope.sources.tables import TableStore, read_stored_columns, read_table
from tests.conftest import tables_dir


def test_two_stores_keep_their_own_rows_under_one_name(spark):
    stores = [TableStore(spark, tempfile.mkdtemp(prefix="actiscope-store-")) for _ in range(2)]
    for n, store in enumerate(stores, start=1):
        store.save(spark.range(n), "shared_name")
    stores[0].save(spark.range(5), "shared_name", mode="append")
    assert [s.read("shared_name").count() for s in stores] == [6, 2]
    assert spark.table(stores[0].full_name("shared_name")).count() == 6
    assert stores[0].folder_exists("file:" + stores[0].root) and not stores[0].folder_exists(stores[0].root + "/none")


def test_repeated_keys_do_not_multiply(spark):
    old = spark.range(1000).select((F.col("id") % 2).alias("k"))
    assert [r.k for r in anti_join_existing(spark.range(3).withColumnRenamed("id", "k"), old, ["k"]).collect()] == [2]


def test_iterated_outliers_start_with_the_plain_ones(spark):
    # Made-up readings: 1000 hides 60 in the first round.
    rows = [(dt.datetime(2024, 1, 1), float(x % 5)) for x in range(100)] + [(dt.datetime(2024, 1, 2), 60.0), (dt.datetime(2024, 1, 3), 1000.0)]
    df = spark.createDataFrame(rows, "at timestamp_ntz, x double")
    found = {(r.value, r.round) for r in iterative_zscore_outliers(df, "at").collect()}
    assert found == {("1000.0", 1), ("60.0", 2)}
    assert {r.value for r in zscore_outliers(df, "at").collect()} == {"1000.0"}


def test_sentinel_pings_score_above_usual_ones(spark):
    scores = quality_jobs.learned_ping_anomaly_scores(spark, tables_dir("sf0.01"))
    pings = read_table(spark, tables_dir("sf0.01"), "device_pings")
    odd = pings.where("accuracy_m = 99999 OR reading = 1e6 OR lat = 999").select("ping_id").distinct()
    usual = scores.join(odd, "ping_id", "left_anti").agg(F.percentile_approx("anomaly_score", 0.99)).first()[0]
    assert scores.join(odd, "ping_id", "left_semi").agg(F.min("anomaly_score")).first()[0] > usual


def test_forecasts_ignore_wrong_clocks(spark):
    times = [dt.datetime(1970, 1, 1), dt.datetime(2030, 1, 1)] + [dt.datetime(2024, m, 1) for m in (1, 2, 2, 3, 3, 3)]
    df = spark.createDataFrame([(t,) for t in times], "at timestamp_ntz")
    rows = {r.year_month: r.forecast_row_count for r in forecast_monthly_row_counts({"t": (df, "at")}, "2024-04-15").collect()}
    assert rows == {"1970-01": None, "2024-01": None, "2024-02": 1.0, "2024-03": 3.0, "2024-04": 4.0}


def test_added_columns_are_catalogued(spark):
    folder = tempfile.mkdtemp(prefix="actiscope-tables-")
    spark.sql("SELECT now() AS created_at, 1 AS product_id, 2 AS added").write.parquet(f"{folder}/products.parquet")
    names = {r.column_name for r in column_catalog(read_stored_columns(spark, folder, "products"), "created_at").collect()}
    assert names == {"product_id", "added"}
