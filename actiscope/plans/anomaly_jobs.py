"""Anomaly jobs over a folder of tables: single checks, whole scans and their alerts."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.operators import anomalies as A
from actiscope.operators.explain import explain_monthly_findings
from actiscope.operators.profile import column_profiles, quartile_outliers
from actiscope.plans.publish import publish_findings
from actiscope.sources.tables import TableStore, read_stored_columns

#: Fixed as-of date and run time of the scheduled scans.
SCAN_AS_OF = "2024-07-01"
SCAN_RUN_TS = dt.datetime(2024, 7, 1, 6, 0)
#: The tables whose columns are profiled.
PROFILED = ("activity_log", "activity_feed", "users", "products", "device_pings")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_stored_columns(spark, tables_dir, name)


def column_catalog_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.column_catalog(_t(spark, tables_dir, "device_pings"), "pinged_at")


def column_catalog_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.column_catalog(_t(spark, tables_dir, "products"), "created_at")


def zscore_outliers_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.zscore_outliers(_t(spark, tables_dir, "device_pings"), "pinged_at")


def zscore_outliers_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.zscore_outliers(_t(spark, tables_dir, "products"), "created_at")


def rare_categories_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rare_categories(_t(spark, tables_dir, "device_pings"), "pinged_at")


def rare_categories_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.rare_categories(_t(spark, tables_dir, "activity_log"), "activity_timestamp")


def date_range_violations_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.date_range_violations(_t(spark, tables_dir, "device_pings"), "pinged_at", as_of=SCAN_AS_OF)


def date_range_violations_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.date_range_violations(_t(spark, tables_dir, "users"), "signup_ts", as_of=SCAN_AS_OF)


def null_rate_violations_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.null_rate_violations(_t(spark, tables_dir, "device_pings"), "pinged_at")


def null_rate_violations_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.null_rate_violations(_t(spark, tables_dir, "activity_log"), "activity_timestamp")


def row_count_changes_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.row_count_changes(_t(spark, tables_dir, "device_pings"), "pinged_at")


def row_count_changes_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.row_count_changes(_t(spark, tables_dir, "activity_log"), "activity_timestamp")


def scan_table(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    ts: str,
    as_of: str = SCAN_AS_OF,
    run_ts: dt.datetime = SCAN_RUN_TS,
    store: TableStore | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Run all five checks on one table, store the findings once and build the alert.

    Returns ``(findings, alert)``.
    """
    store = store or TableStore(spark)
    findings = A.detect_anomalies(_t(spark, tables_dir, table), ts, as_of=as_of)
    alert, stored = publish_findings(findings, table, run_ts, store)
    return stored, alert


def anomaly_scan_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "device_pings", "pinged_at")[0]


def publish_findings_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "device_pings", "pinged_at")[1]


def anomaly_scan_activity_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "activity_log", "activity_timestamp")[0]


def anomaly_scan_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "products", "created_at")[0]


def anomaly_scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "users", "signup_ts")[0]


def anomaly_findings_digest_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Findings of the device_pings scan per check and column, with their first and last date."""
    findings = A.detect_anomalies(_t(spark, tables_dir, "device_pings"), "pinged_at", as_of=SCAN_AS_OF)
    return findings_digest(findings)


def findings_digest(findings: DataFrame) -> DataFrame:
    """Per check and column: the findings and the smallest and largest date_info (as text)."""
    return findings.groupBy("check_type", "column_name").agg(
        F.count(F.lit(1)).alias("findings"),
        F.min("date_info").alias("first_date_info"),
        F.max("date_info").alias("last_date_info"),
    )


def explain_findings_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which systems, app versions and networks account for each monthly finding of device_pings."""
    return explain_monthly_findings(_t(spark, tables_dir, "device_pings"), "pinged_at", ["os_name", "app_version", "network"])


def quartile_outliers_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells far outside their column's middle half, which sentinel readings can't hide."""
    return quartile_outliers(_t(spark, tables_dir, "device_pings"), "pinged_at")


def profile_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile of every column of every data table, for setting the checks' thresholds."""
    profiles = [column_profiles(_t(spark, tables_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in PROFILED]
    return reduce(DataFrame.unionByName, profiles)
