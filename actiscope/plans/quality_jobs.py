"""Log quality, iterated outliers, learned scores and row-count forecasts over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from actiscope.operators import forecast, iterative, quality, scoring
from actiscope.sources.tables import read_table


def duplicate_activity_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_rows(read_table(spark, tables_dir, "activity_log"))


def activity_details_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.activity_details_outliers(read_table(spark, tables_dir, "activity_log"))


def iterative_zscore_outliers_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return iterative.iterative_zscore_outliers(read_table(spark, tables_dir, "device_pings"), "pinged_at")


def learned_ping_anomaly_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ping's distance from the usual patterns of all its numeric and text columns.

    Identifiers and times are carried, not learned from.
    """
    pings = read_table(spark, tables_dir, "device_pings")
    return scoring.learned_anomaly_scores(
        pings,
        id_cols=["ping_id", "device_id", "pinged_at", "received_at"],
        exclude=["reported_day", "is_charging", "signal_dbm"],
    )


def forecast_monthly_row_counts(spark: SparkSession, tables_dir: str, as_of: str = "2024-07-01") -> DataFrame:
    """Each table's monthly row counts against their forecasts, and a forecast for the month of ``as_of``."""
    return forecast.forecast_monthly_row_counts(
        {
            "device_pings": (read_table(spark, tables_dir, "device_pings"), "pinged_at"),
            "activity_log": (read_table(spark, tables_dir, "activity_log"), "activity_timestamp"),
        },
        as_of=as_of,
    )
