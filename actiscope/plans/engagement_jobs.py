"""Engagement jobs over a folder of tables (``<tables_dir>/<name>.parquet``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from actiscope.operators import approx, cohorts, engagement, returning, visits
from actiscope.sources.activity import activity_log, save_activity_log
from actiscope.sources.tables import TableStore, read_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "activity_log")


def load_activity_log(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Conform the raw log, store it as the typed, commented log table and return that table."""
    store = store or TableStore(spark)
    return save_activity_log(activity_log(_log(spark, tables_dir)), store)


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.monthly_active_users(_log(spark, tables_dir))


def activities_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.activities_per_user(_log(spark, tables_dir))


def first_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.first_activity(_log(spark, tables_dir))


def second_month_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.second_month_activity(_log(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.cohort_retention(_log(spark, tables_dir))


def product_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.product_views(_log(spark, tables_dir))


def top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.top_products(_log(spark, tables_dir))


def top_products_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.top_products_list(_log(spark, tables_dir))


def monthly_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.monthly_activity_summary(_log(spark, tables_dir))


def monthly_activity_summary_percent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return engagement.monthly_activity_summary(_log(spark, tables_dir), retention_format="percent")


def approx_monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_monthly_active_users(_log(spark, tables_dir))


def approx_product_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_product_viewers(_log(spark, tables_dir))


def activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user's visits, with their length, products viewed and whether they held a purchase."""
    return visits.activity_sessions(_log(spark, tables_dir))


def product_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many viewers of each product put it into the cart and bought it."""
    return visits.product_conversion(_log(spark, tables_dir))


def cohort_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's new users through all later months: activity, purchases and revenue to date."""
    return cohorts.cohort_lifetime_value(_log(spark, tables_dir))


def monthly_activity_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active, new and returning users by the country and platform that they had at the time."""
    return cohorts.monthly_activity_by_segment(_log(spark, tables_dir), read_table(spark, tables_dir, "users"))


def predict_next_month_return(spark: SparkSession, tables_dir: str, month_end: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """How likely each new user of the month before ``month_end`` is to return in the month after it."""
    return returning.next_month_return_scores(_log(spark, tables_dir), month_end)
