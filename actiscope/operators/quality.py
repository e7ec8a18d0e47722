"""Data-quality checks of the activity log: repeated rows and outlying detail values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiscope.functions.json import json_decimal, json_number_bigint, parse_details
from actiscope.operators.anomalies import zscore_outliers

LOG_COLUMNS = ["user_id", "activity_type", "activity_timestamp", "product_id", "activity_details"]


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Rows logged more than once (all five columns equal, NULL equal to NULL), with their copies.

    Grouping combines copies map-side, so a row repeated millions of times costs
    one entry per partition before the shuffle.
    """
    return (
        log.select(*LOG_COLUMNS[:4], F.col("activity_details").cast("string").alias("activity_details"))
        .groupBy(*LOG_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def detail_values(log: DataFrame) -> DataFrame:
    """``activity_timestamp`` with price, quantity and pageViews read from the details JSON.

    Numbers and numeric strings are read; quantity and page views are truncated
    toward zero, price is a decimal with two places. Anything else gives NULL.
    """
    d = F.col("activity_details")
    if dict(log.dtypes)["activity_details"] != "variant":
        d = parse_details(d)
    return log.select(
        "activity_timestamp",
        json_decimal(d, "price", "decimal(18,2)").alias("price"),
        json_number_bigint(d, "quantity").alias("quantity"),
        json_number_bigint(d, "pageViews").alias("pageViews"),
    )


def activity_details_outliers(log: DataFrame, threshold: float = 3) -> DataFrame:
    """Log rows whose price, quantity or page views lie more than three deviations from that field's mean."""
    return zscore_outliers(
        detail_values(log), "activity_timestamp", cols=["price", "quantity", "pageViews"], threshold=threshold
    )
