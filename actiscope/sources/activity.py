"""The activity log: conform raw rows to the typed schema and store it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiscope.functions.json import parse_whole
from actiscope.sources.schemas import ACTIVITY_LOG_COMMENTS
from actiscope.sources.tables import TableStore

LOG_COLUMNS = ["user_id", "activity_type", "activity_timestamp", "product_id", "activity_details"]


def activity_log(raw: DataFrame) -> DataFrame:
    """Conform raw log rows to the five typed log columns.

    Ids and types are copied unchanged (no trimming or re-casing), the time becomes
    a zone-less timestamp, and the details text is parsed into a VARIANT: text that
    is not one complete JSON value gives NULL, quoted numbers stay strings and keys
    keep their case. Every input row gives one output row.
    """
    details = raw["activity_details"]
    if dict(raw.dtypes)["activity_details"] != "variant":
        details = parse_whole(details.cast("string"))
    return raw.select(
        raw["user_id"].cast("string").alias("user_id"),
        raw["activity_type"].cast("string").alias("activity_type"),
        raw["activity_timestamp"].cast("timestamp_ntz").alias("activity_timestamp"),
        raw["product_id"].cast("string").alias("product_id"),
        details.alias("activity_details"),
    )


def with_log_comments(log: DataFrame) -> DataFrame:
    """Attach the column comments of the log table."""
    for name, comment in ACTIVITY_LOG_COMMENTS.items():
        log = log.withMetadata(name, {"comment": comment})
    return log


def save_activity_log(log: DataFrame, store: TableStore, table: str = "activity_log") -> DataFrame:
    """Create or replace the log table, with a comment on every column; returns the stored table."""
    store.save(with_log_comments(log), table, mode="overwrite")
    return store.spark.table(store.full_name(table))
