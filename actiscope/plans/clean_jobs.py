"""Publishing cleaned tables, with the rejected rows in a quarantine table beside them.

Both tables are replaced whole, so a repeated run publishes and quarantines no row twice.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.operators.cleaning import REASONS, first_of_each, judge_rows, without_repeats
from actiscope.operators.joins import materialize
from actiscope.plans.anomaly_jobs import SCAN_AS_OF
from actiscope.sources.activity import LOG_COLUMNS
from actiscope.sources.tables import TableStore, read_table, state_folder

_BLANKS = " \t\r\n"

#: The rows of the clean log, for DuckDB.
CLEAN_ACTIVITY_LOG_SQL = """
WITH bare AS (
    SELECT nullif(trim(user_id, ' ' || chr(9) || chr(10) || chr(13)), '') AS user_id,
           nullif(trim(activity_type, ' ' || chr(9) || chr(10) || chr(13)), '') AS activity_type,
           activity_timestamp,
           nullif(trim(product_id, ' ' || chr(9) || chr(10) || chr(13)), '') AS product_id,
           activity_details
    FROM activity_log
)
SELECT DISTINCT user_id,
       translate(activity_type, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_') AS activity_type,
       activity_timestamp,
       translate(product_id, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS product_id,
       activity_details
FROM bare
WHERE user_id IS NOT NULL AND activity_timestamp BETWEEN TIMESTAMP '2000-01-01' AND TIMESTAMP '2024-07-01'
"""


def clean_store(spark: SparkSession, tables_dir: str) -> TableStore:
    """Where the cleaned tables of a folder are kept, as ``<table>_clean`` and ``<table>_quarantine``."""
    return TableStore(spark, state_folder(spark, "clean", tables_dir))


def publish_clean_device_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pings without an anomalous cell, each once as it first arrived; the others are quarantined with their reasons."""
    pings = read_table(spark, tables_dir, "device_pings")
    judged = materialize(judge_rows(pings, "pinged_at", ignore=("ping_id", "device_id"), as_of=SCAN_AS_OF))
    store = clean_store(spark, tables_dir)
    store.save(judged.where(F.size(REASONS) > 0), "device_pings_quarantine")
    store.save(first_of_each(judged.where(F.size(REASONS) == 0).drop(REASONS), "ping_id", "received_at"), "device_pings_clean")
    return store.read("device_pings_clean", pings.schema)


def _one_spelling(log: DataFrame) -> DataFrame:
    """Ids and types without blanks around them, types in lower and product ids in upper case (ASCII letters only)."""
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    bare: dict[str, Column] = {c: F.nullif(F.btrim(c, F.lit(_BLANKS)), F.lit("")) for c in ("user_id", "activity_type", "product_id")}
    return log.withColumns(
        bare | {"activity_type": F.translate(bare["activity_type"], upper + " ", lower + "_"), "product_id": F.translate(bare["product_id"], lower, upper)}
    )


def publish_clean_activity_log(spark: SparkSession, tables_dir: str, lower: str = "2000-01-01", as_of: str = SCAN_AS_OF) -> DataFrame:
    """The log with ids and types in one spelling and each row once; rows without a user or a likely time are quarantined as received."""
    log = read_table(spark, tables_dir, "activity_log")
    time = F.col("activity_timestamp")
    day = lambda text: F.lit(text).cast("date").cast("timestamp_ntz")
    reason = (
        F.when(F.nullif(F.btrim("user_id", F.lit(_BLANKS)), F.lit("")).isNull(), "no user")
        .when(time.isNull(), "no time")
        .when((time < day(lower)) | (time > day(as_of)), "time out of range")
    )
    judged = log.withColumn("reason", reason)
    store = clean_store(spark, tables_dir)
    store.save(judged.where(F.col("reason").isNotNull()), "activity_log_quarantine")
    store.save(without_repeats(_one_spelling(judged.where(F.col("reason").isNull()).select(*LOG_COLUMNS))), "activity_log_clean")
    return store.read("activity_log_clean", log.schema)
