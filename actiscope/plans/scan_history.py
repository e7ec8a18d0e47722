"""Findings of successive scans side by side, and the scan of a stored table found by name."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.operators.anomalies import detect_anomalies
from actiscope.plans.feed_jobs import parsed_events
from actiscope.plans.publish import publish_findings
from actiscope.sources.schemas import FINDINGS
from actiscope.sources.tables import TableStore, read_stored_columns, read_table, state_folder

MONTHLY_SCANS = [dt.date(2024, month, 1) for month in range(2, 8)]
EVENTS_TABLE = "ingested_events"


def record_scans(df: DataFrame, ts: str, arrived: str, dates: list[dt.date], table: str, store: TableStore) -> DataFrame:
    """Scan ``df`` as of each date and store the findings, one table for each scan; returns all with their ``scan`` date.

    The last scan sees every row, an earlier one those that had arrived by its midnight.
    A repeated run replaces each scan's table, so no scan is stored twice.
    """
    scans = None
    for day in sorted(dates):
        seen = df if day == max(dates) else df.where(F.col(arrived) < F.lit(day).cast("timestamp_ntz"))
        name = f"{table}_scan_{day:%Y_%m_%d}"
        store.save(detect_anomalies(seen, ts, as_of=str(day)), name)
        found = store.read(name, FINDINGS).withColumn("scan", F.lit(day))
        scans = found if scans is None else scans.unionByName(found)
    return scans


def findings_history(scans: DataFrame, last: dt.date) -> DataFrame:
    """One row per finding over all scans: when it was found, and whether it is new, standing or resolved.

    The value tells findings about cells apart. For those about whole months it is a
    measure that changes from scan to scan, and the latest is given.
    """
    of_month = F.col("check_type").startswith("NULL ROWS") | F.col("check_type").startswith("ROW COUNT")
    same = ["date_info", "column_name", "check_type", F.when(~of_month, F.col("value")).alias("cell")]
    history = scans.groupBy(*same).agg(
        F.max(F.struct("scan", "value"))["value"].alias("value"),
        F.min("scan").alias("first_scan"),
        F.max("scan").alias("last_scan"),
        F.countDistinct("scan").alias("scans"),
    )
    status = F.when(F.col("last_scan") < F.lit(last), "resolved").when(F.col("scans") > 1, "standing").otherwise("new")
    return history.select("date_info", "column_name", "value", "check_type", "first_scan", "last_scan", "scans", status.alias("status"))


def anomaly_scan_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device pings' findings over six monthly scans."""
    store = TableStore(spark, state_folder(spark, "scan-history", tables_dir))
    pings = read_stored_columns(spark, tables_dir, "device_pings")
    scans = record_scans(pings, "pinged_at", "received_at", MONTHLY_SCANS, "device_pings", store)
    return findings_history(scans, MONTHLY_SCANS[-1])


def scan_stored_table(
    store: TableStore, table: str, ts: str, as_of: str | None = None, run_ts: dt.datetime | None = None
) -> tuple[DataFrame, DataFrame]:
    """Scan a table of the store's database by its name, with whatever columns it has; returns ``(findings, alert)``.

    Findings are written once to the same database. A clean table writes and alerts nothing.
    """
    findings = detect_anomalies(store.spark.table(store.full_name(table)), ts, as_of=as_of)
    alert, stored = publish_findings(findings, table, run_ts, store)
    return stored, alert


def anomaly_scan_ingested_events(
    spark: SparkSession,
    tables_dir: str,
    database: str = "feed_checks",
    as_of: str | None = "2024-07-01",
    run_ts: dt.datetime | None = dt.datetime(2024, 7, 1, 6, 0),
) -> DataFrame:
    """Store the feed's accepted events in ``database`` and scan them there before reports use them."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    store = TableStore(spark, state_folder(spark, f"events-{database}", tables_dir), database)
    store.save(parsed_events(read_table(spark, tables_dir, "activity_feed")), EVENTS_TABLE)
    return scan_stored_table(store, EVENTS_TABLE, "activity_timestamp", as_of, run_ts)[0]
