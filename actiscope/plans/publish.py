"""Storing findings once per run and raising the alert.

All findings live in one dataset, ``anomaly_findings``, partitioned by destination
(``<TABLE>_ANOMALIES_<yyyy_MM_dd_HHmm>``); each destination is also registered as a
table over its partition. A run overwrites only its own partitions (dynamic
partition overwrite), so a retried or restarted run leaves each finding once, and
one write job serves any number of destinations. Findings are materialised in the
shared checkpoint folder first, so counting and writing read the same rows and
the checks run once. A destination with no findings gets no partition, no table
and no alert row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiscope.operators.joins import materialize
from actiscope.sources.schemas import FINDINGS
from actiscope.sources.tables import TableStore

ALERT_SCHEMA = "destination string, message string"
FINDINGS_DATASET = "anomaly_findings"
ALERT_PREFIX = "Anomalies Found: "


def destination_name(table: str, run_ts: dt.datetime) -> str:
    """'<TABLE>_ANOMALIES_<yyyy_MM_dd_HHmm>'."""
    return f"{table.strip().upper()}_ANOMALIES_{run_ts:%Y_%m_%d_%H%M}"


def write_findings(tagged: DataFrame, store: TableStore) -> DataFrame:
    """Write findings tagged with ``destination``; returns ``destination, findings`` per destination written.

    ``tagged`` should be materialised: it is counted and then written.
    """
    counts = materialize(tagged.groupBy("destination").agg(F.count(F.lit(1)).alias("findings")))
    destinations = [r["destination"] for r in counts.select("destination").collect()]
    if destinations:
        store.save(tagged, FINDINGS_DATASET, mode="overwrite", partition_by=["destination"])
        for dest in destinations:
            store.register(dest, store.partition_path(FINDINGS_DATASET, "destination", dest), FINDINGS)
    return counts


def publish_findings(
    findings: DataFrame, table: str, run_ts: dt.datetime | None, store: TableStore
) -> tuple[DataFrame, DataFrame]:
    """Write non-empty findings to the run's destination and build the alert.

    ``run_ts`` names the run; without one it is the current time. Returns ``(alert, findings)``: the alert has one row (``destination, message``)
    when anything was found and none otherwise; ``findings`` is the materialised
    result, so callers can return it without running the checks again.
    """
    spark = findings.sparkSession
    dest = destination_name(table, run_ts or dt.datetime.now())
    stored = materialize(findings.withColumn("destination", F.lit(dest)))
    counts = write_findings(stored, store)
    alert = counts.select(
        F.col("destination"), F.concat(F.lit(ALERT_PREFIX), F.col("destination")).alias("message")
    )
    return spark.createDataFrame(alert.collect(), ALERT_SCHEMA), stored.drop("destination")
