"""Scans of many tables: validated scan requests and the scan of every data table.

Requests are a small control table, validated in one job against the catalog of
known tables. Checks that do not depend on the as-of date run once per (table,
datetime column), whatever the number of requests asking for it; the date-range
check runs once per table over candidate cells and is matched to each request's
as-of date by a join against the (small, broadcast) set of as-of dates. All
findings are written in one job into the destination-partitioned findings
dataset.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.operators import anomalies as A
from actiscope.operators.joins import materialize
from actiscope.plans.anomaly_jobs import SCAN_AS_OF, SCAN_RUN_TS
from actiscope.plans.publish import ALERT_PREFIX, destination_name, write_findings
from actiscope.sources.requests import OK, scan_catalog, validate_requests
from actiscope.sources.schemas import MAIN_DATETIME_COLUMNS
from actiscope.sources.tables import TableStore, read_stored_columns, read_table

FINDING_COLUMNS = ["date_info", "column_name", "value", "check_type"]
SCANNABLE_TABLES = list(MAIN_DATETIME_COLUMNS)


def _tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: read_stored_columns(spark, tables_dir, t) for t in SCANNABLE_TABLES}


def date_range_by_as_of(df: DataFrame, ts: str, as_ofs: DataFrame, lower: str = "2000-01-01") -> DataFrame:
    """Date-range findings for every as-of date in ``as_ofs`` (column ``as_of``), in one pass.

    Cells outside [lower, earliest as-of] are the only candidates; each is then
    matched to the as-of dates it violates by a broadcast range join.
    """
    fields = [f for f in df.schema.fields if f.name != A.resolve_column(df, ts) and A.column_family(f.dataType) == A.TEMPORAL]
    out_cols = ["as_of", *FINDING_COLUMNS]
    if not fields:
        return df.sparkSession.createDataFrame([], "as_of date, date_info string, column_name string, value string, check_type string")
    earliest = as_ofs.agg(F.min("as_of")).first()[0]
    ts_name = A.resolve_column(df, ts)
    cells = []
    for f in fields:
        c = A.col(f.name)
        low = c < A._bound(lower, f.dataType)
        candidate = low | (c > A._bound(F.lit(earliest), f.dataType))
        cells.append(
            F.when(
                candidate,
                F.struct(
                    F.lit(f.name).alias("column_name"),
                    c.cast("string").alias("value"),
                    c.cast("timestamp_ntz").alias("cmp"),
                    low.alias("low"),
                ),
            )
        )
    arr = F.filter(F.array(*cells), lambda e: e.isNotNull())
    cand = df.select(A.col(ts_name).cast("string").alias("date_info"), F.explode(arr).alias("_c")).select("date_info", "_c.*")
    bounds = as_ofs.select("as_of", F.col("as_of").cast("timestamp_ntz").alias("_upper"))
    matched = cand.join(F.broadcast(bounds), F.col("low") | (F.col("cmp") > F.col("_upper")))
    return matched.select("as_of", "date_info", "column_name", "value", F.lit(A.DATE_RANGE_CHECK).alias("check_type")).select(*out_cols)


def scan_many(tables: dict[str, DataFrame], scans: DataFrame) -> DataFrame:
    """Findings for each scan in ``scans`` (``scan_id, table_name, datetime_column, as_of``).

    Returns the findings tagged with ``scan_id``.
    """
    spark = scans.sparkSession
    scans = materialize(scans)
    pairs = [(r["table_name"], r["datetime_column"]) for r in scans.select("table_name", "datetime_column").distinct().collect()]
    parts = []
    for table, ts in pairs:
        df = tables[table]
        mine = scans.where((F.col("table_name") == table) & (F.col("datetime_column") == ts)).select("scan_id", "as_of")
        base = A.detect_anomalies(df, ts, dates=False).withColumn("_tbl", F.lit(table))
        keyed = mine.withColumn("_tbl", F.lit(table))
        parts.append(base.join(F.broadcast(keyed.select("_tbl", "scan_id")), "_tbl").select("scan_id", *FINDING_COLUMNS))
        dates = date_range_by_as_of(df, ts, mine.select("as_of").distinct())
        parts.append(dates.join(F.broadcast(mine), "as_of").select("scan_id", *FINDING_COLUMNS))
    if not parts:
        return spark.createDataFrame([], "scan_id bigint, date_info string, column_name string, value string, check_type string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_scan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scan request checked against the known tables and their date and timestamp columns."""
    requests = read_table(spark, tables_dir, "scan_requests")
    return validate_requests(requests, scan_catalog(spark, _tables(spark, tables_dir)))


def run_scan_requests(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run every valid request's scan, store its findings and report where they went."""
    store = store or TableStore(spark)
    tables = _tables(spark, tables_dir)
    validated = materialize(validate_scan_requests(spark, tables_dir))
    # Cut from the text, so that no session time zone shifts the wall-clock time.
    run_minute = F.translate(F.substring(F.col("requested_at").cast("string"), 1, 16), "- :", "__")
    dest = F.concat(F.upper(F.col("table_name")), F.lit("_ANOMALIES_"), run_minute)
    ok = validated.where(F.col("status") == OK).select(
        F.col("request_id").alias("scan_id"),
        "table_name",
        "datetime_column",
        F.to_date("requested_at").alias("as_of"),
        dest.alias("destination"),
    )
    found = scan_many(tables, ok.drop("destination"))
    tagged = materialize(found.join(F.broadcast(ok.select("scan_id", "destination")), "scan_id"))
    write_findings(tagged.select(*FINDING_COLUMNS, "destination"), store)
    counts = tagged.groupBy("scan_id").agg(F.count(F.lit(1)).alias("_n"))
    result = validated.join(counts, validated["request_id"] == counts["scan_id"], "left").join(
        ok.select(F.col("scan_id").alias("_sid"), F.col("destination").alias("_dest")),
        F.col("request_id") == F.col("_sid"),
        "left",
    )
    n = F.when(F.col("status") == OK, F.coalesce(F.col("_n"), F.lit(0)).cast("long"))
    has = n > 0
    return result.select(
        "request_id",
        "table_name",
        "status",
        n.alias("finding_count"),
        F.when(has, F.col("_dest")).alias("destination"),
        F.when(has, F.concat(F.lit(ALERT_PREFIX), F.col("_dest"))).alias("message"),
    )


def anomaly_scan_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_scan_requests(spark, tables_dir)


def scan_all_tables(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = SCAN_AS_OF,
    run_ts: dt.datetime = SCAN_RUN_TS,
    store: TableStore | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Scan every data table by its main datetime column; returns ``(findings, alerts)``."""
    store = store or TableStore(spark)
    tables = _tables(spark, tables_dir)
    rows = [(i, t, ts, dt.date.fromisoformat(as_of)) for i, (t, ts) in enumerate(MAIN_DATETIME_COLUMNS.items())]
    scans = spark.createDataFrame(rows, "scan_id bigint, table_name string, datetime_column string, as_of date")
    names = spark.createDataFrame(
        [(i, t, destination_name(t, run_ts)) for i, t, _, _ in rows], "scan_id bigint, table_name string, destination string"
    )
    tagged = materialize(scan_many(tables, scans).join(F.broadcast(names), "scan_id"))
    counts = write_findings(tagged.select(*FINDING_COLUMNS, "destination"), store)
    alerts = counts.select("destination", F.concat(F.lit(ALERT_PREFIX), F.col("destination")).alias("message"))
    return tagged.select("table_name", *FINDING_COLUMNS), alerts


def anomaly_scan_all_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_all_tables(spark, tables_dir)[0]
