"""Scan requests: parse each request's JSON configuration and check it against the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.functions.json import json_string
from actiscope.operators.anomalies import TEMPORAL, column_family

BAD_CONF, UNKNOWN_TABLE, UNKNOWN_COLUMN, OK = "bad_conf", "unknown_table", "unknown_column", "ok"
_OBJECT_START = r"^[ \t\r\n]*\{"


def scan_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, column_name, data_type, family`` of every column of the known tables."""
    rows = [
        (t, f.name, f.dataType.simpleString(), column_family(f.dataType))
        for t, df in tables.items()
        for f in df.schema.fields
    ]
    return spark.createDataFrame(rows, "table_name string, column_name string, data_type string, family string")


def _trim_ws(c):
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def validate_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each request with the scan it asks for, or why it is refused.

    ``conf`` must be a JSON object whose ``table_name`` and ``datetime_column`` are
    JSON strings; both are trimmed and matched ignoring case, the column against the
    table's date and timestamp columns. Status, tested in order: ``bad_conf``,
    ``unknown_table``, ``unknown_column``, else ``ok``. Matched names are returned
    as the catalog spells them. The catalog has one row per column of the known
    tables, so it is broadcast.
    """
    v = F.try_parse_json(F.col("conf"))
    parsed = requests.select(
        "request_id",
        "requested_at",
        (v.isNotNull() & F.col("conf").rlike(_OBJECT_START)).alias("_obj"),
        json_string(v, "table_name").alias("_t"),
        json_string(v, "datetime_column").alias("_c"),
    )
    tables = catalog.select(F.lower("table_name").alias("_tk"), F.col("table_name").alias("table_name")).distinct()
    columns = catalog.where(F.col("family") == TEMPORAL).select(
        F.lower("table_name").alias("_ck_t"), F.lower("column_name").alias("_ck_c"), F.col("column_name").alias("datetime_column")
    )
    tk = F.lower(_trim_ws(F.col("_t")))
    ck = F.lower(_trim_ws(F.col("_c")))
    joined = parsed.join(F.broadcast(tables), tk == F.col("_tk"), "left").join(
        F.broadcast(columns), (F.col("_tk") == F.col("_ck_t")) & (ck == F.col("_ck_c")), "left"
    )
    good_conf = F.col("_obj") & F.col("_t").isNotNull() & F.col("_c").isNotNull()
    status = (
        F.when(~F.coalesce(good_conf, F.lit(False)), F.lit(BAD_CONF))
        .when(F.col("table_name").isNull(), F.lit(UNKNOWN_TABLE))
        .when(F.col("datetime_column").isNull(), F.lit(UNKNOWN_COLUMN))
        .otherwise(F.lit(OK))
    )
    return joined.select("request_id", "requested_at", "table_name", "datetime_column", status.alias("status"))
