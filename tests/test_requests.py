"""Scan-request validation on made-up requests."""

from __future__ import annotations

import datetime as dt

from actiscope.sources.requests import scan_catalog, validate_requests
from actiscope.sources.schemas import DEVICE_PINGS, PRODUCTS, SCAN_REQUESTS

AT = dt.datetime(2024, 7, 1, 9, 5, 58)

# Made-up request configurations, one per validation outcome.
CONFS = {
    1: '{"table_name": "device_pings", "datetime_column": "pinged_at"}',
    2: '{"datetime_column": "CREATED_AT", "table_name": " Products "}',
    3: '{"table_name": "device_pings"}',
    4: '{"table_name": "device_pings", "datetime_column": "pinged_at"',
    5: '{"table_name": "MY_TABLE", "datetime_column": "MY_DATETIME_COLUMN"}',
    6: '{"table_name": "device_pings", "datetime_column": "created"}',
    7: '{"table_name": "device_pings", "datetime_column": "os_name"}',
    8: '{"table_name": 5, "datetime_column": "pinged_at"}',
    9: "[]",
}


def test_statuses_and_matched_names(spark):
    requests = spark.createDataFrame([(i, AT, "cli", c) for i, c in CONFS.items()], SCAN_REQUESTS)
    tables = {
        "device_pings": spark.createDataFrame([], DEVICE_PINGS),
        "products": spark.createDataFrame([], PRODUCTS),
    }
    got = {r.request_id: (r.status, r.table_name, r.datetime_column) for r in validate_requests(requests, scan_catalog(spark, tables)).collect()}
    assert got == {
        1: ("ok", "device_pings", "pinged_at"),
        2: ("ok", "products", "created_at"),
        3: ("bad_conf", "device_pings", None),
        4: ("bad_conf", None, None),
        5: ("unknown_table", None, None),
        6: ("unknown_column", "device_pings", None),
        7: ("unknown_column", "device_pings", None),
        8: ("bad_conf", None, None),
        9: ("bad_conf", None, None),
    }
