"""The typed activity log: its columns, their comments, and its replacement as a whole."""

from __future__ import annotations

import datetime as dt

from actiscope.sources.activity import LOG_COLUMNS, activity_log, save_activity_log

T = dt.datetime(2024, 3, 1, 12)
# Made-up details: an object, a cut one, text after a value, and none.
DETAILS = ['{"price": "9.50", "pageViews": 3}', '{"price": "9.5', '{"a": 1} x', "1, 2", "", None]


def test_raw_rows_become_typed_rows(spark):
    rows = [(f" u{i}\t", "View_Product", T, None, text) for i, text in enumerate(DETAILS)]
    raw = spark.createDataFrame(rows, "user_id string, activity_type string, activity_timestamp timestamp_ntz, product_id string, activity_details string")
    log = activity_log(raw)
    assert dict(log.dtypes) == dict(zip(LOG_COLUMNS, ["string", "string", "timestamp_ntz", "string", "variant"], strict=True))
    found = log.selectExpr("user_id", "activity_type", "activity_timestamp", "to_json(activity_details) AS details").collect()
    assert [tuple(r) for r in found] == [
        (f" u{i}\t", "View_Product", T, '{"pageViews":3,"price":"9.50"}' if i == 0 else None) for i in range(len(DETAILS))
    ]


def test_the_stored_log_is_commented_and_replaced(spark, store):
    columns = "user_id string, activity_type string, activity_timestamp timestamp_ntz, product_id string, activity_details string"
    for n in (3, 2):
        raw = spark.createDataFrame([(str(i), "login", T, None, "{}") for i in range(n)], columns)
        stored = save_activity_log(activity_log(raw), store, "typed_log")
        assert stored.count() == store.read("typed_log").count() == n
    comments = {c.name: c.description for c in spark.catalog.listColumns(store.full_name("typed_log"))}
    assert set(comments) == set(LOG_COLUMNS) and all(comments.values())
