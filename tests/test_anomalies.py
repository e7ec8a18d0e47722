"""Anomaly checks on small hand-built tables, on both sides of every threshold."""

from __future__ import annotations

import datetime as dt

import pytest

from actiscope.operators import anomalies as A

T0 = dt.datetime(2024, 1, 15, 8, 30)


def numeric_table(spark, values):
    return spark.createDataFrame([(T0, v) for v in values], "ts timestamp_ntz, x double")


def test_zscore_flags_beyond_three_sample_deviations(spark):
    got = A.zscore_outliers(numeric_table(spark, [0.0] * 10 + [100.0]), "ts").collect()
    assert [(r.column_name, r.value, r.check_type) for r in got] == [("x", "100.0", "ZSCORE > 3")]
    assert got[0].date_info == "2024-01-15 08:30:00"


def test_zscore_uses_the_sample_deviation(spark):
    assert A.zscore_outliers(numeric_table(spark, [0.0] * 9 + [20.0, 100.0]), "ts").count() == 0


@pytest.mark.parametrize("values", [[5.0] * 10, [1.0], [None, None]])
def test_zscore_flags_nothing_without_spread(spark, values):
    assert A.zscore_outliers(numeric_table(spark, values), "ts").count() == 0


def test_zscore_leaves_nan_out(spark):
    got = A.zscore_outliers(numeric_table(spark, [0.0] * 10 + [100.0, float("nan")]), "ts").collect()
    assert [r.value for r in got] == ["100.0"]


def text_table(spark, values):
    return spark.createDataFrame([(T0, v) for v in values], "ts timestamp_ntz, c string")


@pytest.mark.parametrize(
    "values, flagged",
    [
        (["a"] * 40 + ["b"], ["b"]),
        (["a"] * 39 + ["b"], []),
        (["a"] * 40 + ["b", None], []),
        (["a"] * 100 + ["b", None], ["b"]),
        (["a"] * 100 + ["A", "a "], ["A", "a "]),
    ],
)
def test_rare_categories(spark, values, flagged):
    got = A.rare_categories(text_table(spark, values), "ts").collect()
    assert sorted(r.value for r in got) == sorted(flagged)
    assert all(r.check_type == "CATEGORY FREQUENCY < 5%" for r in got)


def test_date_range_bounds_are_strict(spark):
    rows = [
        (T0, dt.datetime(1999, 12, 31, 23, 59, 59)),
        (T0, dt.datetime(2000, 1, 1)),
        (T0, dt.datetime(2024, 6, 22)),
        (T0, dt.datetime(2024, 6, 22, 0, 0, 1)),
        (T0, None),
    ]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, d timestamp_ntz")
    got = A.date_range_violations(df, "ts", as_of="2024-06-22").collect()
    assert sorted(r.value for r in got) == ["1999-12-31 23:59:59", "2024-06-22 00:00:01"]


def test_date_columns_print_as_dates(spark):
    df = spark.createDataFrame([(T0, dt.date(1999, 12, 31)), (T0, dt.date(2024, 6, 22))], "ts timestamp_ntz, d date")
    assert [r.value for r in A.date_range_violations(df, "ts", as_of="2024-06-22").collect()] == ["1999-12-31"]


def test_null_rate(spark):
    rows = [(T0, None if i < 1 else 1) for i in range(20)] + [(dt.datetime(2024, 2, 1), None if i < 2 else 1) for i in range(20)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, x int")
    got = A.null_rate_violations(df, "ts").collect()
    assert [(r.date_info, r.column_name, r.value) for r in got] == [("2024-02", "x", "10.00")]


def test_row_count_changes_skip_missing_months(spark):
    counts = {dt.datetime(2024, 1, 3): 10, dt.datetime(2024, 2, 3): 15, dt.datetime(2024, 3, 3): 7, dt.datetime(2024, 5, 3): 14}
    rows = [(t, 1) for t, n in counts.items() for _ in range(n)] + [(None, 1)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, x int")
    got = {r.date_info: r.value for r in A.row_count_changes(df, "ts").collect()}
    assert got == {"2024-03": "-53.33%", "2024-05": "100.00%"}


def test_repeated_rows_give_repeated_findings(spark):
    rows = [(T0, dt.date(1990, 1, 1))] * 2
    df = spark.createDataFrame(rows, "ts timestamp_ntz, d date")
    assert A.date_range_violations(df, "ts", as_of="2024-06-22").count() == 2


def test_catalog_families_and_case_insensitive_datetime(spark):
    df = spark.createDataFrame([], "TS timestamp_ntz, n bigint, s string, d date, b boolean, a array<double>")
    got = {r.column_name: (r.data_type, r.family) for r in A.column_catalog(df, "ts").collect()}
    assert got == {
        "n": ("bigint", "numeric"),
        "s": ("string", "categorical"),
        "d": ("date", "temporal"),
        "b": ("boolean", "skipped"),
        "a": ("array<double>", "skipped"),
    }
    with pytest.raises(ValueError):
        A.column_catalog(df, "nope")


def test_detect_anomalies_is_the_union_of_the_checks(spark):
    rows = [(T0, float(i % 3), "a", dt.date(2024, 1, 1)) for i in range(60)] + [(T0, 1000.0, "b", dt.date(1990, 1, 1))]
    df = spark.createDataFrame(rows, "ts timestamp_ntz, x double, c string, d date")
    parts = [
        A.zscore_outliers(df, "ts"),
        A.rare_categories(df, "ts"),
        A.date_range_violations(df, "ts", as_of="2024-06-22"),
        A.null_rate_violations(df, "ts"),
        A.row_count_changes(df, "ts"),
    ]
    assert A.detect_anomalies(df, "ts", as_of="2024-06-22").count() == sum(p.count() for p in parts) == 3
