"""Column profiles, quartile limits and breakdowns of monthly findings."""

from __future__ import annotations

import datetime as dt
import math
import statistics
from collections import defaultdict

from actiscope.operators.explain import explain_monthly_findings
from actiscope.plans.anomaly_jobs import explain_findings_device_pings, profile_all_tables
from actiscope.sources.tables import read_stored_columns
from tests.conftest import tables_dir

JAN, FEB = dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 5)


def test_shares_of_a_finding_sum_to_one(spark):
    totals = defaultdict(float)
    for r in explain_findings_device_pings(spark, tables_dir("sf0.01")).collect():
        totals[r.date_info, r.column_name, r.check_type, r.dimension] += r.share
    assert totals and all(math.isclose(t, 1) for t in totals.values())


def test_values_of_both_months_explain_a_row_count(spark):
    rows = [(JAN, "a", 1)] * 6 + [(JAN, "b", 1)] * 2 + [(FEB, "b", 1)] * 2 + [(FEB, None, 1)] + [(None, "c", None)]
    df = spark.createDataFrame(rows, "at timestamp_ntz, kind string, x int")
    found = {(r.date_info, r.column_name, r.dimension_value): (r.month_rows, r.affected, r.share) for r in explain_monthly_findings(df, "at", ["kind"]).collect()}
    change = "ROW COUNT CHANGE TO PREVIOUS MONTH IS HIGH"
    assert found == {
        ("2024-02", change, "a"): (0, -6, 1.2),
        ("2024-02", change, "b"): (2, 0, 0.0),
        ("2024-02", change, None): (1, 1, -0.2),
        ("2024-02", "kind", "b"): (2, 0, 0.0),
        ("2024-02", "kind", None): (1, 1, 1.0),
        (None, "x", "c"): (1, 1, 1.0),
    }


def test_profiles_hold_against_the_stored_values(spark):
    folder = tables_dir("sf0.01")
    profiles = profile_all_tables(spark, folder).collect()
    for table in {r.table_name for r in profiles}:
        columns = read_stored_columns(spark, folder, table).toPandas()
        for r in (r for r in profiles if r.table_name == table and r.distinct_estimate is not None):
            values = sorted(v for v in columns[r.column_name].dropna() if not isinstance(v, float) or math.isfinite(v))
            distinct = len(set(values))
            assert abs(r.distinct_estimate - distinct) <= 0.05 * distinct, r
            for share, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)) if r.mean is not None else ():
                below, above = sum(float(v) < q for v in values), sum(float(v) > q for v in values)
                assert below <= (share + 0.01) * len(values) and above <= (1.01 - share) * len(values), r
