"""Scans of new arrivals and active users of any span, from stored summaries."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from actiscope.operators import anomalies as A
from actiscope.plans.arrival_scans import ArrivalScans
from actiscope.plans.user_spans import UserSketches
from actiscope.sources.tables import read_table
from tests.conftest import tables_dir

LAST = dt.date(2024, 6, 30)


def scanned_anew(df, day: dt.date) -> Counter:
    """What a scan of all rows by the end of a day says about that day's arrivals."""
    on = F.least(F.to_date("received_at"), F.lit(LAST))
    known, new, as_of = df.where(on <= F.lit(day)), df.where(on == F.lit(day)), str(day + dt.timedelta(days=1))
    fields = A._fields(df, "pinged_at", None, A.CHECKED_FAMILIES)
    of = lambda family: [f for f in fields if A.column_family(f.dataType) == family]
    figures = A.column_figures(known, fields)
    checks = A.zscore_checks(of(A.NUMERIC), figures) + A.date_range_checks(of(A.TEMPORAL), as_of=as_of)
    checks += A.rare_checks(A.rare_values(known, of(A.CATEGORICAL), figures))
    months = {r[0] for r in new.select(A.year_month_of(A.month_index(F.col("pinged_at")))).distinct().collect()}
    monthly = A.null_rate_violations(known, "pinged_at").union(A.row_count_changes(known, "pinged_at")).collect()
    return Counter([tuple(r) for r in A.cell_findings(new, "pinged_at", checks).collect()] + [tuple(r) for r in monthly if r.date_info in months])


def test_each_day_is_judged_as_it_was_known(spark, store):
    pings = read_table(spark, tables_dir("sf0.01"), "device_pings").where("received_at >= '2024-06-20'").repartition(4)
    days = [dt.date(2024, 6, d) for d in range(20, 31)]
    first = ArrivalScans(store, "pinged_at", "received_at", LAST)
    assert first.scan(pings.where("received_at < '2024-06-27'")).select("scan_date").distinct().count() <= 7
    found = defaultdict(Counter)
    for r in first.scan(pings).collect():
        found[r.scan_date][tuple(r)[1:]] += 1
    for day in (days[0], days[6], days[7], days[-1]):
        assert found[day] == scanned_anew(pings, day) and found[day]
    assert ArrivalScans(store, "pinged_at", "received_at", LAST).scan(pings).count() == sum(c.total() for c in found.values())


def test_every_span_is_estimated_closely(spark, store):
    log = read_table(spark, tables_dir("sf0.01"), "activity_log")
    extra = spark.createDataFrame([(None, dt.datetime(2035, 1, 1))], "user_id string, activity_timestamp timestamp_ntz")
    log = log.unionByName(extra, allowMissingColumns=True)
    sketches = UserSketches(store)
    assert len(sketches.renew(log)) > 18 and sketches.renew(log.repartition(3)) == []
    users = defaultdict(set)
    for r in log.selectExpr("date_format(activity_timestamp, 'yyyy-MM') AS m", "user_id").where("m IS NOT NULL").distinct().collect():
        users[r.m] |= {r.user_id} - {None}
    spans = {(r.from_month, r.to_month): r.users_estimate for r in sketches.spans().collect()}
    exact = {(a, b): len(set().union(*(users[m] for m in users if a <= m <= b))) for a in users for b in users if a <= b}
    assert spans.keys() == exact.keys() and exact["2035-01", "2035-01"] == 0
    assert all(abs(spans[span] - n) <= 0.05 * n for span, n in exact.items())
    more = spark.createDataFrame([("someone new", dt.datetime(2024, 2, 1))], extra.schema)
    assert sketches.renew(log.unionByName(more, allowMissingColumns=True)) == [2024 * 12 + 1]
