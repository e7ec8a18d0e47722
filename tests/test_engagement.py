"""Engagement operators on small hand-built logs: the published example and edge cases."""

from __future__ import annotations

import datetime as dt

from actiscope.operators import engagement as E

SCHEMA = "user_id string, activity_type string, activity_timestamp timestamp_ntz, product_id string, activity_details string"

# The 28-row example log: user, type, day, product, quantity, page views (price is always 1500).
EXAMPLE = """1,view_product,2024-05-23,PRODUCT_A,1,5
1,view_product,2024-05-24,PRODUCT_B,2,5
1,add_to_cart,2024-06-22,PRODUCT_A,2,8
2,view_product,2024-05-23,PRODUCT_A,1,8
2,view_product,2024-05-24,PRODUCT_B,1,10
2,add_to_cart,2024-06-22,PRODUCT_A,2,10
3,view_product,2024-05-23,PRODUCT_A,1,11
3,view_product,2024-05-24,PRODUCT_A,1,11
3,view_product,2024-06-22,PRODUCT_B,2,10
4,view_product,2024-05-23,PRODUCT_C,1,10
4,add_to_cart,2024-05-24,PRODUCT_C,2,14
5,view_product,2024-05-23,PRODUCT_A,1,14
5,add_to_cart,2024-05-24,PRODUCT_A,2,14
6,view_product,2024-05-23,PRODUCT_B,1,14
6,add_to_cart,2024-05-24,PRODUCT_B,2,14
7,view_product,2024-04-23,PRODUCT_A,1,17
7,view_product,2024-06-22,PRODUCT_A,2,17
8,view_product,2024-04-23,PRODUCT_D,1,17
8,add_to_cart,2024-05-23,PRODUCT_B,2,17
9,login,2024-04-23,PRODUCT_D,1,19
9,view_product,2024-04-23,PRODUCT_D,1,19
9,add_to_cart,2024-05-23,PRODUCT_C,2,19
10,view_product,2024-04-23,PRODUCT_D,1,14
10,add_to_cart,2024-04-24,PRODUCT_C,2,14
11,view_product,2024-04-23,PRODUCT_D,1,14
11,add_to_cart,2024-05-24,PRODUCT_C,2,14
12,view_product,2024-05-24,PRODUCT_C,2,5
13,view_product,2024-05-24,PRODUCT_D,2,5"""


def example_log(spark):
    rows = []
    for line in EXAMPLE.splitlines():
        user, kind, day, product, qty, views = line.split(",")
        details = '{"price": "1500", "quantity": "%s", "pageViews": "%s"}' % (qty, views)
        rows.append((user, kind, dt.datetime.fromisoformat(day), product, details))
    return spark.createDataFrame(rows, SCHEMA)


def log_of(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_example_report(spark):
    got = [tuple(r) for r in E.monthly_activity_summary(example_log(spark)).collect()]
    assert got == [
        ("2024-06", 4, "0.00%", 1.0, "PRODUCT_A:17, PRODUCT_B:10"),
        ("2024-05", 11, "0.38%", 1.545455, "PRODUCT_A:49, PRODUCT_B:29, PRODUCT_C:15"),
        ("2024-04", 5, "0.60%", 1.4, "PRODUCT_D:64, PRODUCT_A:17"),
    ]


def test_example_report_in_percent(spark):
    got = [r.retention_rate for r in E.monthly_activity_summary(example_log(spark), retention_format="percent").collect()]
    assert got == ["0.00%", "37.50%", "60.00%"]


def test_month_and_year_boundaries_are_retained(spark):
    log = log_of(
        spark,
        [
            ("a", "login", ts("2023-01-31 23:59:59"), None, None),
            ("a", "login", ts("2023-02-01 00:00:00"), None, None),
            ("b", "login", ts("2023-12-15 10:00:00"), None, None),
            ("b", "login", ts("2024-01-02 10:00:00"), None, None),
            ("c", "login", ts("2023-01-10 10:00:00"), None, None),
            ("c", "login", ts("2024-01-10 10:00:00"), None, None),
        ],
    )
    got = {r.year_month: (r.cohort_size, r.retained) for r in E.cohort_retention(log).collect()}
    assert got == {"2023-01": (2, 1), "2023-12": (1, 1)}
    second = {r.user_id: r.second_month_activity_ts for r in E.second_month_activity(log).collect()}
    assert second["c"] == ts("2024-01-10 10:00:00")


def test_null_user_counts_as_activity_not_as_user(spark):
    log = log_of(
        spark,
        [(None, "login", ts("2024-01-05 00:00:00"), None, None), (None, "login", ts("2024-02-05 00:00:00"), None, None)],
    )
    apu = {r.year_month: (r.total_activity_cnt, r.mau, r.avg_activities_per_user) for r in E.activities_per_user(log).collect()}
    assert apu == {"2024-01": (1, 0, None), "2024-02": (1, 0, None)}
    ret = {r.year_month: (r.cohort_size, r.retained) for r in E.cohort_retention(log).collect()}
    assert ret == {"2024-01": (1, 0)}


def _views(spark, counts):
    rows = []
    for p, n in counts.items():
        for i in range(n):
            rows.append((f"u{i}", "view_product", ts("2024-03-01 00:00:00"), p, '{"pageViews": 1}'))
    return log_of(spark, rows)


def test_top_products_keep_ties(spark):
    four = E.top_products(_views(spark, {"A": 3, "B": 2, "C": 2, "D": 2})).collect()
    assert sorted(r.product_id for r in four) == ["A", "B", "C", "D"]
    three = E.top_products(_views(spark, {"A": 3, "B": 3, "C": 3, "D": 2})).collect()
    assert sorted(r.product_id for r in three) == ["A", "B", "C"]


def test_page_views_read_from_details(spark):
    rows = [
        ("u1", "view_product", ts("2024-03-01 00:00:00"), "P", '{"pageViews": "7"}'),
        ("u2", "view_product", ts("2024-03-01 00:00:00"), "P", '{"pageViews": 7}'),
        ("u3", "view_product", ts("2024-03-01 00:00:00"), "P", '{"pageViews": "x"}'),
        ("u4", "view_product", ts("2024-03-01 00:00:00"), "P", '{"price": 1}'),
        ("u5", "view_product", ts("2024-03-01 00:00:00"), "P", '{"pageViews": 7.9}'),
        ("u6", "view_product", ts("2024-03-01 00:00:00"), "P", '{"pageViews": true}'),
        ("u7", "view_product", ts("2024-03-01 00:00:00"), "P", '{"pageViews": 7,'),
        ("u8", "View_Product", ts("2024-03-01 00:00:00"), "P", '{"pageViews": 100}'),
    ]
    got = E.product_views(log_of(spark, rows)).collect()
    assert [(r.product_id, r.unique_viewers, r.page_views) for r in got] == [("P", 7, 21)]


def test_unreadable_page_views_take_a_rank_but_no_item(spark):
    rows = [
        ("u1", "view_product", ts("2024-03-01 00:00:00"), "A", '{"pageViews": 2}'),
        ("u2", "view_product", ts("2024-03-01 00:00:00"), "A", '{"pageViews": 3}'),
        ("u1", "view_product", ts("2024-03-01 00:00:00"), "B", "not json"),
        ("u1", "login", ts("2024-04-01 00:00:00"), None, None),
    ]
    lists = {r.year_month: r.top_products for r in E.top_products_list(log_of(spark, rows)).collect()}
    assert lists == {"2024-03": "A:5"}
    report = {r.year_month: r.top_products for r in E.monthly_activity_summary(log_of(spark, rows)).collect()}
    assert report == {"2024-03": "A:5", "2024-04": None}


def test_null_month_is_first_in_the_report(spark):
    rows = [
        ("u1", "login", None, None, None),
        ("u1", "login", ts("2024-03-01 00:00:00"), None, None),
        ("u2", "login", ts("2024-04-01 00:00:00"), None, None),
    ]
    months = [r.year_month for r in E.monthly_activity_summary(log_of(spark, rows)).collect()]
    assert months == [None, "2024-04", "2024-03"]


def test_cohort_sizes_sum_to_users(spark):
    log = example_log(spark)
    sizes = sum(r.cohort_size for r in E.cohort_retention(log).collect())
    assert sizes == E.first_activity(log).count()
