"""Engagement analytics over an activity log.

Every operator takes a log with the five log columns (details as JSON text or as a
VARIANT) and returns a DataFrame. Months are calendar months of
``activity_timestamp``; NULL timestamps form one NULL month. Users are compared as
exact text and the NULL user is kept as its own group where the rules say so.

Plan shape. The report needs per-month counts, per-user first and second months
and per-month product views. Instead of joining the log back to its users, the log
is first reduced to one row per (user, month) - map-side partial aggregation makes
a hot user cheap - and every retention figure is derived from that reduction, whose
size is bounded by users x months, not by rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actiscope.functions.json import json_bigint, parse_details
from actiscope.functions.months import month_index, month_start_of, year_month_of
from actiscope.functions.text import half_up_ratio, hundredths_text, rounded_ratio

_M = "_month"


def _details(log: DataFrame) -> Column:
    if dict(log.dtypes)["activity_details"] == "variant":
        return F.col("activity_details")
    return parse_details(F.col("activity_details"))


def _with_month(log: DataFrame) -> DataFrame:
    return log.withColumn(_M, month_index(F.col("activity_timestamp")))


def monthly_active_users(log: DataFrame) -> DataFrame:
    """Distinct non-NULL users per calendar month: ``month_start, year_month, mau``."""
    return (
        _with_month(log)
        .groupBy(_M)
        .agg(F.countDistinct("user_id").alias("mau"))
        .select(
            month_start_of(F.col(_M)).alias("month_start"),
            year_month_of(F.col(_M)).alias("year_month"),
            F.col("mau").cast("long").alias("mau"),
        )
    )


def _month_totals(log: DataFrame) -> DataFrame:
    """One row per month: all rows and distinct non-NULL users."""
    return _with_month(log).groupBy(_M).agg(
        F.count(F.lit(1)).alias("total_activity_cnt"),
        F.countDistinct("user_id").alias("mau"),
    )


def activities_per_user(log: DataFrame) -> DataFrame:
    """All rows of the month over its active users, rounded half up to six decimals."""
    t = _month_totals(log)
    return t.select(
        year_month_of(F.col(_M)).alias("year_month"),
        F.col("total_activity_cnt").cast("long").alias("total_activity_cnt"),
        F.col("mau").cast("long").alias("mau"),
        rounded_ratio(F.col("total_activity_cnt"), F.col("mau"), 6).alias("avg_activities_per_user"),
    )


def first_activity(log: DataFrame) -> DataFrame:
    """Each user's earliest non-NULL activity time (NULL users form one row)."""
    return log.groupBy("user_id").agg(F.min("activity_timestamp").alias("first_activity_ts"))


def user_months(log: DataFrame) -> DataFrame:
    """One row per (user, month): the rows and the earliest time of that user in that month."""
    return _with_month(log).groupBy("user_id", _M).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("activity_timestamp").alias("month_first_ts"),
    )


def user_first_months(um: DataFrame) -> DataFrame:
    """Per user from :func:`user_months`: first time, first month and the next month active.

    A user's active months are bounded by the log's span, so the sorted list of
    (month, first time) kept per user stays small however many rows the user has.
    """
    months = F.array_sort(
        F.collect_list(F.when(F.col(_M).isNotNull(), F.struct(F.col(_M).alias("m"), F.col("month_first_ts").alias("ts"))))
    )
    per_user = um.groupBy("user_id").agg(
        F.min("month_first_ts").alias("first_activity_ts"),
        months.alias("_months"),
    )
    first, second = F.get(F.col("_months"), 0), F.get(F.col("_months"), 1)
    return per_user.select(
        "user_id",
        "first_activity_ts",
        first["m"].alias("cohort_month"),
        second["m"].alias("second_month"),
        second["ts"].alias("second_month_activity_ts"),
        (F.col("user_id").isNotNull() & (second["m"] == first["m"] + 1)).alias("retained"),
    )


def second_month_activity(log: DataFrame) -> DataFrame:
    """Earliest activity in a calendar month (year and month) other than the first one."""
    u = user_first_months(user_months(log))
    return u.where(F.col("user_id").isNotNull() & F.col("second_month_activity_ts").isNotNull()).select(
        "user_id", "second_month_activity_ts"
    )


def _cohorts(users: DataFrame) -> DataFrame:
    return users.groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        F.count_if(F.coalesce(F.col("retained"), F.lit(False))).alias("retained"),
    )


def cohort_retention(log: DataFrame) -> DataFrame:
    """Share of each month's new users who are active again in the very next calendar month."""
    c = _cohorts(user_first_months(user_months(log)))
    return c.select(
        year_month_of(F.col("cohort_month")).alias("year_month"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("retained").cast("long").alias("retained"),
        rounded_ratio(F.col("retained"), F.col("cohort_size"), 6).alias("retention_rate"),
    )


def _product_views_by_index(log: DataFrame, activity_type: str, key: str) -> DataFrame:
    views = _with_month(log).where(F.col("activity_type") == F.lit(activity_type))
    views = views.select(_M, "product_id", "user_id", json_bigint(_details(views), key).alias("_pv"))
    return views.groupBy(_M, "product_id").agg(
        F.countDistinct("user_id").cast("long").alias("unique_viewers"),
        F.sum("_pv").cast("long").alias("page_views"),
    )


def product_views(log: DataFrame, activity_type: str = "view_product", key: str = "pageViews") -> DataFrame:
    """Per month and product over view rows: distinct viewers and the sum of a details field."""
    pv = _product_views_by_index(log, activity_type, key)
    return pv.select(year_month_of(F.col(_M)).alias("year_month"), "product_id", "unique_viewers", "page_views")


def _top_by_index(log: DataFrame, k: int) -> DataFrame:
    pv = _product_views_by_index(log, "view_product", "pageViews")
    w = Window.partitionBy(_M).orderBy(F.col("unique_viewers").desc())
    return pv.withColumn("rnk", F.rank().over(w).cast("long")).where(F.col("rnk") <= k)


def top_products(log: DataFrame, k: int = 3) -> DataFrame:
    """Each month's top-k products by distinct viewers, ties kept (3, 2, 2, 2 keeps four)."""
    t = _top_by_index(log, k)
    return t.select(
        year_month_of(F.col(_M)).alias("year_month"), "product_id", "unique_viewers", "page_views", "rnk"
    )


def _top_lists_by_index(top: DataFrame) -> DataFrame:
    item = F.concat(F.col("product_id"), F.lit(":"), F.col("page_views").cast("string"))
    entry = F.when(item.isNotNull(), F.struct(F.col("rnk"), F.col("product_id"), item.alias("item")))
    items = F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["item"])
    return top.groupBy(_M).agg(
        F.when(F.size(items) > 0, F.array_join(items, ", ")).alias("top_products"),
    )


def top_products_list(log: DataFrame, k: int = 3) -> DataFrame:
    """'product:page_views' items of the month's top products, by rank then product id."""
    lists = _top_lists_by_index(_top_by_index(log, k))
    return lists.select(year_month_of(F.col(_M)).alias("year_month"), "top_products")


def retention_text(retained: Column, cohort_size: Column, retention_format: str) -> Column:
    """Retention as report text: a fraction with '%' appended, or a true percentage."""
    factor = {"fraction": 1, "percent": 100}[retention_format]
    hundredths = F.when(cohort_size > 0, half_up_ratio(retained * factor, cohort_size, 2)).otherwise(F.lit(0))
    return F.concat(hundredths_text(hundredths), F.lit("%"))


def _month_entries(um: DataFrame) -> DataFrame:
    """Per month: rows, active users, cohort size and retained users, from one per-user pass.

    Each user's active months are gathered once (sorted, bounded by the log's span)
    and turned back into one entry per active month; the first entry also carries
    the user's cohort membership and retention. One aggregation by month then gives
    every monthly figure, so the log is reduced to (user, month) only once.
    """
    months = F.array_sort(
        F.collect_list(
            F.when(
                F.col(_M).isNotNull(),
                F.struct(F.col(_M).alias("m"), F.col("month_first_ts").alias("ts"), F.col("rows").alias("rows")),
            )
        )
    )
    per_user = um.groupBy("user_id").agg(
        months.alias("_months"),
        F.sum(F.when(F.col(_M).isNull(), F.col("rows"))).alias("_null_rows"),
    )
    second = F.get(F.col("_months"), 1)
    entries = F.transform(
        F.col("_months"),
        lambda e, i: F.struct(
            e["m"].alias("m"),
            e["rows"].alias("rows"),
            (i == 0).alias("cohort"),
            ((i == 0) & F.col("user_id").isNotNull() & F.coalesce(second["m"] == e["m"] + 1, F.lit(False))).alias("retained"),
        ),
    )
    null_entry = F.when(
        F.col("_null_rows").isNotNull(),
        F.array(
            F.struct(
                F.lit(None).cast("int").alias("m"),
                F.col("_null_rows").alias("rows"),
                (F.size("_months") == 0).alias("cohort"),
                F.lit(False).alias("retained"),
            )
        ),
    ).otherwise(F.array())
    exploded = per_user.select("user_id", F.explode(F.concat(entries, null_entry)).alias("_e"))
    return exploded.groupBy(F.col("_e.m").alias(_M)).agg(
        F.sum("_e.rows").alias("total_activity_cnt"),
        F.count("user_id").alias("mau"),
        F.count_if("_e.cohort").alias("cohort_size"),
        F.count_if("_e.retained").alias("retained"),
    )


def monthly_activity_summary(log: DataFrame, k: int = 3, retention_format: str = "fraction") -> DataFrame:
    """The monthly engagement report, newest month first (the NULL month first of all).

    ``retention_format="fraction"`` prints the retained share with '%' appended (3 of
    8 gives '0.38%'); ``"percent"`` prints a true percentage ('37.50%'). A month with
    no cohort has '0.00%'; a month with no viewed product a NULL list,
    and so has the NULL month.
    """
    months = _month_entries(user_months(log))
    lists = _top_lists_by_index(_top_by_index(log, k)).withColumnRenamed(_M, "_t")
    joined = months.join(lists, months[_M] == lists["_t"], "left")
    return joined.select(
        year_month_of(F.col(_M)).alias("year_month"),
        F.col("mau").cast("long").alias("mau"),
        retention_text(F.col("retained"), F.col("cohort_size"), retention_format).alias("retention_rate"),
        rounded_ratio(F.col("total_activity_cnt"), F.col("mau"), 6).alias("avg_activities_per_user"),
        F.col("top_products"),
    ).orderBy(F.col("year_month").desc_nulls_first())
