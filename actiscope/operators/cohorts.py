"""What becomes of new users: their value over time, and activity by the profile they had."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actiscope.functions.json import json_decimal, json_number_bigint, parse_details
from actiscope.functions.months import month_index, year_month_of
from actiscope.operators.joins import filter_join, materialize


def _dated(log: DataFrame) -> DataFrame:
    """Rows with a user and a time, and their month."""
    ts = F.col("activity_timestamp")
    return log.where(F.col("user_id").isNotNull() & ts.isNotNull()).withColumn("month", month_index(ts))


def cohort_lifetime_value(log: DataFrame) -> DataFrame:
    """Per month of first activity and month since: users still active, buyers, and revenue then and to date.

    The log is reduced to a row for each user and month before anything is joined. Rows equal
    in all columns count once, and an unreadable price or quantity adds nothing.
    """
    rows, bought = _dated(log), F.col("activity_type") == "purchase"
    active = rows.groupBy("user_id", "month").agg(F.coalesce(F.bool_or(bought), F.lit(False)).alias("bought"))
    users = active.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_list(F.struct("month", "bought")).alias("months"))
    months = users.select("user_id", "cohort", F.inline("months"))
    purchases = rows.where(bought).select("user_id", "month", "activity_timestamp", "product_id", F.col("activity_details").cast("string").alias("details"))
    details = parse_details(F.col("details"))
    paid = json_decimal(details, "price") * json_number_bigint(details, "quantity")
    sales = purchases.distinct().groupBy("user_id", "month").agg(F.sum(paid).alias("paid"))
    so_far = Window.partitionBy("cohort").orderBy("since")  # a row for each month
    value = months.join(sales, ["user_id", "month"], "left").groupBy("cohort", (F.col("month") - F.col("cohort")).alias("since")).agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if("bought").alias("buyers"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
    return value.select(
        year_month_of(F.col("cohort")).alias("cohort_month"),
        F.col("since").cast("long").alias("months_since"),
        "active_users",
        "buyers",
        "revenue",
        F.sum("revenue").over(so_far).cast("decimal(28,2)").alias("revenue_to_date"),
    )


def monthly_activity_by_segment(log: DataFrame, users: DataFrame) -> DataFrame:
    """Per month, country and platform: active users, activities, new users and those who return in the next month.

    Each activity counts under the profile that its user had then: the latest version not after
    it, else the earliest. Few users ever change their profile, and only their activities are
    compared with versions row by row. All others are reduced to a row for each user and month
    before they meet the profiles, so a user with a large part of the log weighs no more than others.
    """
    upper, lower = string.ascii_uppercase, string.ascii_lowercase
    country = F.translate(F.btrim("country"), lower, upper).alias("country")
    platform = F.translate(F.btrim("platform"), upper, lower).alias("platform")
    version = F.struct("updated_at", country, platform)
    profiles = materialize(users.groupBy("user_id").agg(F.array_sort(F.collect_set(version)).alias("versions")))
    changed = profiles.where(F.size("versions") > 1)
    rows, unit = _dated(log).select("user_id", "month", "activity_timestamp"), ["user_id", "month", "country", "platform"]
    figures = [F.count(F.lit(1)).alias("rows"), F.min("activity_timestamp").alias("first")]

    steady = filter_join(rows, changed, ["user_id"], "left_anti").groupBy("user_id", "month").agg(*figures)
    steady = steady.join(profiles, "user_id", "left").select(*unit[:2], F.get("versions", F.lit(0)).alias("then"), "rows", "first")
    moving = filter_join(rows, changed, ["user_id"]).join(changed, "user_id")
    then = F.filter("versions", lambda v: v["updated_at"] <= F.col("activity_timestamp"))
    moving = moving.withColumn("then", F.coalesce(F.try_element_at(then, F.lit(-1)), F.get("versions", F.lit(0))))
    moving = moving.select("user_id", "month", "then.country", "then.platform", "activity_timestamp").groupBy(*unit).agg(*figures)

    units = steady.select(*unit[:2], "then.country", "then.platform", "rows", "first").unionByName(moving)
    # A user has a few entries for each month, so they fit into one list.
    per_user = units.groupBy("user_id").agg(F.collect_list(F.struct(*unit[1:], "rows", "first")).alias("all"), F.min("first").alias("start"))
    back = F.exists("all", lambda e: e["month"] == month_index(F.col("start")) + 1)
    entries = per_user.select("start", back.alias("back"), F.inline("all"))
    new = F.col("first") == F.col("start")
    return entries.groupBy(*unit[1:]).agg(
        F.count(F.lit(1)).alias("mau"),
        F.sum("rows").alias("activities"),
        F.count_if(new).alias("new_users"),
        F.count_if(new & F.col("back")).alias("retained"),
    ).select(year_month_of(F.col("month")).alias("year_month"), "country", "platform", "mau", "activities", "new_users", "retained")
