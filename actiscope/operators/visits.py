"""What users do in one visit, and which viewed products they go on to buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actiscope.functions.json import json_decimal, json_number_bigint, parse_details
from actiscope.functions.months import month_index, year_month_of

#: A longer pause than this ends a visit. Rows of one clock half hour are always closer.
PAUSE = "INTERVAL '30' MINUTE"


def activity_sessions(log: DataFrame) -> DataFrame:
    """Each user's visits: runs of activity without a pause of more than 30 minutes.

    Rows without a user or a time are left out, and rows equal in all columns count once.
    Rows of one user and clock half hour always share a visit, so they are combined
    first. Only half hours, whose number the log's span bounds, are put in order per user;
    a crawler with a third of all rows therefore never meets in one task.
    """
    ts, viewed = F.col("activity_timestamp"), F.col("activity_type") == "view_product"
    rows = (
        log.where(F.col("user_id").isNotNull() & ts.isNotNull())
        .select("user_id", "activity_type", "activity_timestamp", "product_id", F.sha2(F.col("activity_details").cast("string"), 256).alias("details"))
        .distinct()
    )
    half_hour = ["user_id", "day", "half"]
    parts = rows.groupBy(
        "user_id",
        ts.cast("date").alias("day"),
        (F.hour(ts) * 2 + (F.minute(ts) >= 30).cast("int")).alias("half"),
        F.when(viewed, F.col("product_id")).alias("viewed"),
    ).agg(
        F.min(ts).alias("first"),
        F.max(ts).alias("last"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.bool_or(F.col("activity_type") == "purchase"), F.lit(False)).alias("purchased"),
    )
    in_order = Window.partitionBy("user_id").orderBy("day", "half")
    opens = F.lag("last").over(in_order).isNull() | (F.col("first") - F.lag("last").over(in_order) > F.expr(PAUSE))
    starts = (
        parts.groupBy(*half_hour)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .withColumn("opened", F.when(opens, F.col("first")))
        .select(*half_hour, F.last("opened", ignorenulls=True).over(in_order).alias("session_start"))
    )
    return parts.join(starts, half_hour).groupBy("user_id", "session_start").agg(
        F.max("last").alias("session_end"),
        F.sum("rows").alias("activities"),
        F.countDistinct("viewed").alias("products_viewed"),
        F.bool_or("purchased").alias("purchased"),
    )


def product_conversion(log: DataFrame) -> DataFrame:
    """Per product and month of first view: viewers, those who carted and bought it, units and revenue.

    Only what happens at or after a user's first view of the product counts, in any month.
    Rows equal in all columns count once. An unreadable price or quantity adds nothing.
    """
    ts, kind = F.col("activity_timestamp"), F.col("activity_type")
    pair = ["user_id", "product_id"]
    used = log.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & ts.isNotNull())
    viewers = (
        used.where(kind.isin("view_product", "add_to_cart", "purchase"))
        .groupBy(*pair)
        .agg(
            F.min(F.when(kind == "view_product", ts)).alias("viewed"),
            F.max(F.when(kind == "add_to_cart", ts)).alias("carted"),
            F.max(F.when(kind == "purchase", ts)).alias("bought"),
        )
        .where(F.col("viewed").isNotNull())
        .withColumn("month", month_index(F.col("viewed")))
    )
    people = viewers.groupBy("month", "product_id").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.count_if(F.col("carted") >= F.col("viewed")).alias("carted"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("buyers"),
    )
    purchases = used.where(kind == "purchase").select(*pair, ts, F.col("activity_details").cast("string").alias("details")).distinct()
    details = parse_details(F.col("details"))
    quantity = json_number_bigint(details, "quantity")
    sales = (
        purchases.select(*pair, ts, quantity.alias("n"), (json_decimal(details, "price") * quantity).alias("paid"))
        .groupBy(*pair, "activity_timestamp")
        .agg(F.sum("n").alias("n"), F.sum("paid").alias("paid"))
        .join(viewers.where("bought >= viewed").select(*pair, "viewed", "month"), pair)
        .where(ts >= F.col("viewed"))
        .groupBy("month", "product_id")
        .agg(F.sum("n").alias("units"), F.sum("paid").alias("revenue"))
    )
    return people.join(sales, ["month", "product_id"], "left").select(
        year_month_of(F.col("month")).alias("year_month"),
        "product_id",
        "viewers",
        "carted",
        "buyers",
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )
