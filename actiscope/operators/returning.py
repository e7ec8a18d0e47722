"""Which of a month's new users will be active again in the next month."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiscope.functions.months import month_index

COUNTED_TYPES = ("view_product", "add_to_cart", "purchase", "search", "wishlist")


def _first_months(log: DataFrame) -> DataFrame:
    """Per user: the first month, what the user did in it, and whether the next month has activity.

    The log is first reduced to one row for each user and month, combined before the shuffle.
    """
    ts = F.col("activity_timestamp")
    day = F.dayofmonth(ts)
    left = F.dayofmonth(F.last_day(ts.cast("date"))) - day
    months = log.groupBy("user_id", month_index(ts).alias("month")).agg(
        F.log1p(F.count(F.lit(1))).alias("rows"),
        F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), day))).cast("double").alias("days"),
        F.min(left).cast("double").alias("idle_days"),
        F.max(left).cast("double").alias("days_since_first"),
        *[F.log1p(F.count_if(F.col("activity_type") == kind)).alias(kind) for kind in COUNTED_TYPES],
    )
    facts = [c for c in months.columns if c != "user_id"]
    users = months.groupBy("user_id").agg(F.min(F.struct(*facts)).alias("first"), F.collect_set("month").alias("active"))
    returned = F.array_contains("active", F.col("first.month") + 1)
    return users.select("user_id", "first.*", returned.cast("double").alias("returned"))


def next_month_return_scores(log: DataFrame, month_end: dt.date) -> DataFrame:
    """The probability that each new user of the month before ``month_end`` returns in the month after it.

    A logistic regression learns from earlier months' new users. Only rows before
    ``month_end``, the first day of a month, are read, so later activity changes no score.
    Without earlier users to learn from, every score is 0.5.
    """
    known = log.where(F.col("user_id").isNotNull() & (F.col("activity_timestamp") < F.lit(month_end).cast("timestamp_ntz")))
    users = _first_months(known)
    newest = month_end.year * 12 + month_end.month - 2
    facts = [c for c in users.columns if c not in ("user_id", "month", "returned")]
    users = VectorAssembler(inputCols=facts, outputCol="facts").transform(users)
    past, new = users.where(F.col("month") < newest), users.where(F.col("month") == newest)
    if past.isEmpty():
        return new.select("user_id", F.lit(0.5).alias("return_score"))
    model = LogisticRegression(featuresCol="facts", labelCol="returned", regParam=0.001).fit(past)
    return model.transform(new).select("user_id", vector_to_array("probability")[1].alias("return_score"))
