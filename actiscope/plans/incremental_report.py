"""The monthly report over a log that grows by feeds, without computing it anew.

Beside the log the job stores, by month, what each user did in it (rows and first time) and
who was new in it. A feed adds rows to a few months. Only these months are read from the log.
Who becomes new earlier, or is retained now, follows from the stored months of the feed's own
users, and so do the other months whose retention changes. All other months keep their files
and their report rows.

The log is extended last. Everything written before depends on nothing but the log as it was
and the feed, so a round that broke off is simply run again, and a repeated round finds its
events in the log and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.functions.months import month_index, year_month_of
from actiscope.functions.text import rounded_ratio
from actiscope.operators import engagement
from actiscope.operators.joins import materialize, null_safe_filter_join
from actiscope.operators.merge import IDENTITY, unmatched_events
from actiscope.plans.feed_jobs import parsed_events
from actiscope.sources.schemas import MONTHLY_SUMMARY
from actiscope.sources.tables import TableStore, read_table, state_folder

#: The stored tables, each with a folder for each month.
LOG, USER_MONTHS, NEW_USERS, REPORT = "log", "user_months", "new_users", "report"
_SUMMARY = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MONTHLY_SUMMARY.fields)
SCHEMAS = {
    LOG: "user_id string, activity_type string, activity_timestamp timestamp_ntz, product_id string, activity_details string, month int",
    USER_MONTHS: "user_id string, rows bigint, month_first_ts timestamp_ntz, month int",
    NEW_USERS: "user_id string, retained boolean, month int",
    REPORT: f"{_SUMMARY}, last_changed_round bigint, month int",
}
#: The month of rows without a time.
NO_MONTH = -1


class IncrementalReport:
    """The report and its state under ``root``: :meth:`start` it with a log once, then :meth:`merge` feed after feed."""

    def __init__(self, spark: SparkSession, root: str, k: int = 3, retention_format: str = "fraction"):
        self.spark, self.store = spark, TableStore(spark, root)
        self.k, self.retention_format = k, retention_format

    def stored(self, name: str) -> DataFrame:
        if self.store.exists(name):
            return self.store.read(name, SCHEMAS[name])
        return self.spark.createDataFrame([], SCHEMAS[name])

    def _save(self, name: str, rows: DataFrame, mode: str = "overwrite") -> None:
        self.store.save(rows, name, mode=mode, partition_by=["month"])

    def start(self, log: DataFrame) -> None:
        """Take over ``log`` and report on it, unless that has been done."""
        if not self.store.exists(LOG):
            self._add(log.select(*IDENTITY, F.col("activity_details").cast("string")), 0, first=True)

    def merge(self, events: DataFrame, number: int) -> None:
        """Round ``number``: add the events that the log doesn't hold, and renew what they change."""
        events = materialize(events)
        held = self.stored(LOG).where(F.col("month").isin(_months(_with_month(events))))
        self._add(unmatched_events(held, events), number)

    def _add(self, rows: DataFrame, number: int, first: bool = False) -> None:
        rows = materialize(_with_month(rows))
        touched = _months(rows)
        if not touched:
            return
        active = self.stored(LOG).where(F.col("month").isin(touched)).unionByName(rows)
        users = engagement.user_months(active).select(
            "user_id", "rows", "month_first_ts", F.coalesce("_month", F.lit(NO_MONTH)).cast("int").alias("month")
        )
        users = materialize(users)
        moved, members = self._new_users(None if first else rows.select("user_id"), users, touched)
        report = materialize(self._report_rows(active, users, touched, members, moved, number))
        self._save(REPORT, report)
        self._save(NEW_USERS, members)
        self._save(USER_MONTHS, users)
        self._save(LOG, rows, mode="overwrite" if first else "append")

    def _new_users(self, changed: DataFrame | None, users: DataFrame, touched: list[int]) -> tuple[list[int], DataFrame]:
        """The months whose new users, or their return in the next month, differ now, and these months' new users.

        ``changed`` holds the users who may differ; None stands for all. A month that nobody is
        new in any more keeps one row with ``retained`` NULL, so that its old files are replaced.
        """
        theirs = users.unionByName(self.stored(USER_MONTHS).where(~F.col("month").isin(touched)))
        before = self.stored(NEW_USERS).where(F.col("retained").isNotNull())
        others = before
        if changed is not None:
            changed = materialize(changed.distinct())
            theirs = null_safe_filter_join(theirs, changed, ["user_id"])
            others = null_safe_filter_join(before, changed, ["user_id"], "left_anti")
            before = null_safe_filter_join(before, changed, ["user_id"])
        months = theirs.where(F.col("month") != NO_MONTH).groupBy("user_id").agg(F.collect_set("month").alias("months"))
        start = F.array_min("months")
        again = F.col("user_id").isNotNull() & F.array_contains("months", start + 1)
        now = materialize(months.select("user_id", again.alias("retained"), start.alias("month")))
        moved = _months(now.exceptAll(before).unionByName(before.exceptAll(now)))
        marks = self.spark.createDataFrame([(None, None, m) for m in moved], SCHEMAS[NEW_USERS])
        return moved, materialize(others.unionByName(now).where(F.col("month").isin(moved)).unionByName(marks))

    def _report_rows(
        self, active: DataFrame, users: DataFrame, touched: list[int], members: DataFrame, moved: list[int], number: int
    ) -> DataFrame:
        """The report rows of all months that may differ, with the round in which they last did."""
        counts = users.groupBy("month").agg(F.sum("rows").alias("rows"), F.count("user_id").alias("users"))
        lists = engagement.top_products_list(active, self.k).withColumnsRenamed({"year_month": "of", "top_products": "top"})
        index = F.when(F.col("month") != NO_MONTH, F.col("month"))
        figures = counts.withColumn("of", year_month_of(index)).join(lists, "of", "left")
        size, retained = F.count("retained"), F.count_if("retained")
        cohorts = members.groupBy("month").agg(engagement.retention_text(retained, size, self.retention_format).alias("rate"))
        old = self.stored(REPORT).where(F.col("month").isin(touched + moved))
        both = old.join(figures, "month", "full").join(cohorts, "month", "left")
        renew = lambda new, name: F.when(F.col("rows").isNotNull(), new).otherwise(F.col(name)).alias(name)
        new = F.struct(
            F.when(F.col("month") != NO_MONTH, year_month_of(F.col("month"))).alias("year_month"),
            renew(F.col("users"), "mau"),
            F.coalesce("rate", "retention_rate", F.lit("0.00%")).alias("retention_rate"),
            renew(rounded_ratio(F.col("rows"), F.col("users"), 6), "avg_activities_per_user"),
            renew(F.col("top"), "top_products"),
        )
        same = F.struct(*MONTHLY_SUMMARY.fieldNames()).eqNullSafe(new) & F.col("last_changed_round").isNotNull()
        changed = F.when(same, F.col("last_changed_round")).otherwise(F.lit(number)).cast("long")
        return both.select(new.alias("new"), changed.alias("last_changed_round"), "month").select("new.*", "last_changed_round", "month")

    def report(self) -> DataFrame:
        """One row for each month, newest first, the month without times first of all."""
        return self.stored(REPORT).drop("month").orderBy(F.col("year_month").desc_nulls_first())


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.withColumn("month", F.coalesce(month_index(F.col("activity_timestamp")).cast("int"), F.lit(NO_MONTH)))


def _months(rows: DataFrame) -> list[int]:
    """The months of some rows; a calendar bounds how many there are."""
    return sorted(r["month"] for r in rows.select("month").distinct().collect())


def refresh_monthly_summary_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report after the feed and its next deliveries were merged into the log, with the round that last changed each month."""
    job = IncrementalReport(spark, state_folder(spark, "incremental_report", tables_dir))
    job.start(read_table(spark, tables_dir, "activity_log"))
    for number, feed in enumerate(("activity_feed", "activity_feed_resend"), start=1):
        job.merge(parsed_events(read_table(spark, tables_dir, feed)), number)
    return job.report()
