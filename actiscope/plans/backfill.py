"""Building the monthly report table month by month, resumable after a stop.

Months are processed oldest first. Step ``m`` reads only month ``m``'s rows (a
time-range filter that reaches the Parquet scan), stores that month's counts and
top products, records the month's new users (active in ``m``, not seen in any
earlier month, NULL user included), and then finalises the previous month's row,
whose retention needed month ``m``: its cohort members active again in ``m``
when ``m`` is the very next calendar month. The newest month and the NULL month
are written last, with no next month to be retained in.

Every write replaces one month's partition (dynamic partition overwrite), and a
month is recorded as finished only after its writes, so a restarted run redoes
at most the step it was in and no month is lost, doubled or changed. With each
finished month a fingerprint of the log up to its end is recorded. A later run resumes at
the first month where rows were added, removed or edited, as who is new depends on all
earlier months.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actiscope.functions.months import month_index, month_start_of, year_month_of
from actiscope.operators import engagement
from actiscope.operators.fingerprint import FINGERPRINT, Fingerprint, added, fingerprints
from actiscope.operators.joins import materialize
from actiscope.plans.feed_jobs import SUMMARY_TABLE, source_store
from actiscope.sources.schemas import MONTHLY_SUMMARY
from actiscope.sources.tables import TableStore, read_table, state_folder

STATS, COHORTS, REPORT, DONE = "month_stats", "cohort_members", "report", "finished_months"
#: Partition value used for the NULL month.
NULL_MONTH = -1


class MonthlyBackfill:
    """Backfill of the monthly report from ``log``, with its state under ``state_root``."""

    def __init__(self, log: DataFrame, state_root: str, k: int = 3, retention_format: str = "fraction"):
        self.log = log
        self.spark: SparkSession = log.sparkSession
        self.state = TableStore(self.spark, state_root)
        self.k = k
        self.retention_format = retention_format

    def _read(self, name: str, schema: str) -> DataFrame:
        if self.state.folder_exists(self.state.path(name)):
            return self.spark.read.schema(schema).parquet(self.state.path(name))
        return self.spark.createDataFrame([], schema)

    def _write(self, df: DataFrame, name: str, month: int) -> None:
        self.state.save(df.withColumn("month", F.lit(month)), name, partition_by=["month"])

    def months(self) -> dict[int, Fingerprint]:
        """The log's calendar months, oldest first, and a fingerprint of the log up to the end of each (one row per month reaches the Spark driver)."""
        rows = self.log.withColumn("month", month_index(F.col("activity_timestamp"))).where(F.col("month").isNotNull())
        marks = sorted(tuple(r) for r in fingerprints(_hashable(rows), "month").collect())
        return dict(zip((m for m, *_ in marks), accumulate((tuple(mark) for _, *mark in marks), added), strict=True))

    def finished(self) -> dict[int, Fingerprint]:
        """Finished months and the fingerprint that the log had up to the end of each."""
        return {r["month"]: (r["rows"], r["low"], r["high"]) for r in self._read(DONE, f"{FINGERPRINT}, month int").collect()}

    def _rows_of(self, m: int) -> DataFrame:
        start = month_start_of(F.lit(m)).cast("timestamp_ntz")
        end = month_start_of(F.lit(m + 1)).cast("timestamp_ntz")
        ts = F.col("activity_timestamp")
        return self.log.where((ts >= start) & (ts < end))

    def _month_stats(self, rows: DataFrame) -> DataFrame:
        totals = engagement.activities_per_user(rows)
        tops = engagement.top_products_list(rows, self.k)
        return totals.join(tops, totals["year_month"] == tops["year_month"], "left").select(
            totals["year_month"], "mau", "avg_activities_per_user", "top_products"
        )

    def _finalise(self, month: int, cohort: DataFrame, active_next: DataFrame | None) -> None:
        """Write the report row of ``month`` from its stats and its cohort's retention."""
        if active_next is None:
            size, retained = cohort.count(), 0
        else:
            counts = with_return(cohort, active_next).agg(F.count(F.lit(1)).alias("size"), F.count("_next").alias("retained")).first()
            size, retained = counts["size"], counts["retained"]
        stats = self._read(STATS, "year_month string, mau bigint, avg_activities_per_user double, top_products string, month int")
        row = stats.where(F.col("month") == month).select(
            "year_month",
            "mau",
            engagement.retention_text(F.lit(retained), F.lit(size), self.retention_format).alias("retention_rate"),
            "avg_activities_per_user",
            "top_products",
        )
        self._write(row, REPORT, month)

    def _cohort(self, month: int) -> DataFrame:
        return self._read(COHORTS, "user_id string, month int").where(F.col("month") == month)

    def step(self, months: list[int], i: int, mark: Fingerprint) -> None:
        """Process month ``months[i]``, to whose end the log has the fingerprint ``mark``, and finalise the month before it."""
        m = months[i]
        rows = self._rows_of(m)
        self._write(self._month_stats(rows), STATS, m)
        active = materialize(rows.select("user_id").distinct())
        earlier = self._read(COHORTS, "user_id string, month int").where(F.col("month") < m)
        self._write(never_seen(active, earlier), COHORTS, m)
        if i > 0:
            p = months[i - 1]
            self._finalise(p, self._cohort(p), active if m == p + 1 else None)
        self._write(self.spark.createDataFrame([mark], FINGERPRINT), DONE, m)

    def finish(self, months: list[int]) -> None:
        """Write the newest month's row and the NULL month's row."""
        if months:
            self._finalise(months[-1], self._cohort(months[-1]), None)
        null_rows = self.log.where(F.col("activity_timestamp").isNull())
        if not null_rows.isEmpty():
            stats = self._month_stats(null_rows)
            self._write(stats, STATS, NULL_MONTH)
            self._finalise(NULL_MONTH, self.spark.createDataFrame([], "user_id string"), None)

    def run(self, stop_after: int | None = None) -> None:
        """Process every unfinished month in order; ``stop_after`` stops after that many steps."""
        marks, done = self.months(), self.finished()
        months = list(marks)
        kept = next((i for i, m in enumerate(months) if done.get(m) != marks[m]), len(months))
        for steps, i in enumerate(range(kept, len(months))):
            if stop_after is not None and steps >= stop_after:
                return
            self.step(months, i, marks[months[i]])
        self.finish(months)

    def report(self) -> DataFrame:
        """The report table, newest month first, the NULL month first of all."""
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MONTHLY_SUMMARY.fields)
        return (
            self._read(REPORT, cols + ", month int")
            .select(*MONTHLY_SUMMARY.fieldNames())
            .orderBy(F.col("year_month").desc_nulls_first())
        )


def never_seen(active: DataFrame, earlier: DataFrame) -> DataFrame:
    """The users of ``active`` who are not in ``earlier``, the NULL user like any other.

    Every month is joined anew, so broadcasts would send the users through the Spark driver
    again and again; here and in :func:`with_return` both sides are shuffled instead.
    """
    seen = earlier.select(F.col("user_id").alias("_seen")).hint("merge")
    return active.join(seen, active["user_id"].eqNullSafe(seen["_seen"]), "left_anti")


def with_return(cohort: DataFrame, active_next: DataFrame) -> DataFrame:
    """The cohort's users with ``_next``, true for those in ``active_next`` and else NULL; the NULL user never returns."""
    marks = active_next.where(F.col("user_id").isNotNull()).select(F.col("user_id").alias("_u"), F.lit(True).alias("_next")).hint("merge")
    return cohort.join(marks, cohort["user_id"] == marks["_u"], "left")


def _hashable(log: DataFrame) -> DataFrame:
    """Parsed details as text again, as Spark hashes no VARIANT."""
    return log.withColumns({name: F.to_json(name) for name, kind in log.dtypes if kind == "variant"})


def backfill_monthly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill the stored monthly report over the whole log, one month at a time, from where the last call ended."""
    job = MonthlyBackfill(read_table(spark, tables_dir, "activity_log"), state_folder(spark, "backfill", tables_dir))
    job.run()
    source_store(spark, tables_dir).save(job.report(), SUMMARY_TABLE)
    return job.report()
