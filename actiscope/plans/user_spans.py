"""Active users over any span of months, from one stored sketch for each month.

Monthly figures can't be added up, as a user may be active in several months. Sketches of the
users can: the sketch of a span is the union of its months'. So the log is read once, any span
is answered from a few kilobytes a month, and new rows renew only their own month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiscope.functions.months import month_index, year_month_of
from actiscope.operators.fingerprint import FINGERPRINT, fingerprints
from actiscope.operators.joins import materialize
from actiscope.sources.tables import TableStore, read_table, state_folder

SKETCHES = "user_sketches"
_SCHEMA = f"users binary, {FINGERPRINT}, month int"
#: Two to this power is the number of a sketch's registers; the estimates deviate by 0.8%.
PRECISION = 14


class UserSketches:
    """The stored sketches of a log's months."""

    def __init__(self, store: TableStore):
        self.store = store

    def _stored(self) -> DataFrame:
        if self.store.exists(SKETCHES):
            return self.store.read(SKETCHES, _SCHEMA)
        return self.store.spark.createDataFrame([], _SCHEMA)

    def renew(self, log: DataFrame) -> list[int]:
        """Sketch the months whose users or number of rows have changed; returns these months."""
        rows = log.select(month_index(F.col("activity_timestamp")).cast("int").alias("month"), "user_id").where("month IS NOT NULL")
        marks = materialize(fingerprints(rows, "month"))
        changed = [r["month"] for r in marks.exceptAll(self._stored().select(*marks.columns)).collect()]  # bounded by the calendar
        if changed:
            rows = rows.where(F.col("month").isin(changed))
            sketches = rows.groupBy("month").agg(F.hll_sketch_agg("user_id", PRECISION).alias("users"))
            self.store.save(sketches.join(marks, "month"), SKETCHES, partition_by=["month"])
        return sorted(changed)

    def spans(self) -> DataFrame:
        """``from_month, to_month, users_estimate`` for every two of the months, from the sketches alone."""
        months = self._stored().select("month", "users")
        pairs = months.select(F.col("month").alias("start")).join(months, F.col("start") <= F.col("month"))
        so_far = F.hll_union_agg("users").over(Window.partitionBy("start").orderBy("month"))
        users = F.coalesce(F.hll_sketch_estimate(so_far), F.lit(0)).cast("double")
        return pairs.select(year_month_of(F.col("start")).alias("from_month"), year_month_of(F.col("month")).alias("to_month"), users.alias("users_estimate"))


def active_users_any_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated active users of every span of the log's months."""
    sketches = UserSketches(TableStore(spark, state_folder(spark, "user_sketches", tables_dir)))
    sketches.renew(read_table(spark, tables_dir, "activity_log"))
    return sketches.spans()
