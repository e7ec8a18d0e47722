"""Scanning only what has arrived since the last scan.

Each day's arrivals are judged against all that is known by then. What is known of earlier
rows are summaries that can be added up, stored for each day: count, mean and squared
deviations of numeric columns, counts of texts, and rows and NULLs by month. A scan reads the
new rows and the summaries, never the earlier rows, and its work doesn't grow with the table.

Several days may be caught up with at once; each is judged as if it had been scanned alone.
"""

from __future__ import annotations

import datetime as dt
from math import sqrt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from actiscope.functions.months import month_index
from actiscope.operators import anomalies as A
from actiscope.operators.joins import filter_join, materialize
from actiscope.sources.schemas import FINDINGS
from actiscope.sources.tables import TableStore, read_table, state_folder

#: The stored tables, each with a folder for each day.
NUMBERS, TEXTS, MONTHS, FOUND = "numbers", "texts", "months", "findings"
SCAN = "scan_date"
#: Summaries of a column: values, mean and summed squared deviations.
Summary = tuple[int, float, float]


def together(a: Summary, b: Summary) -> Summary:
    """The summary of two sets of values from theirs."""
    n = a[0] + b[0]
    if not a[0] or not b[0]:
        return a if a[0] else b
    apart = b[1] - a[1]
    return n, a[1] + apart * b[0] / n, a[2] + b[2] + apart**2 * a[0] * b[0] / n


class ArrivalScans:
    """Scans of a table by its datetime column ``ts``, one for each day of its column ``arrived``."""

    def __init__(self, store: TableStore, ts: str, arrived: str, last: dt.date, zscore: float = 3, rare_ratio: float = 0.05):
        self.store, self.ts, self.arrived, self.last = store, ts, arrived, last
        self.zscore, self.rare_ratio = zscore, rare_ratio

    def _stored(self, name: str) -> DataFrame:
        return self.store.read(name).withColumn(SCAN, F.col(SCAN).cast("date"))

    def scan(self, df: DataFrame) -> DataFrame:
        """Scan the days that have not been scanned; returns the findings of all scans.

        Arrivals after ``last`` belong to the scan of that day, and rows without an arrival to none.
        """
        finished = self._stored(FOUND).agg(F.max(SCAN)).first()[0] if self.store.exists(FOUND) else None
        day = F.least(F.to_date(self.arrived), F.lit(self.last))
        new = df.withColumn(SCAN, day).where(F.col(SCAN).isNotNull())
        new = new.where(F.col(SCAN) > F.lit(finished)) if finished else new
        fields = A._fields(df, self.ts, None, A.CHECKED_FAMILIES)
        of = lambda *families: [f for f in fields if A.column_family(f.dataType) in families]
        self._summarise(new, fields, of(A.NUMERIC), of(A.CATEGORICAL))
        days = [r[0] for r in new.select(SCAN).distinct().collect()]  # a calendar bounds how many there are
        if days:
            found = self._cells(new, of(A.NUMERIC), of(A.TEMPORAL)).unionByName(self._rare(new, of(A.CATEGORICAL), days))
            found = found.unionByName(self._of_months(fields, days))
            # A day without findings is stored by an empty one, so that it counts as scanned.
            marks = self.store.spark.createDataFrame([(d,) for d in days], f"{SCAN} date")
            self.store.save(found.unionByName(marks, allowMissingColumns=True), FOUND, partition_by=[SCAN])
        return self._stored(FOUND).where(F.col("check_type").isNotNull()).select(SCAN, *FINDINGS.fieldNames())

    def _summarise(self, new: DataFrame, fields: list, numeric: list, texts: list) -> None:
        figures = [F.count(F.lit(1)).alias("rows")]
        for i, f in enumerate(numeric):
            x = A._finite_double(A.col(f.name), f.dataType)
            figures += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), (F.var_pop(x) * F.count(x)).alias(f"s{i}")]
        self.store.save(new.groupBy(SCAN).agg(*figures), NUMBERS, partition_by=[SCAN])
        cells = A._text_cells(new, [f.name for f in texts], [F.col(SCAN)])
        self.store.save(cells.groupBy(SCAN, "column_name", "value").agg(F.count(F.lit(1)).alias("n")), TEXTS, partition_by=[SCAN])
        month = month_index(A.col(A.resolve_column(new, self.ts))).alias("_m")
        nulls = [F.count_if(A.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
        self.store.save(new.groupBy(SCAN, month).agg(F.count(F.lit(1)).alias("_rows"), *nulls), MONTHS, partition_by=[SCAN])

    def _cells(self, new: DataFrame, numeric: list, temporal: list) -> DataFrame:
        """Outliers and dates out of range among the new rows, by the mean and deviation known on their day."""
        known: list[Summary] = [(0, 0.0, 0.0)] * len(numeric)
        bounds = []
        for row in self._stored(NUMBERS).orderBy(SCAN).collect():  # a row for each day
            known = [together(k, (row[f"n{i}"], row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0)) for i, k in enumerate(known)]
            spread = [(mean, sqrt(squares / (n - 1)) or None) if n > 1 else (None, None) for n, mean, squares in known]
            bounds.append((row[SCAN], *[x for pair in spread for x in pair]))
        names = "".join(f", _mean{i} double, _deviation{i} double" for i in range(len(numeric)))
        judged = new.join(F.broadcast(self.store.spark.createDataFrame(bounds, f"{SCAN} date{names}")), SCAN)
        checks = A.date_range_checks(temporal, as_of=F.date_add(SCAN, 1))
        for i, f in enumerate(numeric):
            far = F.abs(A._finite_double(A.col(f.name), f.dataType) - F.col(f"_mean{i}")) / F.col(f"_deviation{i}") > float(self.zscore)
            checks.append(A.CellCheck(f.name, far, A.col(f.name), f"ZSCORE > {A._label(self.zscore)}"))
        return A.cell_findings(judged, self.ts, checks, keep=(SCAN,))

    def _rare(self, new: DataFrame, texts: list, days: list[dt.date]) -> DataFrame:
        """New rows with a text that is rare by the counts known on their day."""
        counts, so_far = self._stored(TEXTS), lambda *by: Window.partitionBy(*by).orderBy(SCAN)
        value = counts.withColumns({"known": F.sum("n").over(so_far("column_name", "value")), "first": F.row_number().over(so_far("column_name", "value")) == 1})
        column = value.groupBy("column_name", SCAN).agg(F.sum("n").alias("rows"), F.count_if("first").alias("texts"))
        column = column.withColumns({x: F.sum(x).over(so_far("column_name")) for x in ("rows", "texts")})
        p, q = A._ratio_parts(self.rare_ratio)
        rare = value.where(F.col("value").isNotNull() & F.col(SCAN).isin(days)).join(column, ["column_name", SCAN])
        rare = rare.where(F.col("known") * F.col("texts") * q < F.col("rows") * p)
        date = A.timestamp_text(A.col(A.resolve_column(new, self.ts))).alias("date_info")
        cells = A._text_cells(new, [f.name for f in texts], [F.col(SCAN), date]).where(F.col("value").isNotNull())
        found = filter_join(cells, rare, [SCAN, "column_name", "value"])
        return found.select(SCAN, "date_info", "column_name", "value", F.lit(A._rare_label(self.rare_ratio)).alias("check_type"))

    def _of_months(self, fields: list, days: list[dt.date]) -> DataFrame:
        """Findings about the months that rows arrived for, by the counts known on each day.

        There is one row for each day and month known by then, which a calendar bounds.
        """
        months = materialize(self._stored(MONTHS))
        every = months.select("_m").distinct().join(months.where(F.col(SCAN).isin(days)).select(SCAN).distinct())
        known = every.alias("e").join(months.alias("k"), F.expr(f"e._m <=> k._m AND k.{SCAN} <= e.{SCAN}"))
        sums = [F.sum(c).alias(c) for c in months.columns if c not in (SCAN, "_m")]
        known = known.groupBy(F.col(f"e.{SCAN}").alias(SCAN), F.col("e._m").alias("_m")).agg(*sums, F.max(F.expr(f"k.{SCAN} = e.{SCAN}")).alias("new"))
        known = materialize(known)
        counts = known.where("_m IS NOT NULL").select(SCAN, "_m", F.col("_rows").alias("n"), "new")
        changes = A.row_count_change_findings(counts, by=(SCAN,), keep=(SCAN, "new")).where("new").drop("new")
        return changes.unionByName(A.null_rate_findings(known.where("new"), fields, keep=(SCAN,)))


def scan_new_device_pings(spark: SparkSession, tables_dir: str, last: dt.date = dt.date(2024, 6, 30)) -> DataFrame:
    """The findings about each day's arrivals, as they were judged on that day."""
    store = TableStore(spark, state_folder(spark, "arrival_scans", tables_dir))
    return ArrivalScans(store, "pinged_at", "received_at", last).scan(read_table(spark, tables_dir, "device_pings"))
