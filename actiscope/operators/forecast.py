"""Forecasting monthly row counts from their history.

Each month's count is forecast from the ``window`` calendar months before it by a
least-squares line through those that have rows; with a single one the forecast is
that month's count, with none there is no forecast. Months from the as-of month on are
left out, as they are unfinished or come from wrong clocks.
A month misses its forecast when it deviates by more than ``max_pct`` percent.
One extra row per table forecasts the as-of month. The window runs
over one row per month, partitioned by table, so it stays small at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from actiscope.functions.months import month_index, year_month_of
from actiscope.operators.anomalies import monthly_row_counts


def forecast_from_counts(counts: DataFrame, as_of: str, window: int = 6, max_pct: float = 50) -> DataFrame:
    """From ``table_name, _m, n``: forecast, deviation and miss flag per month, plus the as-of month."""
    month = month_index(F.lit(as_of).cast("date"))
    counts = counts.where(F.col("_m") < month)
    nxt = counts.select("table_name").distinct().select("table_name", month.alias("_m"), F.lit(None).cast("long").alias("n"))
    allm = counts.unionByName(nxt)
    w = Window.partitionBy("table_name").orderBy("_m").rangeBetween(-window, -1)
    x, y = F.col("_m").cast("double"), F.col("n").cast("double")
    sums = allm.select(
        "table_name",
        "_m",
        "n",
        F.count(y).over(w).alias("k"),
        F.sum(x).over(w).alias("sx"),
        F.sum(y).over(w).alias("sy"),
        F.sum(x * y).over(w).alias("sxy"),
        F.sum(x * x).over(w).alias("sxx"),
        F.last(y, ignorenulls=True).over(w).alias("prev"),
    )
    den = F.col("k") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (F.col("k") * F.col("sxy") - F.col("sx") * F.col("sy")) / den
    intercept = (F.col("sy") - slope * F.col("sx")) / F.col("k")
    line = intercept + slope * x
    fc = F.when(F.col("k") >= 2, F.greatest(line, F.lit(0.0))).when(F.col("k") == 1, F.col("prev"))
    dev = F.when(fc > 0, (y - fc) / fc * 100)
    return sums.select(
        "table_name",
        year_month_of(F.col("_m")).alias("year_month"),
        F.col("n").alias("row_count"),
        F.round(fc, 1).alias("forecast_row_count"),
        F.round(dev, 2).alias("deviation_pct"),
        (F.abs(dev) > max_pct).alias("missed_forecast"),
    )


def forecast_monthly_row_counts(tables: dict[str, tuple[DataFrame, str]], as_of: str, window: int = 6, max_pct: float = 50) -> DataFrame:
    """Forecasts for several tables, each given as ``(DataFrame, datetime column)``."""
    parts = [monthly_row_counts(df, ts).withColumn("table_name", F.lit(name)) for name, (df, ts) in tables.items()]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return forecast_from_counts(counts, as_of, window, max_pct)
