"""Iterated three-sigma outlier removal.

Round k takes the mean and sample deviation of each column's values that earlier
rounds kept and removes those more than ``threshold`` deviations away; a column
stops when a round removes nothing or its deviation is NULL or 0. The table stays
as it is: a round is one aggregation over it for all columns still running, and
only removed values become rows of their own. Each round removes a value or ends
its column, so no limit on rounds is needed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from actiscope.functions.text import timestamp_text
from actiscope.operators.anomalies import NUMERIC, _fields, _finite_double, col, resolve_column


def _outside(x: Column, bounds: tuple[float, float], threshold: float) -> Column:
    mean, deviation = bounds
    return F.abs(x - F.lit(mean)) / F.lit(deviation) > F.lit(float(threshold))


def _kept(x: Column, rounds: list[tuple[float, float]], threshold: float) -> Column:
    """The value where no round so far removed it, else NULL."""
    if not rounds:
        return x
    return F.when(~reduce(Column.__or__, [_outside(x, b, threshold) for b in rounds]), x)


def iterative_zscore_outliers(df: DataFrame, ts: str, cols: list[str] | None = None, threshold: float = 3) -> DataFrame:
    """``date_info, column_name, value, round`` for every value removed by the iterated test."""
    values = {f.name: _finite_double(col(f.name), f.dataType) for f in _fields(df, ts, cols, (NUMERIC,))}
    rounds: dict[str, list[tuple[float, float]]] = {name: [] for name in values}
    counts: dict[str, int] = {}
    running = list(values)
    while running:
        figures = []
        for i, name in enumerate(running):
            kept = _kept(values[name], rounds[name], threshold)
            figures += [F.count(kept).alias(f"n{i}"), F.avg(kept).alias(f"m{i}"), F.stddev_samp(kept).alias(f"s{i}")]
        row, still = df.agg(*figures).first(), []
        for i, name in enumerate(running):
            n, mean, deviation = row[f"n{i}"], row[f"m{i}"], row[f"s{i}"]
            if counts.get(name) == n:  # the last round removed nothing
                rounds[name].pop()
            elif deviation:
                rounds[name].append((mean, deviation))
                counts[name] = n
                still.append(name)
        running = still

    cells = []
    for name, x in values.items():
        if rounds[name]:
            removed = [F.when(_outside(x, b, threshold), F.lit(k)) for k, b in enumerate(rounds[name], start=1)]
            number = F.coalesce(*removed).cast("long")
            cell = F.struct(F.lit(name).alias("column_name"), col(name).cast("string").alias("value"), number.alias("round"))
            cells.append(F.when(number.isNotNull(), cell))
    if not cells:
        return df.sparkSession.createDataFrame([], "date_info string, column_name string, value string, round bigint")
    found = F.filter(F.array(*cells), lambda cell: cell.isNotNull())
    dated = df.select(timestamp_text(col(resolve_column(df, ts))).alias("date_info"), F.explode(found).alias("_cell"))
    return dated.select("date_info", "_cell.*")
