"""Where monthly findings come from: their rows broken down by the values of chosen columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from actiscope.functions.months import month_index
from actiscope.operators import anomalies as A
from actiscope.operators.joins import materialize

_FINDING = ["date_info", "column_name", "check_type"]


def _breakdown(df: DataFrame, ts: str, dimensions: list[str], counts: list[Column]) -> DataFrame:
    """``_m, dimension, dimension_value`` and the sums of ``counts`` over the rows with that value in that month.

    Rows are counted once for each combination of values, in one pass and combined map-side.
    Only these counts are then taken apart by dimension.
    """
    names = [A.resolve_column(df, d) for d in dimensions]
    keys = [A.col(name).cast("string").alias(f"_d{i}") for i, name in enumerate(names)]
    combined = df.groupBy(month_index(A.col(A.resolve_column(df, ts))).alias("_m"), *keys).agg(*counts)
    sums = [c for c in combined.columns if c != "_m" and not c.startswith("_d")]
    values = F.array(
        *[F.struct(F.lit(name).alias("dimension"), F.col(f"_d{i}").alias("dimension_value")) for i, name in enumerate(names)]
    )
    apart = combined.select("_m", F.explode(values).alias("_v"), *sums).select("_m", "_v.*", *sums)
    return apart.groupBy("_m", "dimension", "dimension_value").agg(*[F.sum(c).alias(c) for c in sums])


def explain_monthly_findings(df: DataFrame, ts: str, dimensions: list[str], null_pct: float = 5, change_pct: float = 50) -> DataFrame:
    """How much each value of ``dimensions`` adds to the NULL-rate and row-count findings of a table.

    One row for each finding, dimension and value in the finding's month (for row counts also in
    the month before it), NULL being a value. ``month_rows`` are the month's rows with the value.
    ``affected`` are those of them that lack the finding's column; for row counts, how many more
    they are than in the month before, negative if fewer. ``share`` is the part of the finding's
    total, so the shares of a finding and dimension sum to 1.

    The table is read once. Findings, and the months they compare, come from the same counts.
    """
    fields = A._fields(df, ts, None, A.CHECKED_FAMILIES)
    nulls = [F.count_if(A.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)]
    parts = materialize(_breakdown(df, ts, dimensions, [F.count(F.lit(1)).alias("_rows"), *nulls]))

    sums = [F.sum(c).alias(c) for c in ["_rows", *[f"_n{i}" for i in range(len(fields))]]]
    first = parts.where(F.col("dimension") == A.resolve_column(df, dimensions[0]))
    months = materialize(first.groupBy("_m").agg(*sums).withColumn("_month", F.col("_m")))

    explained = []
    if fields:
        found = A.null_rate_findings(months, fields, null_pct, keep=("_month",)).drop("value")
        missing = F.array(*[F.struct(F.lit(f.name).alias("_column"), F.col(f"_n{i}").alias("affected")) for i, f in enumerate(fields)])
        cells = parts.select("_m", "dimension", "dimension_value", F.col("_rows").alias("month_rows"), F.explode(missing).alias("_c"))
        same = F.col("_m").eqNullSafe(F.col("_month")) & (F.col("_c._column") == F.col("column_name"))
        explained.append(cells.join(found, same).select(*_FINDING, "dimension", "dimension_value", "month_rows", "_c.affected"))

    counts = months.where(F.col("_m").isNotNull()).select("_m", "_month", F.col("_rows").alias("n"))
    counts = counts.withColumn("_before", F.lag("_m").over(Window.orderBy("_m")))  # a row for each month
    changed = A.row_count_change_findings(counts, change_pct, keep=("_month", "_before")).drop("value")
    sides = F.array(*[F.struct(F.col(c).alias("_m"), F.lit(sign).alias("_sign")) for c, sign in (("_month", 1), ("_before", -1))])
    moved = changed.select(*_FINDING, F.explode(sides).alias("_s")).select(*_FINDING, "_s.*").join(parts, "_m")
    explained.append(
        moved.groupBy(*_FINDING, "dimension", "dimension_value").agg(
            F.sum(F.when(F.col("_sign") > 0, F.col("_rows")).otherwise(0)).alias("month_rows"),
            F.sum(F.col("_sign") * F.col("_rows")).alias("affected"),
        )
    )
    total = F.sum("affected").over(Window.partitionBy(*_FINDING, "dimension"))
    return reduce(DataFrame.unionByName, explained).withColumn("share", F.col("affected") / total)
