"""Splitting a table into rows to publish and rows to keep apart, with the reasons.

Findings say what is wrong with a table; here the same checks judge its rows. Each row keeps
its verdict, so nothing is looked up again by value, and published, rejected and repeated
rows together are the rows of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from actiscope.operators.anomalies import (
    CATEGORICAL,
    CHECKED_FAMILIES,
    NUMERIC,
    TEMPORAL,
    CellCheck,
    _fields,
    col,
    column_family,
    column_figures,
    date_range_checks,
    rare_checks,
    rare_values,
    zscore_checks,
)
from actiscope.operators.fingerprint import row_hash
from actiscope.operators.joins import filter_join, materialize

REASONS = "reasons"


def judge_rows(
    df: DataFrame, ts: str, ignore: tuple[str, ...] = (), as_of: str | None = None, zscore: float = 3, rare_ratio: float = 0.05
) -> DataFrame:
    """``df`` with ``reasons``: the ``column_name`` and ``check_type`` of every finding about one of the row's cells.

    The checks are those for outliers, rare categories and dates out of range, over all
    columns but the datetime column and those to ``ignore``, such as ids. Findings about whole
    months reject no row, and neither do NULL, NaN and infinite cells.
    """
    fields = [f for f in _fields(df, ts, None, CHECKED_FAMILIES) if f.name not in ignore]
    of = lambda family: [f for f in fields if column_family(f.dataType) == family]
    checks = date_range_checks(of(TEMPORAL), as_of=as_of)
    judged = df
    if of(NUMERIC) or of(CATEGORICAL):
        figures = column_figures(df, fields)
        rare = rare_values(df, of(CATEGORICAL), figures, rare_ratio)
        rare = rare if rare is None else materialize(rare)
        few = rare_checks(rare, rare_ratio)
        if few is None:  # too many for a filter: each column looks its texts up
            few = []
            for i, f in enumerate(of(CATEGORICAL)):
                texts = rare.where(F.col("column_name") == f.name).select(F.col("value").alias(f"_rare{i}"))
                judged = judged.join(texts, col(f.name) == F.col(f"_rare{i}"), "left")
                few.append(CellCheck(f.name, F.col(f"_rare{i}").isNotNull(), col(f.name), f"CATEGORY FREQUENCY < {rare_ratio:.0%}"))
        checks += zscore_checks(of(NUMERIC), figures, zscore) + few
    cells = [F.when(c.bad, F.struct(F.lit(c.column).alias("column_name"), F.lit(c.check_type).alias("check_type"))) for c in checks]
    none = F.array().cast("array<struct<column_name:string,check_type:string>>")
    reasons = F.filter(F.array(*cells), lambda cell: cell.isNotNull()) if cells else none
    return judged.select(*[col(c) for c in df.columns], reasons.alias(REASONS))


def first_of_each(df: DataFrame, key: str, order: str) -> DataFrame:
    """Each key once, by its row with the smallest ``order``; rows with a NULL key all stay.

    Only keys are shuffled to find those that repeat. Rows of the others stay where they are.
    """
    again = materialize(df.groupBy(key).count().where("count > 1").select(key))
    picked = filter_join(df, again, [key]).groupBy(key).agg(F.min_by(F.struct(*[col(c) for c in df.columns]), col(order)).alias("_row"))
    return filter_join(df, again, [key], "left_anti").unionByName(picked.select("_row.*"))


def without_repeats(df: DataFrame) -> DataFrame:
    """Rows equal in all columns once, NULL equal to NULL. Only hashes are shuffled to find rows that may repeat."""
    marked = df.withColumn("_hash", row_hash(df.columns))
    again = materialize(marked.groupBy("_hash").count().where("count > 1").select("_hash"))
    repeated = filter_join(marked, again, ["_hash"]).drop("_hash").distinct()
    return filter_join(marked, again, ["_hash"], "left_anti").drop("_hash").unionByName(repeated)
