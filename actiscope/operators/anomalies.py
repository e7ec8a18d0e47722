"""Table anomaly checks.

Given any DataFrame and the name of its main datetime column, five checks look for
numeric outliers, rare categories, out-of-range dates, months with too many NULLs
and sharp changes in monthly row count. Each returns findings in one fixed shape,
four strings: ``date_info, column_name, value, check_type``. The datetime column
itself is never checked. All comparisons are strict.

Plan shape. The number of scans does not grow with the table's width: figures of every
column are one aggregate row, rows and NULLs one monthly aggregate, and the cells that any
check flags are unpivoted from one pass over the table.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actiscope.functions.months import month_index, year_month_of
from actiscope.functions.text import fixed2_text, signed_percent_change_text, timestamp_text
from actiscope.operators.joins import filter_join, materialize
from actiscope.sources.schemas import FINDINGS

NUMERIC, CATEGORICAL, TEMPORAL, SKIPPED = "numeric", "categorical", "temporal", "skipped"
CHECKED_FAMILIES = (NUMERIC, CATEGORICAL, TEMPORAL)

ROW_COUNT_COLUMN = "ROW COUNT CHANGE TO PREVIOUS MONTH IS HIGH"
DATE_RANGE_CHECK = "DATE RANGE ISSUE"
#: Rare texts that may stand in a plan as a list.
INLINED = 1000


def column_family(dtype: T.DataType) -> str:
    """The family of checks a column type gets."""
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)):
        return NUMERIC
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)):
        return CATEGORICAL
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return TEMPORAL
    return SKIPPED


def resolve_column(df: DataFrame, name: str) -> str:
    """The schema's spelling of column ``name``, matched ignoring case; raises if unknown."""
    names = [f.name for f in df.schema.fields]
    if name in names:
        return name
    matches = [n for n in names if n.lower() == name.strip().lower()]
    if not matches:
        raise ValueError(f"unknown column {name!r}; the table has {names}")
    return matches[0]


def col(name: str) -> Column:
    """A column by its exact name, even when it holds dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def _fields(df: DataFrame, ts: str, cols: list[str] | None, families: tuple[str, ...]) -> list[T.StructField]:
    ts_name = resolve_column(df, ts)
    by_name = {f.name: f for f in df.schema.fields}
    if cols is not None:
        return [by_name[resolve_column(df, c)] for c in cols]
    return [f for f in df.schema.fields if f.name != ts_name and column_family(f.dataType) in families]


def column_catalog(df: DataFrame, ts: str) -> DataFrame:
    """Every column other than the datetime column: ``column_name, data_type, family``."""
    ts_name = resolve_column(df, ts)
    rows = [
        (f.name, f.dataType.simpleString(), column_family(f.dataType)) for f in df.schema.fields if f.name != ts_name
    ]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, family string")


def empty_findings(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], FINDINGS)


def _label(x) -> str:
    f = Fraction(str(x))
    return str(f.numerator) if f.denominator == 1 else str(float(f))


@dataclass(frozen=True)
class CellCheck:
    """A test of single cells: the rows whose cell in ``column`` is ``bad``, and the cell's text."""

    column: str
    bad: Column
    text: Column
    check_type: str


def cell_findings(df: DataFrame, ts: str, checks: list[CellCheck], keep: tuple[str, ...] = ()) -> DataFrame:
    """The findings of all checks, from one pass over the table, beside the columns to ``keep``."""
    if not checks:
        return df.limit(0).select(*keep).join(empty_findings(df)) if keep else empty_findings(df)
    cells = [
        F.when(c.bad, F.struct(F.lit(c.column).alias("column_name"), c.text.cast("string").alias("value"), F.lit(c.check_type).alias("check_type")))
        for c in checks
    ]
    found = F.filter(F.array(*cells), lambda cell: cell.isNotNull())
    dated = df.select(*keep, timestamp_text(col(resolve_column(df, ts))).alias("date_info"), F.explode(found).alias("_cell"))
    return dated.select(*keep, "date_info", "_cell.*")


def _finite_double(c: Column, dtype: T.DataType) -> Column:
    x = c.cast("double")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
    return x


@dataclass(frozen=True)
class Figures:
    """What one aggregate tells of a table: its rows, means and deviations, and about how many texts a column has."""

    rows: int
    spread: dict[str, tuple[float, float]]
    texts: dict[str, int]


def column_figures(df: DataFrame, fields: list[T.StructField]) -> Figures:
    """The figures of all given columns in one aggregate row, read back as for a scalar subquery.

    Deviations are those of samples, over non-NULL finite values. Columns without values or
    without spread have none. The number of texts is estimated, with a deviation of 2%.
    """
    numeric = [f for f in fields if column_family(f.dataType) == NUMERIC]
    texts = [f for f in fields if column_family(f.dataType) == CATEGORICAL]
    wanted = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(numeric):
        x = _finite_double(col(f.name), f.dataType)
        wanted += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    wanted += [F.approx_count_distinct(col(f.name), 0.02).alias(f"d{i}") for i, f in enumerate(texts)]
    row = df.agg(*wanted).first()
    spread = {f.name: (row[f"m{i}"], row[f"s{i}"]) for i, f in enumerate(numeric)}
    spread = {name: (mean, sd) for name, (mean, sd) in spread.items() if mean is not None and sd and sd == sd}
    return Figures(row["rows"], spread, {f.name: row[f"d{i}"] for i, f in enumerate(texts)})


def zscore_checks(fields: list[T.StructField], figures: Figures, threshold: float = 3) -> list[CellCheck]:
    """Checks for cells more than ``threshold`` deviations from their column's mean."""
    checks = []
    for f in fields:
        if f.name in figures.spread:
            mean, sd = figures.spread[f.name]
            x = _finite_double(col(f.name), f.dataType)
            far = x.isNotNull() & (F.abs(x - F.lit(float(mean))) / F.lit(float(sd)) > F.lit(float(threshold)))
            checks.append(CellCheck(f.name, far, col(f.name), f"ZSCORE > {_label(threshold)}"))
    return checks


def zscore_outliers(df: DataFrame, ts: str, cols: list[str] | None = None, threshold: float = 3) -> DataFrame:
    """Cells more than ``threshold`` sample standard deviations from their column's mean.

    Statistics use non-NULL finite values only (NaN and infinities are left out of
    both the statistics and the findings); a column whose deviation is NULL or 0
    flags nothing. All columns' statistics are one aggregate row, computed first and
    inlined as literals, so the flagging pass is a plain filter over the table.
    """
    fields = _fields(df, ts, cols, (NUMERIC,))
    return cell_findings(df, ts, zscore_checks(fields, column_figures(df, fields), threshold) if fields else [])


def _ratio_parts(ratio) -> tuple[int, int]:
    f = Fraction(str(ratio))
    return f.numerator, f.denominator


def _text_cells(df: DataFrame, names: list[str], keep: list[Column]) -> DataFrame:
    """``column_name, value`` for the non-NULL texts of the given columns, each row's beside ``keep``."""
    if not names:
        return df.limit(0).select(*keep, F.lit("").alias("column_name"), F.lit("").alias("value"))
    cells = [F.struct(F.lit(name).alias("column_name"), col(name).cast("string").alias("value")) for name in names]
    return df.select(*keep, F.explode(F.array(*cells)).alias("_c")).select("*", "_c.*").drop("_c")


def rare_values(df: DataFrame, fields: list[T.StructField], figures: Figures, ratio: float = 0.05) -> DataFrame | None:
    """``column_name, value`` of the texts that occur less than ``ratio`` times as often as their column's average text.

    A text occurs once at least, so a column with more different texts than ``ratio`` times
    its rows has no rare one. Such columns (ids, details, free text) are settled by the
    estimate, with a wide margin, and their texts are never shuffled. The others are counted
    exactly, combined map-side, so a hot text costs one row per partition. None if no column is left.
    """
    names = [f.name for f in fields if figures.texts[f.name] <= 2 * ratio * figures.rows + 100]
    if not names:
        return None
    freq = _text_cells(df, names, []).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    per_col = freq.groupBy("column_name").agg(F.sum("cnt").alias("rows"), F.count(F.lit(1)).alias("groups"))
    p, q = _ratio_parts(ratio)
    return (
        freq.join(F.broadcast(per_col), "column_name")
        .where(F.col("value").isNotNull() & (F.col("cnt") * F.col("groups") * q < F.col("rows") * p))
        .select("column_name", "value")
    )


def _rare_label(ratio: float) -> str:
    return f"CATEGORY FREQUENCY < {_label(ratio * 100)}%"


def rare_checks(rare: DataFrame | None, ratio: float = 0.05) -> list[CellCheck] | None:
    """Checks for the given rare texts, or None if there are more than :data:`INLINED`, too many for a plan."""
    few = rare.limit(INLINED + 1).collect() if rare is not None else []
    if len(few) > INLINED:
        return None
    values: dict[str, list[str]] = {}
    for r in few:
        values.setdefault(r["column_name"], []).append(r["value"])
    return [CellCheck(name, col(name).isin(some), col(name), _rare_label(ratio)) for name, some in values.items()]


def _rare_findings(df: DataFrame, ts: str, rare: DataFrame, ratio: float) -> DataFrame:
    """The rows of any number of rare texts, by a join."""
    names = [r["column_name"] for r in rare.select("column_name").distinct().collect()]
    cells = _text_cells(df, names, [timestamp_text(col(resolve_column(df, ts))).alias("date_info")])
    found = filter_join(cells.where(F.col("value").isNotNull()), rare, ["column_name", "value"])
    return found.select("date_info", "column_name", "value", F.lit(_rare_label(ratio)).alias("check_type"))


def rare_categories(df: DataFrame, ts: str, cols: list[str] | None = None, ratio: float = 0.05) -> DataFrame:
    """Rows whose text value occurs less than ``ratio`` times as often as the column's average value.

    Values are grouped exactly (case and white space count) with NULL as one group
    counted in the average but never reported. A few rare values become a filter over the
    table; many are joined back: broadcast when measured small, shuffled otherwise.
    """
    fields = _fields(df, ts, cols, (CATEGORICAL,))
    if not fields:
        return empty_findings(df)
    rare = rare_values(df, fields, column_figures(df, fields), ratio)
    rare = rare if rare is None else materialize(rare)
    checks = rare_checks(rare, ratio)
    return _rare_findings(df, ts, rare, ratio) if checks is None else cell_findings(df, ts, checks)


def _bound(value, dtype: T.DataType) -> Column:
    """A date bound as a literal comparable with ``dtype`` (midnight for timestamps)."""
    day = value if isinstance(value, Column) else F.lit(str(value)).cast("date")
    if isinstance(dtype, T.DateType):
        return day
    return day.cast("timestamp_ntz").cast(dtype.simpleString())


def date_range_checks(fields: list[T.StructField], lower: str = "2000-01-01", as_of: str | Column | None = None) -> list[CellCheck]:
    """Checks for date and timestamp cells before ``lower`` or after ``as_of``."""
    upper = F.current_date() if as_of is None else as_of
    outside = lambda f: (col(f.name) < _bound(lower, f.dataType)) | (col(f.name) > _bound(upper, f.dataType))
    return [CellCheck(f.name, outside(f), timestamp_text(col(f.name)), DATE_RANGE_CHECK) for f in fields]


def date_range_violations(
    df: DataFrame, ts: str, cols: list[str] | None = None, lower: str = "2000-01-01", as_of: str | Column | None = None
) -> DataFrame:
    """Date and timestamp cells before ``lower`` or after ``as_of`` (its midnight), both strict.

    ``as_of`` defaults to the current date, fixed once per query.
    """
    return cell_findings(df, ts, date_range_checks(_fields(df, ts, cols, (TEMPORAL,)), lower, as_of))


def monthly_nulls(df: DataFrame, ts: str, fields: list[T.StructField]) -> DataFrame:
    """``_m, _rows`` and, for each field i, ``_n<i>``: a month's rows and its NULLs, all from one aggregate."""
    return df.groupBy(month_index(col(resolve_column(df, ts))).alias("_m")).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )


def null_rate_findings(months: DataFrame, fields: list[T.StructField], max_pct: float = 5, keep: tuple[str, ...] = ()) -> DataFrame:
    """Findings from the counts of :func:`monthly_nulls`."""
    entries = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, f in enumerate(fields)]
    )
    long = months.select(*keep, "_m", "_rows", F.explode(entries).alias("_e")).select(*keep, "_m", "_rows", "_e.*")
    p, q = _ratio_parts(max_pct)
    return long.where(F.col("nulls") * (100 * q) > F.col("_rows") * p).select(
        *keep,
        year_month_of(F.col("_m")).alias("date_info"),
        "column_name",
        fixed2_text(F.col("nulls"), F.col("_rows"), 100).alias("value"),
        F.lit(f"NULL ROWS > {_label(max_pct)}% OF TOTAL ROWS BY YEAR-MONTH").alias("check_type"),
    )


def null_rate_violations(df: DataFrame, ts: str, cols: list[str] | None = None, max_pct: float = 5) -> DataFrame:
    """Months and columns where more than ``max_pct`` percent of the month's rows are NULL.

    NaN is not NULL. Rows with a NULL datetime form one NULL month.
    """
    fields = _fields(df, ts, cols, CHECKED_FAMILIES)
    return null_rate_findings(monthly_nulls(df, ts, fields), fields, max_pct) if fields else empty_findings(df)


def monthly_row_counts(df: DataFrame, ts: str) -> DataFrame:
    """Rows per month of the datetime column (NULL months left out): ``_m, n``."""
    ts_name = resolve_column(df, ts)
    return (
        df.where(col(ts_name).isNotNull())
        .groupBy(month_index(col(ts_name)).alias("_m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def row_count_change_findings(counts: DataFrame, max_pct: float = 50, by: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """Findings from monthly counts ``_m, n``: each month against the previous month present, apart for each ``by``.

    The window runs over one row per month, so its single partition stays small.
    """
    prev = F.lag("n").over(Window.partitionBy(*by).orderBy("_m"))
    p, q = _ratio_parts(max_pct)
    with_prev = counts.withColumn("_prev", prev)
    change = F.abs(F.col("n") - F.col("_prev")) * (100 * q)
    return with_prev.where(F.col("_prev").isNotNull() & (F.col("_prev") > 0) & (change > F.col("_prev") * p)).select(
        *keep,
        year_month_of(F.col("_m")).alias("date_info"),
        F.lit(ROW_COUNT_COLUMN).alias("column_name"),
        signed_percent_change_text(F.col("n"), F.col("_prev")).alias("value"),
        F.lit(f"ROW COUNT > {_label(max_pct)}% CHANGE FROM PREVIOUS YEAR-MONTH").alias("check_type"),
    )


def row_count_changes(df: DataFrame, ts: str, max_pct: float = 50) -> DataFrame:
    """Months whose row count moved more than ``max_pct`` percent from the previous month present."""
    return row_count_change_findings(monthly_row_counts(df, ts), max_pct)


def detect_anomalies(
    df: DataFrame,
    ts: str,
    as_of: str | Column | None = None,
    zscore: float = 3,
    rare_ratio: float = 0.05,
    lower: str = "2000-01-01",
    null_pct: float = 5,
    change_pct: float = 50,
    dates: bool = True,
) -> DataFrame:
    """All five checks, each column by its family, unioned with repeats kept; without ``dates``, the four that need no as-of date.

    The table is read four times, whatever its width: for the figures of all columns, for the
    counts of its months, for the frequencies of its categories, and to flag cells.
    """
    fields = _fields(df, ts, None, CHECKED_FAMILIES)
    of = lambda family: [f for f in fields if column_family(f.dataType) == family]
    parts, checks = [], []
    if of(NUMERIC) or of(CATEGORICAL):
        figures = column_figures(df, fields)
        rare = rare_values(df, of(CATEGORICAL), figures, rare_ratio)
        rare = rare if rare is None else materialize(rare)
        few = rare_checks(rare, rare_ratio)
        if few is None:
            parts.append(_rare_findings(df, ts, rare, rare_ratio))
        checks += zscore_checks(of(NUMERIC), figures, zscore) + (few or [])
    if dates:
        checks += date_range_checks(of(TEMPORAL), lower, as_of)
    months = materialize(monthly_nulls(df, ts, fields))
    counts = months.where(F.col("_m").isNotNull()).select("_m", F.col("_rows").alias("n"))
    parts += [cell_findings(df, ts, checks), row_count_change_findings(counts, change_pct)]
    if fields:
        parts.append(null_rate_findings(months, fields, null_pct))
    return reduce(DataFrame.unionByName, parts)
