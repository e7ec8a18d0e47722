"""Exact text forms and half-up rounding of ratios.

Ratios of counts are rounded with integer arithmetic, never through a double, so
that 29 / 200 is 0.15 and a value that sits exactly on a rounding boundary always
goes up. Thresholds are compared by cross-multiplying for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def half_up_ratio(num: Column, den: Column, scale: int) -> Column:
    """round_half_up(num / den * 10**scale) as a long, for num >= 0 and den > 0."""
    unit = 10**scale
    return _div(num.cast("long") * (2 * unit) + den.cast("long"), den.cast("long") * 2)


def rounded_ratio(num: Column, den: Column, scale: int = 6) -> Column:
    """num / den rounded half up to ``scale`` decimals, as a double; NULL when den is 0."""
    return F.when(den > 0, half_up_ratio(num, den, scale) / F.lit(float(10**scale)))


def hundredths_text(hundredths: Column) -> Column:
    """Text of a non-negative count of hundredths with exactly two decimals: 3750 -> '37.50'."""
    return F.concat(
        _div(hundredths, F.lit(100)).cast("string"),
        F.lit("."),
        F.lpad(F.pmod(hundredths, F.lit(100)).cast("string"), 2, "0"),
    )


def fixed2_text(num: Column, den: Column, factor: int = 1) -> Column:
    """factor * num / den, rounded half up to two decimals, as text with two decimals."""
    return hundredths_text(half_up_ratio(num * factor, den, 2))


def signed_percent_change_text(new: Column, old: Column) -> Column:
    """100 * (new - old) / old rounded half away from zero to two decimals, with '%'."""
    diff = new.cast("long") - old.cast("long")
    mag = half_up_ratio(F.abs(diff) * 100, old, 2)
    sign = F.when(diff < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, hundredths_text(mag), F.lit("%"))


def timestamp_text(c: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus the fraction without trailing zeros; dates as 'yyyy-MM-dd'."""
    return c.cast("string")
