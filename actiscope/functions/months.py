"""Calendar-month keys.

Every monthly grouping in the package uses one integer key, ``year * 12 + month - 1``.
It is cheap to shuffle, orders months correctly across years, and makes "the next
calendar month" a plain ``+ 1`` (31 January and 1 February are one month apart,
December and January too). Text and date forms are derived from the key, so no
operator depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_index(ts: Column) -> Column:
    """Integer month key of a date or timestamp; NULL stays NULL."""
    return F.year(ts) * 12 + F.month(ts) - 1


def _year_of(idx: Column) -> Column:
    return F.call_function("div", idx, F.lit(12))


def _month_of(idx: Column) -> Column:
    return F.pmod(idx, F.lit(12)) + 1


def year_month_of(idx: Column) -> Column:
    """'yyyy-MM' text of a month key (NULL for NULL)."""
    return F.concat(
        F.lpad(_year_of(idx).cast("string"), 4, "0"),
        F.lit("-"),
        F.lpad(_month_of(idx).cast("string"), 2, "0"),
    )


def month_start_of(idx: Column) -> Column:
    """First day of the month of a month key, as a date."""
    return F.make_date(_year_of(idx).cast("int"), _month_of(idx).cast("int"), F.lit(1))


def year_month(ts: Column) -> Column:
    """'yyyy-MM' text of a date or timestamp."""
    return year_month_of(month_index(ts))
