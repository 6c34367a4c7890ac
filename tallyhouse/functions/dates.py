"""Date rules: integer yyyymmdd dates, run-date cut-offs, ages and months."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_int_date(c: Column | str) -> Column:
    """True when an integer spells a real calendar date as exactly eight digits."""
    return parse_int_date(c).isNotNull()


def parse_int_date(c: Column | str) -> Column:
    """Read a ``yyyymmdd`` integer; anything but eight digits or a real date is NULL.

    The parts are taken apart arithmetically and checked against the
    calendar (month 1-12, day within the month, leap years included) before
    a date is built, so no string is formatted or parsed per row.
    """
    col = _col(c)
    year = F.floor(col / 10000).cast("int")
    month = F.pmod(F.floor(col / 100), F.lit(100)).cast("int")
    day = F.pmod(col, F.lit(100)).cast("int")
    plausible = col.between(10000101, 99991231) & month.between(1, 12) & (day >= 1)
    first = F.make_date(year, month, F.lit(1))
    return F.when(plausible & (day <= F.dayofmonth(F.last_day(first))),
                  F.date_add(first, day - 1))


def null_after(c: Column | str, as_of: date) -> Column:
    """NULL for dates after ``as_of``; ``as_of`` itself and earlier dates are kept."""
    col = _col(c)
    return F.when(col <= F.lit(as_of), col)


def age_in_years(birth: Column | str, on: Column | str) -> Column:
    """Whole years from ``birth`` to ``on``; a birthday on ``on`` counts."""
    b, d = _col(birth), _col(on)
    had_birthday = (F.month(d) > F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) >= F.dayofmonth(b)))
    return F.year(d) - F.year(b) - F.when(had_birthday, 0).otherwise(1)


def month_start(c: Column | str) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(c), "month")


def stamp_load_date(df, column: str, as_of: date):
    """Add the run date as a load-date column."""
    return df.withColumn(column, F.lit(as_of))
