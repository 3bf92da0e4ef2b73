"""Scalar expressions: period parsing, month codes, exact ratios, rounding and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_period(period: Column | str, part: int) -> Column:
    """Integer part of a weather period such as ``2023-9`` or ``2023-09``.

    ``part`` 1 is the year and 2 the month. It is not a date parse, because annual
    summaries use month 13. Text that is not an integer yields NULL.
    """
    return F.split_part(_col(period), F.lit("-"), F.lit(part)).try_cast(T.IntegerType())


def parse_month_code(code: Column | str) -> Column:
    """Month number of a code such as ``M07``: every ``M`` is removed, no range check."""
    return F.replace(_col(code), F.lit("M"), F.lit("")).try_cast(T.IntegerType())


def strict_cast(text: Column | str, data_type: T.DataType, name: str) -> Column:
    """Cast text to ``data_type``, failing the query on text that is not a plain number.

    This holds whatever the session's ANSI setting is; NULL stays NULL.
    """
    c = _col(text)
    parsed = c.try_cast(data_type)
    return F.when(c.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"{name}: not a number: '"), c, F.lit("'")))
                  .cast(data_type)).otherwise(parsed)


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of the month; NULL when either part is NULL."""
    return F.make_date(_col(year), _col(month), F.lit(1))


def safe_ratio(num: Column | str, den: Column | str, scale: int = 2,
               data_type: T.DataType = T.DecimalType(21, 2)) -> Column:
    """Exact decimal ratio rounded half away from zero; NULL for a zero or NULL divisor."""
    return F.round(F.try_divide(_col(num), _col(den)), scale).cast(data_type)


def round_half_even(value: Column | str, scale: int = 1) -> Column:
    """Round to ``scale`` decimals with ties to even (``12.25`` gives ``12.2``)."""
    return F.bround(_col(value), scale)


def month_label(month: Column | str) -> Column:
    """English three-letter month name of a month number (``Jan`` ... ``Dec``)."""
    return F.date_format(F.make_date(F.lit(2000), _col(month), F.lit(1)), "MMM")


def month_year_label(date: Column | str) -> Column:
    """English month and year of a date, such as ``Mar 2020``."""
    return F.date_format(_col(date), "MMM yyyy")
