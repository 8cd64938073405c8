"""Calendar expressions: integer date keys, week numbers, fiscal parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(value) -> Column:
    """A timestamp literal without time zone, equal to the given wall-clock ``datetime`` in any session."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_key(d: Column | str) -> Column:
    """yyyyMMdd as an int, e.g. 2024-03-01 -> 20240301."""
    d = F.col(d) if isinstance(d, str) else d
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_key(date_key_col: Column | str) -> Column:
    """yyyyMM of an integer date key, the monthly partition of a fact."""
    k = F.col(date_key_col) if isinstance(date_key_col, str) else date_key_col
    return (k / 100).cast("int")


def key_to_date(date_key_col: Column | str) -> Column:
    """The date an integer yyyyMMdd key names."""
    k = F.col(date_key_col) if isinstance(date_key_col, str) else date_key_col
    return F.to_date(k.cast("string"), "yyyyMMdd")


def week_of_year(d: Column | str) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Sunday.

    This is not ISO numbering; the last days of a year can be in week 53 or 54.
    """
    d = F.col(d) if isinstance(d, str) else d
    first_dow = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_dow - 2) / 7) + 1).cast("int")


def fiscal_parts(d: Column | str, first_month: int = 7) -> dict[str, Column]:
    """Fiscal year, quarter and month for a year starting in ``first_month``.

    The fiscal year is named for the calendar year it ends in, so with a July
    start 2023-07-01 is fiscal 2024, quarter 1, month 1.
    """
    d = F.col(d) if isinstance(d, str) else d
    shift = 13 - first_month if first_month > 1 else 0
    shifted = F.add_months(d, shift)
    return {
        "FiscalYear": F.year(shifted).cast("int"),
        "FiscalQuarter": F.quarter(shifted).cast("int"),
        "FiscalMonth": F.month(shifted).cast("int"),
    }


def day_name(d: Column | str) -> Column:
    """Full English day name."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "EEEE")


def month_name(d: Column | str) -> Column:
    """Full English month name."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "MMMM")
