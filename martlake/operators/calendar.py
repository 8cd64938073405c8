"""The date dimension: one row per day with calendar and fiscal attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import dates

DATE_DIMENSION_COLUMNS = [
    "DateKey", "FullDate", "DayOfMonth", "DayName", "DayOfWeek", "DayOfYear", "WeekOfYear",
    "MonthName", "MonthOfYear", "Quarter", "QuarterName", "Year", "FiscalYear", "FiscalQuarter",
    "FiscalMonth", "IsWeekend", "IsHoliday",
]


def date_dimension(spark: SparkSession, start: dt.date, end: dt.date, fiscal_first_month: int = 7) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; empty when start > end."""
    n_days = max((end - start).days + 1, 0)
    d = F.col("FullDate")
    days = spark.range(0, n_days, 1, numPartitions=max(1, min(64, n_days // 50_000 + 1)))
    out = days.select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("FullDate")).select(
        dates.date_key(d).alias("DateKey"),
        d,
        F.dayofmonth(d).alias("DayOfMonth"),
        dates.day_name(d).alias("DayName"),
        F.dayofweek(d).alias("DayOfWeek"),
        F.dayofyear(d).alias("DayOfYear"),
        dates.week_of_year(d).alias("WeekOfYear"),
        dates.month_name(d).alias("MonthName"),
        F.month(d).alias("MonthOfYear"),
        F.quarter(d).alias("Quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("QuarterName"),
        F.year(d).alias("Year"),
        *[c.alias(name) for name, c in dates.fiscal_parts(d, fiscal_first_month).items()],
        F.dayofweek(d).isin(1, 7).alias("IsWeekend"),
        F.lit(False).alias("IsHoliday"),
    )
    return F.broadcast(out)  # bounded by the days of its range, about 100 bytes each


def extend_date_dimension(existing: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Add only the days of [start, end] that ``existing`` lacks; existing rows stay as they are."""
    spark = existing.sparkSession
    fresh = date_dimension(spark, start, end)
    missing = fresh.join(existing.select("DateKey"), "DateKey", "left_anti")
    return existing.unionByName(missing.select(*existing.columns))


def extend_to_dates(existing: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """The calendar with a day for every date between the earliest and the latest one in ``rows``; nothing to add without any."""
    first, last = rows.agg(F.min(column), F.max(column)).first()
    return existing if first is None else extend_date_dimension(existing, first, last)
