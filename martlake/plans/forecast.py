"""How many units of each product the coming months will sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.plans.model import Model

#: Months after which a month's sales count half as much for a product's share.
HALF_LIFE = 18


def expected_units(sales: DataFrame, cutoff: dt.date, months: int = 3) -> DataFrame:
    """(ProductKey, Month, ForecastUnits) for all products sold up to `cutoff` and each of the next `months` months, 12 at most.

    A month is expected to sell what it sold a year before, times the growth of the last year over
    the one before. Each product gets its share of that, by its sales so far, of which recent ones
    count more. Single products sell too little for a season of their own, so all share one.
    With less than a year of sales the average month takes the place of last year's; lines after
    `cutoff` are not read, and products with more returns than sales get 0.
    """
    start = (cutoff + dt.timedelta(days=1)).replace(day=1)
    ago = F.months_between(F.lit(start), F.trunc("OrderDate", "month")).cast("int")
    known = sales.where(F.col("OrderDate") <= F.lit(cutoff))
    monthly = known.groupBy("ProductKey", ago.alias("ago")).agg(F.sum("Quantity").alias("units"))
    totals = {r["ago"]: float(r["units"]) for r in monthly.groupBy("ago").agg(F.sum("units").alias("units")).collect()}  # a row a month
    weight = F.pow(F.lit(0.5), F.col("ago") / HALF_LIFE)
    everything = sum(units * 0.5 ** (ago / HALF_LIFE) for ago, units in totals.items())
    year = sum(totals.get(m, 0.0) for m in range(1, 13))
    before = sum(totals.get(m, 0.0) for m in range(13, 25))
    growth = year / before if all(m in totals for m in range(1, 25)) and before > 0 else 1.0
    average = sum(totals.values()) / max(len(totals), 1)
    coming = []
    for ahead in range(months):
        month = dt.date(start.year + (start.month - 1 + ahead) // 12, (start.month - 1 + ahead) % 12 + 1, 1)
        last_year = totals.get(12 - ahead)
        coming.append(F.struct(F.lit(month).alias("Month"), F.lit(average if last_year is None else last_year * growth).alias("total")))
    shares = monthly.groupBy("ProductKey").agg((F.sum(F.col("units") * weight) / F.lit(everything or 1.0)).alias("share"))
    return shares.select("ProductKey", "share", F.inline(F.array(*coming))).select(
        "ProductKey", "Month", F.greatest(F.col("share") * F.col("total"), F.lit(0.0)).alias("ForecastUnits")
    )


def forecast_product_demand(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 9, 30)) -> DataFrame:
    """Units of each product that the quarter after `cutoff` is expected to sell, to order stock in time."""
    return expected_units(Model(spark, root).fact_sales, cutoff)
