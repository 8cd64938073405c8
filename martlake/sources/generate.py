"""Synthetic order lines for trying the warehouse without a feed.

Lines are generated by Spark from ``spark.range``; every random draw is a
seeded hash of the line id, so the same ``(n, seed)`` gives the same rows on
any cluster layout. Ranges follow the warehouse's sample data: one line per
order (``ORD`` + a five-digit counter), a day of the start year, keys 1 to 5,
a promotion on 30% of lines, quantity 1 to 10, whole-number prices, costs and
discounts, no tax, and the DateKey derived from the OrderDate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlake.functions import dates

# Payment and shipping methods of the sample lines.
PAYMENT_METHODS = ["Credit Card", "Debit Card", "Cash", "PayPal"]
SHIPPING_METHODS = ["Standard", "Express", "Overnight"]


def _draw(seed: int, tag: str, k: int) -> Column:
    """A seeded draw in [0, k) from the line id."""
    return F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(tag)), F.lit(k))


def generate_sales(spark: SparkSession, n: int, seed: int = 42, year: int = 2023, partitions: int | None = None) -> DataFrame:
    """``n`` synthetic order lines in the order-line layout plus their DateKey."""
    days = (dt.date(year + 1, 1, 1) - dt.date(year, 1, 1)).days
    ids = spark.range(1, n + 1, 1, numPartitions=partitions or max(1, min(1000, n // 1_000_000 + 1)))
    money = "decimal(18,2)"

    def pick(values: list[str], tag: str) -> Column:
        return F.element_at(F.array(*[F.lit(v) for v in values]), (_draw(seed, tag, len(values)) + 1).cast("int"))

    out = ids.select(
        F.format_string("ORD%05d", F.col("id")).alias("OrderID"),
        F.lit(1).alias("OrderLineNumber"),
        (_draw(seed, "customer", 5) + 1).alias("CustomerKey"),
        (_draw(seed, "product", 5) + 1).alias("ProductKey"),
        (_draw(seed, "store", 5) + 1).alias("StoreKey"),
        (_draw(seed, "employee", 5) + 1).alias("EmployeeKey"),
        F.when(_draw(seed, "has_promo", 10) < 3, _draw(seed, "promo", 5) + 1).alias("PromotionKey"),
        (_draw(seed, "qty", 10) + 1).cast("int").alias("Quantity"),
        (_draw(seed, "price", 1000) + 50).cast(money).alias("UnitPrice"),
        (_draw(seed, "cost", 500) + 20).cast(money).alias("UnitCost"),
        _draw(seed, "discount", 50).cast(money).alias("DiscountAmount"),
        F.lit(0).cast(money).alias("TaxAmount"),
        F.date_add(F.lit(dt.date(year, 1, 1)), _draw(seed, "day", days).cast("int")).alias("OrderDate"),
        F.lit(None).cast("date").alias("ShipDate"),
        pick(PAYMENT_METHODS, "payment").alias("PaymentMethod"),
        pick(SHIPPING_METHODS, "shipping").alias("ShippingMethod"),
    )
    return out.withColumn("DateKey", dates.date_key("OrderDate"))
