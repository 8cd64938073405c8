"""The incremental nightly load over hand-made nights: links, replaced lines, reruns and reports."""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlake.operators import views
from martlake.sources.readers import read_table

FIRST, SECOND = dt.date(2025, 7, 1), dt.date(2026, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    names = ("customer_rows", "product_docs", "order_lines", "store_master", "staff_master", "promo_master")
    return {name: read_table(spark, str(data_root / "sf0.001"), name) for name in names}


def made(like, rows):
    """Rows like the first of a table with some values replaced."""
    first = like.limit(1).collect()[0].asDict()
    return like.sparkSession.createDataFrame([tuple((first | row).values()) for row in rows], like.schema)


def test_product_report_counts_lines_before_it_adds_texts(spark):
    products = spark.createDataFrame([(1, "A"), (2, "B"), (3, "B")], "ProductKey long, ProductID string")
    products = products.withColumns({c: F.lit("x") for c in ("ProductName", "Category", "SubCategory", "Brand")})
    days = spark.createDataFrame([(20250105, 2025, 1, "January")], "DateKey int, Year int, Quarter int, MonthName string")
    lines = spark.createDataFrame([("o", 1, 2), ("o", 1, 3), ("o", 2, 1), ("o", 3, 1), ("p", 3, 1)], "OrderID string, ProductKey long, Quantity int")
    amounts = ("SalesAmount", "CostAmount", "GrossProfitAmount", "NetProfitAmount", "UnitPrice")
    lines = lines.withColumns({"DateKey": F.lit(20250105), **{c: F.lit(Decimal("2.00")) for c in amounts}})
    rows = views.product_performance(lines, products, days).collect()
    assert sorted((r["ProductID"], r["TotalOrders"], r["TotalQuantitySold"]) for r in rows) == [("A", 1, 5), ("B", 2, 3)]
    report = views.product_performance(lines, products.where("ProductKey < 3"), days)
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert not any("OrderID" in keys for keys in re.findall(r"hashpartitioning\((.*?)\)", plan))
