"""Sales analyses on small made-up tables and against plain Python over the test tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from martlake.plans import analysis
from martlake.plans.model import Model

DAY = dt.date(2025, 1, 1)


def test_pairs_of_large_baskets_are_all_counted(spark):
    draw = random.Random(2)
    baskets = {basket: draw.sample(range(90), size) for basket, size in enumerate([1, 2, 3, 5, 60, 80, 90])}
    rows = spark.createDataFrame([(b, i) for b, items in baskets.items() for i in items], "basket long, item long")
    expected = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    found = analysis.count_pairs(rows, "basket", "item", part=7).collect()
    assert {(r["a"], r["b"]): r["together"] for r in found} == expected and len(found) == len(expected)


def test_last_event_before_each_sale_gets_the_credit(spark):
    sales = [(1, 0), (1, 5), (1, 9), (2, 3), (3, 3), (1, 5)]
    at = lambda day, hour: dt.datetime(2025, 1, 1 + day, hour)
    events = [(1, at(1, 8), 1, "mail"), (1, at(5, 9), 2, "ads"), (1, at(5, 9), 3, None), (1, at(9, 23), 4, "mail"), (2, at(4, 0), 5, "ads"), (None, at(0, 0), 6, "ads")]
    lines = spark.createDataFrame([(c, DAY + dt.timedelta(days=d), Decimal(10), Decimal(1)) for c, d in sales],
                                  "CustomerKey long, OrderDate date, SalesAmount decimal(18,2), GrossProfitAmount decimal(18,2)")
    seen = spark.createDataFrame(events, "CustomerKey long, EventTimestamp timestamp_ntz, EventID long, ReferralSource string")
    rows = {(r[0], r[1]): tuple(r)[2:] for r in analysis.credit_last_event(lines, seen).collect()}
    assert rows == {(False, None): (3, 30, 3), (True, None): (2, 20, 2), (True, "mail"): (1, 10, 1)}


def test_sales_before_and_after_a_move(spark):
    moved = DAY + dt.timedelta(days=10)
    versions = spark.createDataFrame(
        [("C001 ", "North", DAY, moved - dt.timedelta(days=1), False), ("C001", "South", moved, None, True), ("C002", None, DAY, None, True)],
        "CustomerID string, Region string, EffectiveDate date, EndDate date, IsCurrent boolean",
    )
    sold = [(1, -1), (1, 0), (1, 9), (1, 10), (1, 400), (2, 1), (3, 1)]
    lines = spark.createDataFrame([(c, DAY + dt.timedelta(days=d), Decimal(5)) for c, d in sold], "CustomerKey long, OrderDate date, SalesAmount decimal(18,2)")
    rows = {tuple(r)[:3]: r["Lines"] for r in analysis.region_then_and_now(lines, versions).collect()}
    assert rows == {(False, None, "South"): 1, (True, "North", "South"): 2, (True, "South", "South"): 2, (True, None, None): 1, (False, None, None): 1}


def test_every_line_has_a_region_row(spark, data_root):
    folder = str(data_root / "sf0.001")
    found = analysis.sales_by_region_then_and_now(spark, folder).agg(F.sum("Lines"), F.sum("TotalSales")).first()
    assert tuple(found) == tuple(Model(spark, folder).fact_sales.agg(F.count("*"), F.sum("SalesAmount")).first())


def area_under_curve(scores: dict[int, float], bought: set[int]) -> float:
    """The chance that a buyer ranks above another customer; ties count half."""
    groups = defaultdict(lambda: [0, 0])
    for customer, score in scores.items():
        groups[score][customer in bought] += 1
    below = won = 0
    for _, (others, buyers) in sorted(groups.items()):
        won, below = won + buyers * (below + others / 2), below + others
    return won / (below * sum(customer in bought for customer in scores))


def test_repeat_purchases_are_ranked_and_calibrated(spark, data_root):
    folder, cutoff = str(data_root / "sf0.01"), dt.date(2025, 9, 30)
    sales = Model(spark, folder).fact_sales
    chances = dict(analysis.predict_repeat_purchase(spark, folder).collect())
    orders = dict(sales.where(F.col("OrderDate") <= F.lit(cutoff)).groupBy("CustomerKey").agg(F.count_distinct("OrderID")).collect())
    quarter = F.col("OrderDate").between(F.lit(dt.date(2025, 10, 1)), F.lit(dt.date(2025, 12, 31)))
    bought = {r[0] for r in sales.where(quarter).select("CustomerKey").distinct().collect()}
    assert chances.keys() == orders.keys() and all(0 <= chance <= 1 for chance in chances.values())
    assert area_under_curve(chances, bought) >= area_under_curve(orders, bought) - 0.05
    assert sum(chances.values()) / len(chances) == pytest.approx(len(bought & orders.keys()) / len(orders), abs=0.1)


def test_predictions_ignore_later_lines(spark, data_root):
    cutoff = dt.date(2024, 9, 30)
    sales = Model(spark, str(data_root / "sf0.001")).fact_sales
    past = sales.where(F.col("OrderDate") <= F.lit(cutoff))
    every = dict(analysis.repeat_purchase_chances(sales, cutoff).collect())
    assert every == pytest.approx(dict(analysis.repeat_purchase_chances(past, cutoff).collect())) and every
    assert analysis.repeat_purchase_chances(sales.limit(0), cutoff).count() == 0


def test_sales_under_each_price(spark):
    docs = [("P5", 1.0, 0), ("P5", 2.0, 10), ("P5", 2.0, 20), ("P6", 3.0, 0)]
    made = spark.createDataFrame(
        [(i, "Lamp", "Home", None, None, price, None, None, dt.datetime(2025, 1, 1) + dt.timedelta(days=day), "f") for i, price, day in docs],
        "ProductID string, ProductName string, Category string, SubCategory string, Brand string, UnitPrice double, StandardCost double, "
        "ListPrice double, exported_at timestamp_ntz, source_file string",
    )
    sold = [(5, -1), (5, 9), (5, 10), (5, 40), (7, 1)]
    lines = spark.createDataFrame([(p, DAY + dt.timedelta(days=d), 2, Decimal(5), Decimal(1)) for p, d in sold],
                                  "ProductKey long, OrderDate date, Quantity int, SalesAmount decimal(18,2), GrossProfitAmount decimal(18,2)")
    rows = analysis.sales_by_version(lines, analysis.product_history(made)).collect()
    assert {(r["ProductKey"], r["UnitPrice"], r["IsCurrent"]): (r["Lines"], r["UnitsSold"]) for r in rows} == {
        (5, 1.0, False): (1, 2), (5, 2.0, True): (2, 4), (6, 3.0, True): (0, 0), (5, None, None): (1, 2), (7, None, None): (1, 2)
    }


def test_lines_that_changed_after_the_close(spark, data_root):
    orders = spark.read.parquet(str(data_root / "sf0.001" / "order_lines.parquet"))
    first = orders.where("DiscountAmount is not null").first().asDict()
    version = lambda order, day, changed, **values: tuple((first | {"OrderID": order, "OrderDate": day, "ModifiedDate": changed, "Quantity": 1} | values).values())
    march, april, late = dt.date(2025, 3, 9), dt.date(2025, 4, 9), dt.datetime(2025, 4, 4)
    rows = [
        version("same", march, None), version("same", march, dt.datetime(2025, 4, 3, 23)), version("late", march, late),
        version("corrected", march, None), version("corrected", march, late, Quantity=2),
        version("withdrawn", march, None), version("withdrawn", march, late, DiscountAmount=None),
        version("moved", march, None), version("moved", april, late),
    ]
    found = {r["SalesMonth"].month: r for r in analysis.changes_after_close(spark.createDataFrame(rows, orders.schema)).collect()}
    assert {m: tuple(r)[3:] for m, r in found.items()} == {3: (1, 2, 1), 4: (0, 0, 0)}
    assert found[4]["SalesAtClose"] == found[4]["SalesNow"] > 0


def test_repeat_purchases_compute_the_sales_once(spark):
    rows = [(c, f"{c}-{n}", dt.date(2024, 1, 1) + dt.timedelta(days=40 * n + c)) for c in range(20) for n in range(c % 7 + 10)]
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(order):
        seen.add(1)
        return order

    sales = spark.createDataFrame(rows, "CustomerKey long, OrderID string, OrderDate date")
    sales = sales.withColumn("OrderID", counted.asNondeterministic()("OrderID"))
    assert analysis.repeat_purchase_chances(sales, dt.date(2026, 12, 31)).count() == 20
    assert seen.value == len(rows)
