"""Boundary cases of the cleansing, classification, calendar and measure rules, on rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martlake.functions import segments
from martlake.operators import activity, calendar, cleansing, facts, measures, views
from martlake.operators.ranking import global_positions, tile_of


def test_standardize_customers(spark):
    df = spark.createDataFrame(
        [(" Ann@Example.COM ", "(212) 555-0199", "winston-salem", " west  ", " ok ", " nordmark")],
        "Email string, Phone string, City string, Region string, State string, Country string",
    ).withColumn("CustomerName", F.lit(" Ann "))
    row = cleansing.standardize_customers(df).first()
    assert (row.Email, row.Phone, row.City, row.Region, row.State, row.Country, row.CustomerName) == (
        "ann@example.com", "2125550199", "Winston-salem", "West", "OK", "NORDMARK", "Ann",
    )


def test_contact_quality_score(spark):
    df = spark.createDataFrame(
        [("a@b.com", "1234567890"), ("a@b.com", "123456789"), (None, None), ("bad@x", "12345678901")],
        "Email string, Phone string",
    )
    assert [r.data_quality_score for r in cleansing.validate_contacts(df).collect()] == [100, 50, 0, 50]


def test_product_margin_and_band(spark):
    df = spark.createDataFrame(
        [(200.0, 50.0), (0.0, 10.0), (None, 5.0), (10.0, None), (49.99, 1.0), (50.0, 1.0), (500.0, 1.0)],
        "UnitPrice double, StandardCost double",
    )
    rows = cleansing.price_category(cleansing.product_margin(df)).collect()
    assert [r.profit_margin for r in rows[:4]] == [75.0, 0.0, 0.0, None]
    assert [r.price_category for r in rows] == ["Premium", "Budget", "Luxury", "Budget", "Budget", "Standard", "Luxury"]


def _line(spark, qty=2, price="525.00", cost="300.00", disc="50.00", tax="80.00"):
    return spark.createDataFrame(
        [("SO1", 1, 1, 1, 1, 1, None, qty, Decimal(price), Decimal(cost), None if disc is None else Decimal(disc),
          Decimal(tax), dt.date(2024, 3, 2), None, "Cash", "Standard", None)],
        "OrderID string, OrderLineNumber int, CustomerKey long, ProductKey long, StoreKey long, EmployeeKey long, "
        "PromotionKey long, Quantity int, UnitPrice decimal(18,2), UnitCost decimal(18,2), DiscountAmount decimal(18,2), "
        "TaxAmount decimal(18,2), OrderDate date, ShipDate date, PaymentMethod string, ShippingMethod string, "
        "ModifiedDate timestamp_ntz",
    )


def test_sales_measures_and_fact_amounts(spark):
    silver = cleansing.silver_sales(_line(spark)).first()
    assert (silver.gross_revenue, silver.net_revenue, silver.gross_profit, silver.profit_margin_pct) == (
        Decimal("1050.00"), Decimal("1000.00"), Decimal("400.00"), 40.0,
    )
    assert silver.is_high_value is False and silver.has_discount is True and silver.is_weekend is True
    fact = facts.fact_lines(cleansing.silver_sales(_line(spark)))
    assert fact.first().NetProfitAmount == Decimal("400.00")
    assert facts.recompute_fact_amounts(fact).first().NetProfitAmount == Decimal("320.00")


def test_null_discount_is_quarantined(spark):
    projected = facts.build_fact_sales(cleansing.silver_sales(_line(spark, disc=None)))
    valid, rejected = facts.conform_fact_sales(projected)
    assert valid.count() == 0
    assert rejected.first().reject_reason == "SalesAmount is NULL"


def test_threshold_segments(spark):
    cases = [(89, 10, 5001), (89, 10, 5000), (90, 10, 5001), (89, 4, 2000), (90, 1, 2000), (180, 1, 1), (365, 1, 1), (None, 1, 1)]
    df = spark.createDataFrame(cases, "d int, n int, m int")
    got = [r.s for r in df.select(segments.threshold_segment("d", "n", "m").alias("s")).collect()]
    assert got == ["Champion", "Loyal", "Potential Loyalist", "Recent", "New", "At Risk", "Lost", "New"]


def test_rfm_segment_table(spark):
    codes = [f"{r}{f}{m}" for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame([(c,) for c in codes] + [(None,)], "code string")
    plain = df.select(segments.rfm_segment("code").alias("s")).where(F.col("s") == "Unclassified").count()
    repaired = df.select(segments.rfm_segment("code", repair=True).alias("s")).where(F.col("s") == "Unclassified").count()
    assert (plain, repaired) == (16, 1)


def test_stock_status(spark):
    cases = [(3, 10, 5, 30), (8, 5, 10, 30), (20, 10, 5, 6), (20, 10, 5, 90), (20, None, None, 91)]
    df = spark.createDataFrame(cases, "q int, r int, s int, d int")
    got = [x.st for x in df.select(segments.stock_status("q", "r", "s", "d").alias("st")).collect()]
    assert got == ["Reorder Required", "Below Safety Stock", "Low Stock", "Normal", "Overstock"]


def test_activity_counts_orders_and_line_mean(spark):
    lines = spark.createDataFrame(
        [("SO1", 1, 20240301, 7, 1, Decimal("100.00"), Decimal("0.00"), Decimal("10.00"), dt.date(2024, 3, 1)),
         ("SO1", 2, 20240301, 7, 1, Decimal("300.00"), Decimal("0.00"), Decimal("30.00"), dt.date(2024, 3, 1))],
        "OrderID string, OrderLineNumber int, DateKey int, CustomerKey long, Quantity int, SalesAmount decimal(18,2), "
        "DiscountAmount decimal(18,2), NetProfitAmount decimal(18,2), OrderDate date",
    )
    row = activity.customer_activity(lines, None, None, dt.date(2024, 3, 11)).first()
    assert (row.TotalOrders, row.AverageOrderValue, row.LifetimeValue, row.DaysSinceLastPurchase) == (
        1, Decimal("200.00"), Decimal("40.00"), 10,
    )


def test_web_summary_truncates_mean_and_allows_rates_over_100(spark):
    web = spark.createDataFrame(
        [(20240101, "Home", "Mobile", "Chrome", "Direct", "s1", 1, 1, True, False, False, False),
         (20240101, "Home", "Mobile", "Chrome", "Direct", "s1", 1, 2, True, False, False, False)],
        "DateKey int, PageCategory string, DeviceType string, Browser string, ReferralSource string, SessionID string, "
        "PageViews int, TimeOnPage int, BounceFlag boolean, ConversionFlag boolean, AddToCartFlag boolean, CheckoutFlag boolean",
    )
    cal = calendar.date_dimension(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 2))
    row = views.web_analytics_summary(web, cal).first()
    assert (row.AverageTimeOnPage, row.BounceRate, row.TotalSessions) == (1, 200.0, 1)


def test_quintiles_of_equal_metrics_follow_key_order(spark):
    df = spark.createDataFrame([(k, 5) for k in range(1, 8)], "CustomerKey long, m int")
    pos = global_positions(df, [F.col("m").asc(), F.col("CustomerKey").asc()], name="p")
    got = [r.t for r in pos.select("CustomerKey", tile_of("p", "_total").alias("t")).orderBy("CustomerKey").collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


def test_global_positions_equal_row_number(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 1000).alias("v"), F.col("id").alias("k"))
    pos = global_positions(df, [F.col("v").desc(), F.col("k").asc()], name="p", partitions=7)
    ref = df.withColumn("p", F.row_number().over(Window.orderBy(F.col("v").desc(), F.col("k").asc())))
    assert pos.select("k", "p").exceptAll(ref.select("k", "p")).count() == 0
    assert pos.select("_total").distinct().collect()[0][0] == 5000


def test_sales_rank_ties_leave_gaps(spark):
    from pyspark.sql import Window

    df = spark.createDataFrame([(2024, 1, 100), (2024, 1, 100), (2024, 1, 50)], "Year int, Quarter int, TotalSalesAmount int")
    w = Window.partitionBy("Year", "Quarter").orderBy(F.col("TotalSalesAmount").desc())
    assert [r.r for r in df.select(F.rank().over(w).alias("r")).orderBy("r").collect()] == [1, 1, 3]


def test_calendar_weeks_and_fiscal_year(spark):
    cal = calendar.date_dimension(spark, dt.date(2000, 12, 31), dt.date(2024, 12, 31))
    weeks = {r.FullDate: r.WeekOfYear for r in cal.where(F.col("FullDate").isin(dt.date(2023, 1, 1), dt.date(2024, 12, 31), dt.date(2000, 12, 31))).collect()}
    assert weeks == {dt.date(2023, 1, 1): 1, dt.date(2024, 12, 31): 53, dt.date(2000, 12, 31): 54}
    fy = {r.FullDate: (r.FiscalYear, r.FiscalQuarter, r.FiscalMonth) for r in cal.where(F.col("FullDate").isin(dt.date(2023, 6, 30), dt.date(2023, 7, 1))).collect()}
    assert fy == {dt.date(2023, 6, 30): (2023, 4, 12), dt.date(2023, 7, 1): (2024, 1, 1)}
    assert calendar.date_dimension(spark, dt.date(2024, 1, 2), dt.date(2024, 1, 1)).count() == 0


def test_extend_calendar_adds_only_missing_days(spark):
    base = calendar.date_dimension(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 10))
    ext = calendar.extend_date_dimension(base, dt.date(2024, 1, 5), dt.date(2024, 1, 20))
    assert ext.count() == 20 and ext.select("DateKey").distinct().count() == 20


def _sales(spark, rows):
    return spark.createDataFrame(rows, "SalesDate date, Year int, MonthOfYear int, SalesAmount decimal(18,2)")


def test_yoy_growth_edges(spark):
    rows = [(dt.date(y, 6, 1), y, 1, Decimal(v)) for y, v in ((2021, "100"), (2022, "150"), (2024, "80"))]
    out = measures.yoy_growth(_sales(spark, rows), [{"Year": y} for y in (2021, 2022, 2023, 2024)], ["Year"], by=[])
    got = {r.Year: r.YoYGrowth for r in out.collect()}
    assert got == {2021: None, 2022: 0.5, 2023: -1.0, 2024: None}


def test_moving_average_three_whole_months(spark):
    rows = [(dt.date(2024, 1, 15), 2024, 1, Decimal("100")), (dt.date(2024, 3, 10), 2024, 3, Decimal("300"))]
    out = measures.moving_average_by_month(_sales(spark, rows), [(2024, 3), (2024, 4), (2024, 7)])
    got = {(r.Year, r.MonthOfYear): r.MovingAverage3M for r in out.collect()}
    assert got == {(2024, 3): 200.0, (2024, 4): 300.0, (2024, 7): None}


def test_merge_activity_replaces_window_metrics_and_keeps_untouched(spark):
    cols = activity.ACTIVITY_COLUMNS
    schema = ", ".join(f"{c} {'bigint' if c in ('CustomerKey', 'TotalOrders', 'TotalQuantity') else 'decimal(18,2)' if 'Amount' in c or c in ('AverageOrderValue', 'LifetimeValue') else 'int'}" for c in cols)
    t = spark.createDataFrame([(1, 20240101, 1, 1, 5, 5, Decimal("500"), Decimal("0"), Decimal("100"), Decimal("50"), 3, 9),
                               (2, 20240101, 1, 1, 1, 1, Decimal("10"), Decimal("0"), Decimal("10"), Decimal("1"), 3, 9)], schema)
    t = activity.with_empty_scores(t).withColumn("RecencyScore", F.lit(4))
    s = spark.createDataFrame([(1, 20240201, 2, 2, 1, 1, Decimal("40"), Decimal("0"), Decimal("40"), Decimal("4"), 1, 1)], schema)
    merged = {r.CustomerKey: r for r in activity.merge_customer_activity(t, s).collect()}
    assert merged[1].TotalSalesAmount == Decimal("40.00") and merged[1].ActivityDateKey == 20240101 and merged[1].RecencyScore == 4
    assert merged[2].TotalSalesAmount == Decimal("10.00")


def test_cross_filter_both_directions_and_region_filter(spark):
    cal = calendar.date_dimension(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    fact = spark.createDataFrame(
        [(dt.date(2024, 1, 2), Decimal("1500")), (dt.date(2024, 1, 2), Decimal("10")), (dt.date(2024, 2, 9), Decimal("5000"))],
        "OrderDate date, SalesAmount decimal(18,2)",
    )
    days = measures.cross_filter_dates(fact, cal, F.col("SalesAmount") > 1000).collect()
    assert [(r.FullDate, r.high_value_lines) for r in days] == [(dt.date(2024, 1, 2), 1)]
    lines = measures.sales_for_dates(fact, cal, F.col("DayOfMonth") == 2)
    assert lines.count() == 2
    view = spark.createDataFrame([("North ",), ("south",), (None,)], "StoreRegion string")
    assert measures.region_row_filter(view, "StoreRegion", "NORTH").count() == 1
    assert measures.region_row_filter(view, "StoreRegion", "admin").count() == 3


def test_customer_ltv_ignores_later_filters(spark):
    df = spark.createDataFrame([("C1", Decimal("10"), "East"), ("C1", Decimal("5"), "West")], "CustomerID string, LifetimeValue decimal(18,2), Region string")
    out = measures.customer_ltv_over_view(df).where(F.col("Region") == "East").first()
    assert out.CustomerLTV == Decimal("15.00")


def test_hot_key_split_gives_the_same_star_join(spark, data_root):
    from martlake.operators.skew import hot_keys
    from martlake.plans.model import Model

    root = str(data_root / "sf0.01")
    plain = Model(spark, root).sales_summary()
    split = Model(spark, root, split_hot_customers=True).sales_summary()
    assert 1 in hot_keys(Model(spark, root).fact_sales, "CustomerKey")
    assert plain.exceptAll(split).count() == 0 and split.exceptAll(plain).count() == 0


def test_results_ignore_partitioning(spark, data_root):
    from martlake.plans import customers

    root = str(data_root / "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        three = customers.rfm_scores(spark, root).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        eleven = customers.rfm_scores(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(three) == sorted(eleven)


def test_quintile_tiles_match_ntile_for_every_size(spark):
    from pyspark.sql import Window

    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=40))
    def check(values):
        df = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k long, v int")
        order = [F.col("v").desc(), F.col("k").asc()]
        ours = global_positions(df, order, name="p", partitions=3).select("k", tile_of("p", "_total").alias("t"))
        ref = df.select("k", F.ntile(5).over(Window.orderBy(*order)).alias("t"))
        assert sorted(ours.collect()) == sorted(ref.collect())

    check()


def test_scoring_plan_gathers_only_partition_counts_into_one_task(spark, data_root, capsys):
    from martlake.plans import customers

    customers.rfm_segments(spark, str(data_root / "sf0.001")).explain()
    lines = capsys.readouterr().out.splitlines()
    gathered = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert gathered, "expected the per-partition counts to be gathered"
    for i in gathered:
        assert "HashAggregate(keys=[_part" in lines[i + 1], lines[i + 1]


def test_email_with_a_trailing_line_break_is_invalid(spark):
    from martlake.functions import text

    check = next(f for name, f in vars(text).items() if name.endswith("valid_email"))
    rows = spark.createDataFrame([("a@b.com",), ("a@b.com\n",)], "email string")  # made up for the test
    assert [r[0] for r in rows.select(check("email")).collect()] == [True, False]


def test_average_order_value_is_rounded_once(spark):
    import datetime as dt
    from decimal import Decimal

    from martlake.operators.activity import customer_activity

    # one customer with 79,998 cents over 160,000 lines: a mean of 0.0049998...
    day = dt.date(2024, 1, 5)
    lines = spark.range(160_000).selectExpr(
        "1L as CustomerKey", "20240105 as DateKey", f"date'{day}' as OrderDate", "string(id) as OrderID", "1 as Quantity",
        "cast(if(id < 79998, 0.01, 0) as decimal(18,2)) as SalesAmount", "cast(0 as decimal(18,2)) as DiscountAmount",
        "cast(0 as decimal(18,2)) as NetProfitAmount",
    )
    assert customer_activity(lines, None, None, day).first()["AverageOrderValue"] == Decimal("0.00")
