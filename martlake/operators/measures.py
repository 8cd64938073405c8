"""BI measures: named aggregates evaluated under a caller's grouping.

Each measure takes a view and a grouping ``by`` (filters are applied to the
view beforehand). A blank measure is NULL, except that empty counts are 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlake.functions import segments, text


def total_sales(sales: DataFrame, by: list[str]) -> DataFrame:
    """Sum of SalesAmount."""
    return sales.groupBy(*by).agg(F.sum("SalesAmount").alias("TotalSales"))


def total_quantity(sales: DataFrame, by: list[str]) -> DataFrame:
    """Sum of Quantity (negative quantities included)."""
    return sales.groupBy(*by).agg(F.sum("Quantity").cast("bigint").alias("TotalQuantity"))


def average_order_value(sales: DataFrame, by: list[str]) -> DataFrame:
    """Total sales over the number of lines, as a double."""
    agg = sales.groupBy(*by).agg(F.sum("SalesAmount").alias("_s"), F.count(F.lit(1)).alias("_n"))
    return agg.select(*by, segments.fraction_of("_s", "_n").alias("AverageOrderValue"))


def gross_profit_margin(sales: DataFrame, by: list[str]) -> DataFrame:
    """Summed gross profit over summed sales, as a fraction; NULL when sales sum to 0."""
    agg = sales.groupBy(*by).agg(F.sum("GrossProfitAmount").alias("_p"), F.sum("SalesAmount").alias("_s"))
    return agg.select(*by, segments.fraction_of("_p", "_s").alias("GrossProfitMargin"))


def total_customers(customers: DataFrame, by: list[str]) -> DataFrame:
    """Rows of the customer view."""
    return customers.groupBy(*by).agg(F.count(F.lit(1)).alias("TotalCustomers"))


def average_ltv(customers: DataFrame, by: list[str]) -> DataFrame:
    """Mean LifetimeValue, as a double."""
    return customers.groupBy(*by).agg(F.avg(F.col("LifetimeValue").cast("double")).alias("AverageLTV"))


def active_customers(customers: DataFrame, by: list[str], days: int = 90) -> DataFrame:
    """Customers whose last purchase is at most ``days`` days before the run."""
    return customers.groupBy(*by).agg(
        F.count_if(F.coalesce(F.col("DaysSinceLastPurchase") <= days, F.lit(False))).alias("ActiveCustomers")
    )


def customer_ltv(customers: DataFrame) -> DataFrame:
    """LifetimeValue summed per CustomerID, over the unfiltered customer view."""
    return customers.groupBy("CustomerID").agg(F.sum("LifetimeValue").cast("decimal(28,2)").alias("CustomerLTV"))


def _eq_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def yoy_growth(sales: DataFrame, periods: list[dict], period_cols: list[str], by: list[str], year_col: str = "Year") -> DataFrame:
    """Sales per period and group against the same period a year earlier.

    ``periods`` lists every period to report (e.g. each Year and MonthOfYear of
    the calendar); each group present in ``sales`` gets every period. Growth is
    NULL when the earlier value is missing or zero and -1 when only the
    current period has no sales. The earlier value is looked up by period,
    never by row offset, so gaps are handled.
    """
    sums = sales.groupBy(*by, *period_cols).agg(F.sum("SalesAmount").alias("CurrentSales"))
    period_array = F.array(*[F.struct(*[F.lit(p[c]).alias(c) for c in period_cols]) for p in periods])
    if by:
        grid = sales.select(*by).distinct()
    else:
        grid = sales.sparkSession.range(1).select()
    grid = grid.withColumn("_p", F.explode(period_array)).select(*by, *[F.col(f"_p.{c}").alias(c) for c in period_cols])
    known = {tuple(p[c] for c in period_cols) for p in periods}
    prior = sums.withColumn(year_col, F.col(year_col) + 1).withColumnRenamed("CurrentSales", "PriorSales")
    out = grid.join(sums, _eq_null_safe(grid, sums, by + period_cols), "left").select(grid["*"], sums["CurrentSales"])
    out = out.join(prior, _eq_null_safe(out, prior, by + period_cols), "left").select(out["*"], prior["PriorSales"])
    earlier_known = F.lit(False)
    for p in known:
        shifted = dict(zip(period_cols, p))
        shifted[year_col] = shifted[year_col] + 1
        cond = F.lit(True)
        for c in period_cols:
            cond = cond & (F.col(c) == F.lit(shifted[c]))
        earlier_known = earlier_known | cond
    prior_sales = F.when(earlier_known, F.col("PriorSales"))
    growth = (
        F.when(prior_sales.isNull() | (prior_sales == 0), F.lit(None).cast("double"))
        .when(F.col("CurrentSales").isNull(), F.lit(-1.0))
        .otherwise((F.col("CurrentSales") - prior_sales).cast("double") / prior_sales.cast("double"))
    )
    return out.select(*by, *period_cols, "CurrentSales", prior_sales.alias("PriorSales"), growth.alias("YoYGrowth"))


def moving_average_by_month(sales: DataFrame, months_list: list[tuple[int, int]], months: int = 3) -> DataFrame:
    """Mean of daily sales totals over the ``months`` whole months ending at each month end.

    Each daily total is sent to the month ends whose window covers it (its own
    month and the next ``months - 1``), so no range join is needed. Days
    without sales are skipped; a month with no covered day is NULL.
    """
    daily = sales.groupBy("SalesDate").agg(F.sum("SalesAmount").alias("_total"))
    spread = daily.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))).withColumn(
        "_anchor", F.add_months(F.trunc("SalesDate", "month"), F.col("_k"))
    )
    avg = spread.groupBy(F.year("_anchor").alias("Year"), F.month("_anchor").alias("MonthOfYear")).agg(
        F.avg(F.col("_total").cast("double")).alias("MovingAverage3M")
    )
    spark = sales.sparkSession
    grid = spark.range(1).select(
        F.explode(F.array(*[F.struct(F.lit(y).alias("Year"), F.lit(m).alias("MonthOfYear")) for y, m in months_list])).alias("_m")
    ).select("_m.Year", "_m.MonthOfYear")
    return grid.join(avg, ["Year", "MonthOfYear"], "left")


def region_row_filter(view: DataFrame, region_column: str, user: str | None = None, admin: str = "admin") -> DataFrame:
    """Rows whose region equals the user name, ignoring case and trailing spaces; ``admin`` sees all.

    Without ``user`` the session's ``current_user()`` is used. NULL regions are
    never shown to a regional user.
    """
    if user is not None and user.rstrip().lower() == admin:
        return view
    who = F.lit(user) if user is not None else F.current_user()
    return view.where((text.loose(who) == admin) | (text.loose(region_column) == text.loose(who)))


def cross_filter_dates(fact: DataFrame, calendar: DataFrame, sales_filter: Column) -> DataFrame:
    """Calendar days that keep at least one filtered sales line, with the count of those lines.

    Lines are counted per order date before the calendar join, so only one
    row per day meets the calendar.
    """
    per_day = fact.where(sales_filter).groupBy("OrderDate").agg(F.count(F.lit(1)).alias("high_value_lines"))
    cal = calendar.select("DateKey", "FullDate")
    return per_day.join(cal, per_day["OrderDate"] == cal["FullDate"]).select("DateKey", "FullDate", "high_value_lines")


def sales_daily(fact: DataFrame) -> DataFrame:
    """Stored daily aggregate: quantity and sales per (DateKey, CustomerKey, ProductKey)."""
    return fact.groupBy("DateKey", "CustomerKey", "ProductKey").agg(
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        F.sum("SalesAmount").alias("TotalSales"),
    )


def conversion_funnel(web: DataFrame) -> DataFrame:
    """Per device type, sessions reaching product view, cart, checkout and conversion."""

    def reached(c: Column) -> Column:
        return F.max(F.coalesce(c, F.lit(False)).cast("int"))

    per_session = web.groupBy("DeviceType", "SessionID").agg(
        reached(F.col("PageCategory") == "Product").alias("pv"),
        reached(F.col("AddToCartFlag")).alias("cart"),
        reached(F.col("CheckoutFlag")).alias("chk"),
        reached(F.col("ConversionFlag")).alias("conv"),
    )
    return per_session.groupBy("DeviceType").agg(
        F.count(F.lit(1)).alias("Sessions"),
        F.sum("pv").cast("bigint").alias("ProductViewSessions"),
        F.sum("cart").cast("bigint").alias("CartSessions"),
        F.sum("chk").cast("bigint").alias("CheckoutSessions"),
        F.sum("conv").cast("bigint").alias("ConversionSessions"),
    )


def sales_for_dates(fact: DataFrame, calendar: DataFrame, date_filter: Column) -> DataFrame:
    """The other direction of the sales-calendar relationship: sales lines on the calendar days a filter keeps."""
    days = calendar.where(date_filter).select(F.col("FullDate").alias("OrderDate"))
    return fact.join(days, "OrderDate", "left_semi")


def customer_ltv_over_view(customers: DataFrame) -> DataFrame:
    """Each customer row with ``CustomerLTV``, the LifetimeValue summed over all rows of its CustomerID.

    Computed before any later filter, so filtering the result keeps the
    unfiltered total, as the measure requires.
    """
    from pyspark.sql import Window

    return customers.withColumn("CustomerLTV", F.sum("LifetimeValue").over(Window.partitionBy("CustomerID")))
