"""Analyses over the sales fact: baskets, retention, channels, regions over time, unmatched keys and repeat purchases.

A few customers and products hold a large share of all lines. Each analysis therefore
first adds lines up to what it needs (a customer's day, a key), which bounds the rows that
one customer can bring to a task, and joins or orders only these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martlake.functions import text
from martlake.operators import cleansing, facts
from martlake.operators.calendar import date_dimension
from martlake.operators.scd import scd2_replay
from martlake.plans.history import PRODUCT_DIM_COLUMNS, PRODUCT_SPEC, accepted_products, scd2_customer_history_replay
from martlake.plans.model import CALENDAR_END, CALENDAR_START, Model, with_model
from martlake.session import checkpoint_dir
from martlake.sources.readers import read_table

TOTAL = "decimal(28,2)"
#: Products of one basket that a task pairs with the others.
BASKET_PART = 256


# --- baskets ---------------------------------------------------------------------


def count_pairs(baskets: DataFrame, basket: str, item: str, part: int = BASKET_PART) -> DataFrame:
    """(a, b, together) for all items a < b that share a basket; `baskets` has a row for each basket and item.

    The items of a large basket are dealt to parts, and each part meets the whole
    basket, so that its pairs are made by several tasks.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy(basket))
    parted = baskets.select(F.col(basket).alias("basket"), F.col(item).alias("item"), F.ceil(size / part).alias("parts"))
    a = parted.where("parts > 0").select("basket", F.col("item").alias("a"), F.pmod(F.xxhash64("item"), "parts").alias("part"))
    b = parted.select("basket", F.col("item").alias("b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    return a.join(b, ["basket", "part"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """How often two products were bought in one order, and how much more than by chance."""
    baskets = Model(spark, root).fact_sales.where("Quantity > 0").select("OrderID", "ProductKey").distinct()
    orders = baskets.groupBy("ProductKey").agg(F.count(F.lit(1)).alias("orders"))
    total = baskets.agg(F.count_distinct("OrderID").alias("n")).first()["n"]
    together, a, b = F.col("OrdersTogether"), F.col("OrdersA"), F.col("OrdersB")
    return (
        count_pairs(baskets, "OrderID", "ProductKey")
        .select(F.col("a").alias("ProductA"), F.col("b").alias("ProductB"), F.col("together").alias("OrdersTogether"))
        .join(orders.select(F.col("ProductKey").alias("ProductA"), F.col("orders").alias("OrdersA")), "ProductA")
        .join(orders.select(F.col("ProductKey").alias("ProductB"), F.col("orders").alias("OrdersB")), "ProductB")
        .select(
            "ProductA", "ProductB", "OrdersTogether", "OrdersA", "OrdersB",
            (together / F.lit(total)).alias("Support"),
            (together / a).alias("ConfidenceAToB"),
            (together / b).alias("ConfidenceBToA"),
            (together * F.lit(float(total)) / (a.cast("double") * b)).alias("Lift"),
        )
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = with_model(
    """, baskets AS (SELECT DISTINCT OrderID, ProductKey FROM fact WHERE Quantity > 0),
orders AS (SELECT ProductKey, count(*) AS n FROM baskets GROUP BY ProductKey),
pairs AS (SELECT a.ProductKey AS ProductA, b.ProductKey AS ProductB, count(*) AS OrdersTogether
  FROM baskets a JOIN baskets b ON a.OrderID = b.OrderID AND a.ProductKey < b.ProductKey GROUP BY ALL)
SELECT ProductA, ProductB, OrdersTogether, a.n AS OrdersA, b.n AS OrdersB, OrdersTogether / total AS Support,
  OrdersTogether / a.n AS ConfidenceAToB, OrdersTogether / b.n AS ConfidenceBToA,
  OrdersTogether * CAST(total AS DOUBLE) / (CAST(a.n AS DOUBLE) * b.n) AS Lift
FROM pairs JOIN orders a ON a.ProductKey = ProductA JOIN orders b ON b.ProductKey = ProductB,
  (SELECT count(DISTINCT OrderID) AS total FROM baskets)"""
)


# --- marketing channels --------------------------------------------------------------


def credit_last_event(sales: DataFrame, events: DataFrame) -> DataFrame:
    """Lines and amounts by the referral source of each customer's last web event up to the order's day.

    `sales` and `events` are added up to one row for each customer and day. A
    customer's days in order then carry the last event on, so no line meets
    more than one event and no customer brings more rows to a task than there are days.
    """
    sold = sales.groupBy("CustomerKey", F.col("OrderDate").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("SalesAmount").alias("sales"), F.sum("GrossProfitAmount").alias("profit")
    )
    seen = events.where("CustomerKey is not null").groupBy("CustomerKey", F.to_date("EventTimestamp").alias("day")).agg(
        F.max(F.struct("EventTimestamp", "EventID", "ReferralSource")).alias("event")
    )
    days = sold.unionByName(seen, allowMissingColumns=True)
    # on one day the event comes before the sales
    until = Window.partitionBy("CustomerKey").orderBy("day", F.col("lines").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    credited = days.withColumn("event", F.last("event", ignorenulls=True).over(until)).where("lines is not null")
    return credited.groupBy(F.col("event").isNotNull().alias("WebEventFound"), "event.ReferralSource").agg(
        F.sum("lines").alias("Lines"), F.sum("sales").cast(TOTAL).alias("TotalSales"), F.sum("profit").cast(TOTAL).alias("TotalGrossProfit")
    )


def sales_by_last_web_referral(spark: SparkSession, root: str) -> DataFrame:
    """Sales credited to the referral source that last brought the customer to the web shop."""
    model = Model(spark, root)
    return credit_last_event(model.fact_sales, model.web)


def _referral_sql() -> str:
    from martlake.plans.layers import BUILD_FACT_WEB_ANALYTICS_SQL

    return with_model(
        f""", web AS ({BUILD_FACT_WEB_ANALYTICS_SQL.strip()}),
latest AS (SELECT CustomerKey, CAST(EventTimestamp AS DATE) AS day, arg_max(struct_pack(r := ReferralSource), (EventTimestamp, EventID)) AS event
  FROM web WHERE CustomerKey IS NOT NULL GROUP BY ALL)
SELECT event IS NOT NULL AS WebEventFound, event.r AS ReferralSource, count(*) AS Lines,
  CAST(sum(SalesAmount) AS DECIMAL(28,2)) AS TotalSales, CAST(sum(GrossProfitAmount) AS DECIMAL(28,2)) AS TotalGrossProfit
FROM fact f ASOF LEFT JOIN latest l ON f.CustomerKey = l.CustomerKey AND f.OrderDate >= l.day GROUP BY ALL"""
    )


SALES_BY_LAST_WEB_REFERRAL_SQL = _referral_sql()


# --- regions over time ----------------------------------------------------------------------


def region_then_and_now(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Lines and sales by the customer's region on the order date and the region today.

    `versions` is a Type 2 dimension keyed by the digits of CustomerID. Sales are
    added up to one row for each customer and day before they meet the versions.
    """
    sold = sales.groupBy("CustomerKey", "OrderDate").agg(F.count(F.lit(1)).alias("lines"), F.sum("SalesAmount").alias("sales"))
    known = versions.withColumn("number", text.key_digits("CustomerID"))
    now = known.where("IsCurrent").select(F.col("number").alias("CustomerKey"), F.col("Region").alias("RegionNow"))
    then = known.select("number", F.col("Region").alias("RegionAtSale"), "EffectiveDate", "EndDate")
    valid = F.expr("CustomerKey = number and OrderDate >= EffectiveDate and (EndDate is null or OrderDate <= EndDate)")
    return (
        sold.join(then, valid, "left")
        .join(now, "CustomerKey", "left")
        .groupBy(F.col("number").isNotNull().alias("VersionFound"), "RegionAtSale", "RegionNow")
        .agg(F.sum("lines").alias("Lines"), F.sum("sales").cast(TOTAL).alias("TotalSales"))
    )


def sales_by_region_then_and_now(spark: SparkSession, root: str) -> DataFrame:
    """Sales by the region where customers lived when they bought, against where they live today."""
    return region_then_and_now(Model(spark, root).fact_sales, scd2_customer_history_replay(spark, root))


# --- keys without a member ---------------------------------------------------------------


def unmatched_keys(facts: dict[str, tuple[DataFrame, list[str]]], members: dict[str, DataFrame]) -> DataFrame:
    """For each key column of each fact, the rows whose key is NULL or no member of its dimension.

    `facts` holds a table and its key columns by name, `members` the valid keys by key
    column. A fact is read once: its rows are counted by column and key, and only
    these counts meet the members. Facts with a SalesAmount also report what such rows sold.
    """
    counts = asked = None
    for name, (fact, columns) in facts.items():
        sold = F.col("SalesAmount") if "SalesAmount" in fact.columns else F.lit(None).cast("decimal(18,2)")
        keys = F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).cast("long").alias("key")) for c in columns]))
        own = fact.select(keys.alias("at"), sold.alias("sold")).select(F.lit(name).alias("fact_table"), "at.*", "sold")
        own = own.groupBy("fact_table", "key_column", "key").agg(F.count(F.lit(1)).alias("rows"), F.sum("sold").alias("sold"))
        counts = own if counts is None else counts.union(own)
        grid = fact.sparkSession.createDataFrame(
            [(name, c, "SalesAmount" in fact.columns) for c in columns], "fact_table string, key_column string, sells boolean"
        )
        asked = grid if asked is None else asked.union(grid)
    known = None
    for column, keys in members.items():
        own = keys.select(F.lit(column).alias("key_column"), F.col(column).cast("long").alias("key")).where("key is not null")
        known = own if known is None else known.union(own)
    judged = counts.join(known.distinct().withColumn("found", F.lit(True)), ["key_column", "key"], "left")
    lost = F.expr("key is not null and found is null")
    found = judged.groupBy("fact_table", "key_column").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("key").isNull(), F.col("rows"))).alias("null_rows"),
        F.sum(F.when(lost, F.col("rows"))).alias("unmatched_rows"),
        F.count_if(lost).alias("unmatched_keys"),
        F.sum(F.when(lost, F.col("sold"))).alias("sold"),
    )
    numbers = ["row_count", "null_rows", "unmatched_rows", "unmatched_keys"]
    return asked.join(found, ["fact_table", "key_column"], "left").select(
        "fact_table", "key_column", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.when(F.col("sells"), F.coalesce("sold", F.lit(0))).cast(TOTAL).alias("unmatched_sales"),
    )


def unmatched_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows that reports over the star schema lose, since a key has no member in its dimension."""
    m = Model(spark, root)
    facts = {
        "FactSales": (m.fact_sales, ["DateKey", "CustomerKey", "ProductKey", "StoreKey", "EmployeeKey", "PromotionKey"]),
        "FactInventory": (m.inventory, ["DateKey", "ProductKey", "StoreKey"]),
        "FactWebAnalytics": (m.web, ["DateKey", "CustomerKey", "ProductKey"]),
    }
    customers = m.silver_customers.select(text.key_digits("CustomerID").alias("CustomerKey"))
    members = {"DateKey": m.calendar, "CustomerKey": customers, "ProductKey": m.products, "StoreKey": m.stores}
    return unmatched_keys(facts, members | {"EmployeeKey": m.employees, "PromotionKey": m.promotions})


def _unmatched_sql() -> str:
    from martlake.plans.layers import BUILD_FACT_INVENTORY_SQL, BUILD_FACT_WEB_ANALYTICS_SQL

    dims = {"DateKey": "calendar", "CustomerKey": "customers", "ProductKey": "products", "StoreKey": "store_master",
            "EmployeeKey": "staff_master", "PromotionKey": "promo_master"}
    facts = {"FactSales": ("fact", list(dims)), "FactInventory": ("inventory", ["DateKey", "ProductKey", "StoreKey"]),
             "FactWebAnalytics": ("web", ["DateKey", "CustomerKey", "ProductKey"])}
    parts = []
    for name, (table, columns) in facts.items():
        for c in columns:
            sales = "coalesce(sum(SalesAmount) FILTER (lost), 0)" if table == "fact" else "NULL"
            parts.append(
                f"SELECT '{name}' AS fact_table, '{c}' AS key_column, count(*) AS row_count, count(*) FILTER ({c} IS NULL) AS null_rows, "
                f"count(*) FILTER (lost) AS unmatched_rows, count(DISTINCT {c}) FILTER (lost) AS unmatched_keys, "
                f"CAST({sales} AS DECIMAL(28,2)) AS unmatched_sales FROM (SELECT f.*, f.{c} IS NOT NULL AND d.{c} IS NULL AS lost "
                f"FROM {table} f LEFT JOIN (SELECT DISTINCT {c} FROM {dims[c]}) d ON f.{c} = d.{c})"
            )
    ctes = f", inventory AS ({BUILD_FACT_INVENTORY_SQL.strip()}), web AS ({BUILD_FACT_WEB_ANALYTICS_SQL.strip()})\n"
    return with_model(ctes + "\nUNION ALL ".join(parts))


UNMATCHED_FACT_KEYS_SQL = _unmatched_sql()


# --- retention -------------------------------------------------------------------------------


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first bought in a month, how many bought in each later month, and for how much."""
    month = F.trunc("OrderDate", "month")
    monthly = Model(spark, root).fact_sales.groupBy("CustomerKey", month.alias("month")).agg(F.sum("SalesAmount").alias("sales"))
    cohorts = monthly.withColumn("CohortMonth", F.min("month").over(Window.partitionBy("CustomerKey")))
    since = F.months_between("month", "CohortMonth").cast("int").alias("MonthsSince")
    active = cohorts.groupBy("CohortMonth", since).agg(F.count(F.lit(1)).alias("active"), F.sum("sales").alias("sales"))
    last = active.agg(F.max(F.expr("add_months(CohortMonth, MonthsSince)")).alias("last"))
    sizes = active.where("MonthsSince = 0").select("CohortMonth", F.col("active").alias("CohortSize"))
    to_last = F.sequence(F.lit(0), F.months_between("last", "CohortMonth").cast("int"))
    grid = sizes.join(F.broadcast(last)).select("CohortMonth", "CohortSize", F.explode(to_last).alias("MonthsSince"))  # one row: the last month
    number = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["CohortMonth", "MonthsSince"], "left").select(
        "CohortMonth", "MonthsSince", "CohortSize", number.alias("ActiveCustomers"),
        F.coalesce("sales", F.lit(0)).cast(TOTAL).alias("TotalSales"), (number / F.col("CohortSize")).alias("RetentionRate"),
    )


CUSTOMER_COHORT_RETENTION_SQL = with_model(
    """, monthly AS (SELECT CustomerKey, CAST(date_trunc('month', OrderDate) AS DATE) AS m, sum(SalesAmount) AS sales FROM fact GROUP BY ALL),
firsts AS (SELECT CustomerKey, min(m) AS CohortMonth FROM monthly GROUP BY ALL),
sizes AS (SELECT CohortMonth, count(*) AS CohortSize FROM firsts GROUP BY ALL),
grid AS (SELECT *, CAST(unnest(range(0, date_diff('month', CohortMonth, (SELECT max(m) FROM monthly)) + 1)) AS INTEGER) AS MonthsSince FROM sizes)
SELECT g.CohortMonth, MonthsSince, CohortSize, count(a.CustomerKey) AS ActiveCustomers,
  CAST(coalesce(sum(a.sales), 0) AS DECIMAL(28,2)) AS TotalSales, count(a.CustomerKey) / CohortSize AS RetentionRate
FROM grid g LEFT JOIN (SELECT * FROM monthly JOIN firsts USING (CustomerKey)) a
  ON a.CohortMonth = g.CohortMonth AND date_diff('month', g.CohortMonth, a.m) = MonthsSince GROUP BY g.CohortMonth, MonthsSince, CohortSize"""
)


# --- repeat purchases --------------------------------------------------------------------------

#: Periods before the cutoff, in days, whose orders the prediction looks at.
RECENT_DAYS = (30, 90, 180, 365)


def purchase_habits(sales: DataFrame, cutoff: dt.date) -> DataFrame:
    """What each customer had bought up to `cutoff`: orders in all and of late, days since the first and the last."""
    daily = sales.where(F.col("OrderDate") <= F.lit(cutoff)).select("CustomerKey", "OrderID", "OrderDate").distinct()
    ago = F.datediff(F.lit(cutoff), "OrderDate")
    orders = daily.groupBy("CustomerKey", "OrderID").agg(F.min(ago).alias("ago"))
    counts = [F.log1p(F.count_if(F.col("ago") < days).cast("double")).alias(f"orders_{days}") for days in RECENT_DAYS]
    return orders.groupBy("CustomerKey").agg(
        F.log1p(F.count(F.lit(1)).cast("double")).alias("orders"), *counts,
        F.log1p(F.min("ago").cast("double")).alias("since_last"), F.log1p(F.max("ago").cast("double")).alias("since_first"),
    )


def repeat_purchase_chances(sales: DataFrame, cutoff: dt.date, horizon_days: int = 92) -> DataFrame:
    """CustomerKey and the predicted chance of an order within `horizon_days` after `cutoff`.

    A logistic regression learns from the habits a year before the cutoff and from who
    bought in the same season then; nothing after the cutoff is read. The sales are
    computed once, as the days of each customer's orders. If the sales don't reach
    back that far, it learns from the last `horizon_days`, and without any earlier customers
    everyone gets 0.5.
    """
    checkpoint_dir(sales.sparkSession)
    known = sales.where(F.col("OrderDate") <= F.lit(cutoff)).select("CustomerKey", "OrderID", "OrderDate").distinct().checkpoint()

    def followed(day: dt.date) -> DataFrame:
        """Habits up to `day`, with label 1 for those who bought in the time after it."""
        later = F.col("OrderDate").between(F.lit(day + dt.timedelta(days=1)), F.lit(day + dt.timedelta(days=horizon_days)))
        buyers = known.where(later).select("CustomerKey").distinct().withColumn("label", F.lit(1.0))
        return purchase_habits(known, day).join(buyers, "CustomerKey", "left").fillna(0.0, ["label"])

    examples = followed(cutoff - dt.timedelta(days=365))
    if examples.isEmpty():
        examples = followed(cutoff - dt.timedelta(days=horizon_days))
    now = purchase_habits(known, cutoff)
    if examples.isEmpty():
        return now.select("CustomerKey", F.lit(0.5).alias("purchase_probability"))
    vectors = VectorAssembler(inputCols=[c for c in now.columns if c != "CustomerKey"], outputCol="features")
    model = LogisticRegression(regParam=0.001, maxIter=50).fit(vectors.transform(examples))
    return model.transform(vectors.transform(now)).select("CustomerKey", vector_to_array("probability")[1].alias("purchase_probability"))


def predict_repeat_purchase(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 9, 30)) -> DataFrame:
    """How likely each customer is to buy in the quarter after `cutoff`."""
    return repeat_purchase_chances(Model(spark, root).fact_sales, cutoff)


# --- product versions ----------------------------------------------------------------------------


def product_history(docs: DataFrame) -> DataFrame:
    """Every version of every product, from its documents applied day by day.

    Of several documents on one day the latest counts, of equal ones the first by all columns.
    """
    ties = [F.col(c).asc_nulls_first() for c in docs.columns if c not in ("ProductID", "exported_at")]
    daily = cleansing.dedupe_by_key(docs.withColumn("day", F.to_date("exported_at")), ["ProductID", "day"], [F.col("exported_at").desc(), *ties])
    daily = accepted_products(cleansing.standardize_products(daily))
    types = {"ProductKey": "long", "EffectiveDate": "date", "EndDate": "date", "IsCurrent": "boolean"}
    columns = [f"{c} {types.get(c) or docs.schema[c].dataType.simpleString()}" for c in PRODUCT_DIM_COLUMNS]
    return scd2_replay(docs.sparkSession.createDataFrame([], ", ".join(columns)), daily, PRODUCT_SPEC, "day")


def sales_by_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Sales under each version of a product, unsold versions too; lines outside all versions by ProductKey alone."""
    sold = sales.groupBy("ProductKey", "OrderDate").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("Quantity").alias("units"), F.sum("SalesAmount").alias("sales"), F.sum("GrossProfitAmount").alias("profit")
    )
    known = versions.select(text.key_digits("ProductID").alias("number"), "EffectiveDate", "EndDate", "IsCurrent", "UnitPrice")
    valid = F.expr("ProductKey = number and OrderDate >= EffectiveDate and (EndDate is null or OrderDate <= EndDate)")
    total = lambda c, kind: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    return (
        sold.join(known, valid, "full_outer")
        .groupBy(F.coalesce("number", "ProductKey").alias("ProductKey"), "EffectiveDate", "EndDate", "IsCurrent", "UnitPrice")
        .agg(
            total("lines", "long").alias("Lines"), total("units", "long").alias("UnitsSold"),
            total("sales", TOTAL).alias("TotalSales"), total("profit", TOTAL).alias("TotalGrossProfit"),
        )
    )


def sales_per_product_version(spark: SparkSession, root: str) -> DataFrame:
    """What each version of a product sold, to see how demand followed its price and description."""
    return sales_by_version(Model(spark, root).fact_sales, product_history(read_table(spark, root, "product_docs")))


# --- the active customer base ------------------------------------------------------------------


def customer_churn_daily(spark: SparkSession, root: str, active_days: int = 90) -> DataFrame:
    """Customers active on each day, and who joined, came back or lapsed on it.

    A purchase keeps a customer active for `active_days` more days. Days in a row without a
    gap form one stay, which adds a customer on its first day and takes them off after its last.
    """
    days = Model(spark, root).fact_sales.select("CustomerKey", F.col("OrderDate").alias("day")).distinct()
    order = Window.partitionBy("CustomerKey").orderBy("day")
    near = days.withColumns({"before": F.lag("day").over(order), "next": F.lead("day").over(order)})
    starts = near.where(f"before is null or datediff(day, before) > {active_days + 1}").select(
        "day", F.col("before").isNull().cast("int").alias("new"), F.col("before").isNotNull().cast("int").alias("back"), F.lit(0).alias("gone")
    )
    ends = near.where(f"next is null or datediff(next, day) > {active_days + 1}").select(
        F.date_add("day", active_days + 1).alias("day"), F.lit(0).alias("new"), F.lit(0).alias("back"), F.lit(1).alias("gone")
    )
    # a purchase right after the last active day leaves no gap in the count of active customers
    changes = starts.union(ends).groupBy("day").agg(F.sum("new").alias("new"), F.sum("back").alias("back"), F.sum("gone").alias("gone"))
    known = changes.join(date_dimension(spark, CALENDAR_START, CALENDAR_END).select(F.col("FullDate").alias("day")), "day", "full_outer")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    so_far = Window.orderBy("day")  # one row for each day
    return known.select(
        F.col("day").alias("Day"), F.sum(count("new") + count("back") - count("gone")).over(so_far).alias("ActiveCustomers"),
        count("new").alias("NewCustomers"), count("back").alias("ReturnedCustomers"), count("gone").alias("LapsedCustomers"),
    ).where(F.col("Day").between(F.lit(CALENDAR_START), F.lit(CALENDAR_END)))


CUSTOMER_CHURN_DAILY_SQL = with_model(
    """, bought AS (SELECT DISTINCT CustomerKey, OrderDate AS day FROM fact),
active AS (SELECT DISTINCT CustomerKey, CAST(unnest(generate_series(day, day + INTERVAL 90 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM bought),
firsts AS (SELECT CustomerKey, min(day) AS day FROM bought GROUP BY ALL)
SELECT FullDate AS Day,
  (SELECT count(*) FROM active a WHERE a.day = FullDate) AS ActiveCustomers,
  (SELECT count(*) FROM firsts f WHERE f.day = FullDate) AS NewCustomers,
  (SELECT count(*) FROM bought b JOIN firsts f USING (CustomerKey) WHERE b.day = FullDate AND f.day < FullDate
    AND (b.CustomerKey, b.day - 1) NOT IN (SELECT (CustomerKey, day) FROM active)) AS ReturnedCustomers,
  (SELECT count(*) FROM active a WHERE a.day = FullDate - 1 AND (a.CustomerKey, a.day + 1) NOT IN (SELECT (CustomerKey, day) FROM active)) AS LapsedCustomers
FROM calendar"""
)


# --- changes after the books closed -----------------------------------------------------------------


def changes_after_close(orders: DataFrame, close_days: int = 3) -> DataFrame:
    """For each month, its sales as known when it closed and as known now, and how many lines differ.

    A month closes when day `close_days` of the next one ends. Each order line is
    judged once for every month in which one of its versions lies.
    """
    line = ["OrderID", "OrderLineNumber"]
    now = facts.fact_lines(cleansing.silver_sales(orders)).select(*line, F.trunc("OrderDate", "month").alias("month"), F.col("SalesAmount").alias("now"))
    months = orders.select(*line, F.trunc("OrderDate", "month").alias("month")).distinct()
    closed = F.date_add(F.add_months("month", 1), close_days).cast("timestamp_ntz")
    known = orders.join(months, line).where(F.col("ModifiedDate").isNull() | (F.col("ModifiedDate") < closed))
    # a line's versions compete for each month apart, so the month becomes a part of its order's name
    named = known.withColumn("OrderID", F.concat(F.date_format("month", "yyyy-MM-dd"), "OrderID"))
    then = facts.fact_lines(cleansing.silver_sales(named.drop("month"))).select(
        F.substring("OrderID", 11, 2**31 - 1).alias("OrderID"), "OrderLineNumber", F.to_date(F.substring("OrderID", 1, 10)).alias("month"),
        F.trunc("OrderDate", "month").alias("own"), F.col("SalesAmount").alias("then"),
    )
    both = now.join(then.where("month = own").drop("own"), [*line, "month"], "full_outer")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL)
    return both.groupBy(F.col("month").alias("SalesMonth")).agg(
        total("then").alias("SalesAtClose"), total("now").alias("SalesNow"),
        F.count_if(F.col("then").isNull()).alias("LinesAdded"), F.count_if(F.col("now").isNull()).alias("LinesRemoved"),
        F.count_if(F.col("then") != F.col("now")).alias("LinesCorrected"),
    )


def sales_changed_after_close(spark: SparkSession, root: str) -> DataFrame:
    """How each month's sales changed after its books had closed."""
    return changes_after_close(read_table(spark, root, "order_lines"))
