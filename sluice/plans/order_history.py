"""Reports over the order history: shipping delays, trade lanes, customer retention and standing.

Lines and orders are summed per order or customer before they meet smaller tables, so no
join or window sees a busy customer, nation or market segment as one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.functions.dates import age_years, days_between
from sluice.operators.state import materialize
from sluice.sources.tables import read_table

LATE_AFTER_DAYS = 15


def urgency(priority="o_orderpriority"):
    """'Urgent', 'Normal' or 'Unknown', from the words of a priority text in any letter case."""
    has = lambda words: F.col(priority).rlike(rf"(?i)\b({words})\b")
    return F.when(has("URGENT|HIGH"), "Urgent").when(has("MEDIUM|LOW"), "Normal").otherwise("Unknown")


def shipping_delays(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines, open lines, late lines and days to ship per quarter and urgency of the order.

    Undated orders form a group of their own; lines without an order are left out."""
    placed = orders.select("o_orderkey", F.to_date("o_orderdate").alias("placed"), urgency().alias("urgency"))
    lines = lineitem.select("l_orderkey", F.to_date("l_shipdate").alias("shipped")) \
        .join(placed, F.col("l_orderkey") == F.col("o_orderkey"))
    delay = days_between("shipped", "placed")
    return lines.groupBy(F.year("placed").alias("order_year"), F.quarter("placed").alias("order_quarter"), "urgency").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("shipped").isNull()).alias("open_lines"),
        F.count_if(delay > LATE_AFTER_DAYS).alias("late_lines"),
        F.avg(delay).alias("mean_delay"),
        F.max(delay).alias("max_delay"))


def trade_lanes(lineitem: DataFrame, orders: DataFrame, customer: DataFrame, supplier: DataFrame,
                nation: DataFrame) -> DataFrame:
    """Lines, orders and quantity per pair of supplier nation and customer nation.

    An order has one customer, so one row per order and supplier nation counts distinct
    orders exactly, without a distinct count over a busy lane."""
    role = lambda name: nation.select(F.col("n_nationkey").alias(f"{name}_key"), F.col("n_name").alias(f"{name}_nation"),
                                      F.col("n_regionkey").alias(f"{name}_region"))
    suppliers = supplier.join(role("supplier"), F.col("s_nationkey") == F.col("supplier_key"))
    customers = customer.join(role("customer"), F.col("c_nationkey") == F.col("customer_key"))
    per_order = lineitem.join(suppliers, F.col("l_suppkey") == F.col("s_suppkey")) \
        .groupBy("l_orderkey", "supplier_nation", "supplier_region") \
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("l_quantity").alias("quantity"))
    return per_order.join(orders.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey")) \
        .join(customers, F.col("o_custkey") == F.col("c_custkey")) \
        .groupBy("supplier_nation", "customer_nation",
                 F.coalesce(F.col("supplier_region") == F.col("customer_region"), F.lit(False)).alias("same_region")) \
        .agg(F.sum("n_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_orders"),
             F.coalesce(F.sum("quantity"), F.lit(0.0)).alias("quantity"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Customers active, kept, gained and lost per calendar year, and the orders lost with them.

    Every active year of a customer also speaks for the year after it, so both years meet in
    one grouped row. Years without orders are filled in; orders without customer or date are
    left out."""
    active = orders.where("o_custkey IS NOT NULL AND o_orderdate IS NOT NULL") \
        .groupBy("o_custkey", F.year("o_orderdate").alias("year")).agg(F.count(F.lit(1)).alias("n"))
    roles = F.array(F.struct("year", F.col("n").alias("now"), F.lit(None).cast("bigint").alias("before")),
                    F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("bigint").alias("now"), F.col("n").alias("before")))
    pairs = active.select("o_custkey", F.inline(roles)) \
        .groupBy("o_custkey", "year").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    lost = F.col("now").isNull()
    years = pairs.groupBy("year").agg(
        F.count("now").alias("active"), F.count_if(~lost & F.col("before").isNotNull()).alias("kept"),
        F.count_if(F.col("before").isNull()).alias("gained"), F.count_if(lost).alias("lost"),
        F.coalesce(F.sum(F.when(lost, F.col("before"))), F.lit(0)).alias("lost_orders"))
    # One row per year from here on; the row after the last active year only tells who did not return yet.
    following = F.lead("year").over(Window.orderBy("year"))
    filled = years.withColumn("following", following).where("active > 0 OR following IS NOT NULL") \
        .withColumn("order_year", F.explode(F.sequence("year", F.coalesce(F.col("following") - 1, F.col("year")))))
    counts = ["active", "kept", "gained", "lost", "lost_orders"]
    return filled.select("order_year", *[F.when(F.col("order_year") == F.col("year"), F.col(c)).otherwise(0).alias(c) for c in counts])


def customer_standing(customer: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, years as a customer, idle days and rank within the market segment, per customer.

    Ranks come from the number of customers at each order count, a short table per segment,
    so a segment with most of the customers is never sorted in one task."""
    history = orders.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n_orders"), F.to_date(F.min("o_orderdate")).alias("first_order"),
                                              F.to_date(F.max("o_orderdate")).alias("last_order"))
    as_of = orders.agg(F.to_date(F.max("o_orderdate"))).first()[0]
    people = materialize(customer.sparkSession, customer.join(history, F.col("c_custkey") == F.col("o_custkey"), "left").select(
        "c_custkey", "c_mktsegment", F.coalesce("n_orders", F.lit(0)).alias("n_orders"), "first_order", "last_order"), "customer_history")
    most_first = Window.partitionBy("segment").orderBy(F.col("n").desc())
    above = F.sum("people").over(most_first.rowsBetween(Window.unboundedPreceding, -1))
    places = people.groupBy(F.col("c_mktsegment").alias("segment"), F.col("n_orders").alias("n")).agg(F.count(F.lit(1)).alias("people")) \
        .select("segment", "n", (F.coalesce(above, F.lit(0)) + 1).cast("int").alias("order_rank"),
                F.row_number().over(most_first).alias("order_dense_rank"))
    today = F.lit(as_of).cast("date")
    return people.join(places, F.col("c_mktsegment").eqNullSafe(F.col("segment")) & (F.col("n_orders") == F.col("n"))).select(
        "c_custkey", "c_mktsegment", "n_orders", "first_order", "last_order",
        age_years("first_order", today).cast("int").alias("customer_years"), days_between(today, "last_order").alias("days_idle"),
        "order_rank", "order_dense_rank")


# ---------------------------------------------------------------- queries

def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def shipping_delays_query(spark: SparkSession, root: str) -> DataFrame:
    return shipping_delays(*_tables(spark, root, "lineitem", "orders"))


def trade_lanes_query(spark: SparkSession, root: str) -> DataFrame:
    return trade_lanes(*_tables(spark, root, "lineitem", "orders", "customer", "supplier", "nation"))


def customer_retention_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_retention(*_tables(spark, root, "orders"))


def customer_standing_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_standing(*_tables(spark, root, "customer", "orders"))


# ------------------------------ the same results in SQL (DuckDB), for tests

SHIPPING_DELAYS_SQL = """
SELECT CAST(year(placed) AS INTEGER) AS order_year, CAST(quarter(placed) AS INTEGER) AS order_quarter, urgency,
       count(*) AS n_lines, count(*) - count(shipped) AS open_lines,
       count(*) FILTER (WHERE shipped - placed > 15) AS late_lines,
       avg(shipped - placed) AS mean_delay, CAST(max(shipped - placed) AS INTEGER) AS max_delay
FROM (SELECT CAST(o_orderdate AS DATE) AS placed, CAST(l_shipdate AS DATE) AS shipped,
             CASE WHEN o_orderpriority ILIKE '%urgent%' OR o_orderpriority ILIKE '%high%' THEN 'Urgent'
                  WHEN o_orderpriority ILIKE '%medium%' OR o_orderpriority ILIKE '%low%' THEN 'Normal'
                  ELSE 'Unknown' END AS urgency
      FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
GROUP BY 1, 2, 3"""

TRADE_LANES_SQL = """
SELECT s.n_name AS supplier_nation, c.n_name AS customer_nation, s.n_regionkey = c.n_regionkey AS same_region,
       count(*) AS n_lines, count(DISTINCT l_orderkey) AS n_orders, coalesce(sum(l_quantity), 0) AS quantity
FROM lineitem JOIN supplier ON l_suppkey = s_suppkey JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation s ON s_nationkey = s.n_nationkey JOIN nation c ON c_nationkey = c.n_nationkey
GROUP BY 1, 2, 3"""

CUSTOMER_RETENTION_SQL = """
WITH active AS (SELECT o_custkey AS c, year(o_orderdate) AS y, count(*) AS n FROM orders
                WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL GROUP BY 1, 2),
years AS (SELECT unnest(range(min(y), max(y) + 1)) AS y FROM active)
SELECT CAST(y AS INTEGER) AS order_year,
       (SELECT count(*) FROM active a WHERE a.y = years.y) AS active,
       (SELECT count(*) FROM active a JOIN active b ON a.c = b.c AND b.y = a.y - 1 WHERE a.y = years.y) AS kept,
       (SELECT count(*) FROM active a LEFT JOIN active b ON a.c = b.c AND b.y = a.y - 1 WHERE a.y = years.y AND b.c IS NULL) AS gained,
       (SELECT count(*) FROM active a LEFT JOIN active b ON a.c = b.c AND b.y = a.y + 1 WHERE a.y = years.y - 1 AND b.c IS NULL) AS lost,
       (SELECT coalesce(sum(a.n), 0) FROM active a LEFT JOIN active b ON a.c = b.c AND b.y = a.y + 1
        WHERE a.y = years.y - 1 AND b.c IS NULL) AS lost_orders
FROM years"""

CUSTOMER_STANDING_SQL = """
WITH per AS (SELECT c_custkey, c_mktsegment, count(o_orderkey) AS n_orders, CAST(min(o_orderdate) AS DATE) AS first_order,
                    CAST(max(o_orderdate) AS DATE) AS last_order
             FROM customer LEFT JOIN orders ON o_custkey = c_custkey GROUP BY 1, 2),
today AS (SELECT CAST(max(o_orderdate) AS DATE) AS d FROM orders)
SELECT c_custkey, c_mktsegment, n_orders, first_order, last_order,
       CAST(year(d) - year(first_order) - CAST(strftime(d, '%m%d') < strftime(first_order, '%m%d') AS INTEGER) AS INTEGER) AS customer_years,
       CAST(d - last_order AS INTEGER) AS days_idle,
       CAST(rank() OVER (PARTITION BY c_mktsegment ORDER BY n_orders DESC) AS INTEGER) AS order_rank,
       CAST(dense_rank() OVER (PARTITION BY c_mktsegment ORDER BY n_orders DESC) AS INTEGER) AS order_dense_rank
FROM per, today"""
