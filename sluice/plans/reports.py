"""Booking and customer reports over orders, customers and nations.

Each report aggregates the large table first (one partial-aggregated row per
customer or order) and only then joins the dimensions, so the joins see
customer-sized inputs instead of order- or line-sized ones. Top-k results use
``orderBy().limit()``, which Spark runs as a per-task top-k and one small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.session import new_run_dir
from sluice.sources.tables import read_table

COMPLETE_STATUS = "F"
AIR_ONLY = "1"


def ranked(df: DataFrame, order, k: int, cols) -> DataFrame:
    """Top k rows in ``order`` with a 1-based int ``rank`` column first."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cols)


def destination_bookings(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Bookings per destination: orders counted per customer, then joined to
    the customer's nation; unmatched customers or nations are left out."""
    per_customer = orders.where(F.col("o_custkey").isNotNull()) \
        .groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n"))
    return per_customer.join(customer.select("c_custkey", "c_nationkey"), F.col("o_custkey") == F.col("c_custkey")) \
        .join(nation.select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey")) \
        .groupBy(F.col("n_name").alias("destination")).agg(F.sum("n").alias("bookings"))


def top_destinations(orders: DataFrame, customer: DataFrame, nation: DataFrame, k: int = 20) -> DataFrame:
    return ranked(destination_bookings(orders, customer, nation),
                  [F.col("bookings").desc(), F.col("destination").asc()], k, ["destination", "bookings"])


def product_type(priority="o_orderpriority"):
    """The leading digit of the priority text, or NULL."""
    return F.when(F.col(priority).rlike("^[0-9]"), F.substring(priority, 1, 1))


def top_air_destinations(orders: DataFrame, customer: DataFrame, nation: DataFrame, k: int = 20) -> DataFrame:
    air = orders.where(product_type() == F.lit(AIR_ONLY))
    return top_destinations(air, customer, nation, k)


def frequent_customers(orders: DataFrame, customer: DataFrame, status: str = COMPLETE_STATUS,
                       more_than: int = 4) -> DataFrame:
    """Customers with more than ``more_than`` orders of the status, ascending by count."""
    counts = orders.where((F.col("o_orderstatus") == status) & F.col("o_custkey").isNotNull()) \
        .groupBy("o_custkey").agg(F.count(F.lit(1)).alias("order_count")) \
        .where(F.col("order_count") > more_than)
    return counts.join(customer, F.col("o_custkey") == F.col("c_custkey")) \
        .select(F.col("c_custkey").alias("customer_id"), F.col("c_name").alias("first_name"), "order_count") \
        .orderBy("order_count", "customer_id")


def customer_spend(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Sum of item costs per customer: lines summed per order first, then per customer."""
    per_order = lineitem.groupBy("l_orderkey").agg(F.sum("l_extendedprice").alias("cost"))
    return per_order.join(orders.select("o_orderkey", "o_custkey").where(F.col("o_custkey").isNotNull()),
                          F.col("l_orderkey") == F.col("o_orderkey")) \
        .groupBy(F.col("o_custkey").alias("customer_id")).agg(F.sum("cost").alias("spend")) \
        .where(F.col("spend").isNotNull())


def top_spenders(orders: DataFrame, lineitem: DataFrame, k: int = 5) -> DataFrame:
    return ranked(customer_spend(orders, lineitem), [F.col("spend").desc(), F.col("customer_id").asc()], k,
                  ["customer_id", "spend"])


# ---------------------------------------------------------------- queries

def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def top_destinations_query(spark: SparkSession, root: str) -> DataFrame:
    return top_destinations(*_t(spark, root, "orders", "customer", "nation"))


def top_air_destinations_query(spark: SparkSession, root: str) -> DataFrame:
    return top_air_destinations(*_t(spark, root, "orders", "customer", "nation"))


def frequent_customers_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Save the ordered result as JSON lines. The sort range-partitions the
    rows, so part files in name order hold the rows in ascending order
    without funnelling them through one task."""
    out = out_dir or new_run_dir(spark, "frequent_customers")
    frequent_customers(*_t(spark, root, "orders", "customer")).write.mode("errorifexists").json(f"{out}/json")
    return spark.read.schema("customer_id bigint, first_name string, order_count bigint").json(f"{out}/json")


def frequent_customers_query(spark: SparkSession, root: str) -> DataFrame:
    return frequent_customers_job(spark, root)


def top_spenders_query(spark: SparkSession, root: str) -> DataFrame:
    return top_spenders(*_t(spark, root, "orders", "lineitem"))


# ------------------------------ the same results in SQL (DuckDB), for tests

_BOOKINGS_SQL = """
SELECT n_name AS destination, count(*) AS bookings
FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey JOIN nation n ON c.c_nationkey = n.n_nationkey
{where} GROUP BY n_name"""

TOP_DESTINATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, destination) AS INTEGER) AS rank, destination, bookings
FROM (""" + _BOOKINGS_SQL.format(where="") + """) ORDER BY bookings DESC, destination LIMIT 20"""

TOP_AIR_DESTINATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bookings DESC, destination) AS INTEGER) AS rank, destination, bookings
FROM (""" + _BOOKINGS_SQL.format(where="WHERE substr(o_orderpriority, 1, 1) = '1'") + """)
ORDER BY bookings DESC, destination LIMIT 20"""

FREQUENT_CUSTOMERS_SQL = """
SELECT c_custkey AS customer_id, c_name AS first_name, order_count
FROM (SELECT o_custkey, count(*) AS order_count FROM orders
      WHERE o_orderstatus = 'F' AND o_custkey IS NOT NULL GROUP BY o_custkey HAVING count(*) > 4) t
JOIN customer c ON t.o_custkey = c.c_custkey"""

TOP_SPENDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id) AS INTEGER) AS rank, customer_id, spend
FROM (SELECT o_custkey AS customer_id, sum(l_extendedprice) AS spend
      FROM lineitem l JOIN orders o ON l.l_orderkey = o.o_orderkey
      WHERE o_custkey IS NOT NULL GROUP BY o_custkey HAVING sum(l_extendedprice) IS NOT NULL)
ORDER BY spend DESC, customer_id LIMIT 5"""
