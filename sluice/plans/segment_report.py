"""One market segment's orders of a period, per nation of the customers.

The orders are stored by month, and the question is SQL with bound parameters over views on
stored files. Parameters are values and never become part of the statement.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.keyed_tables import write_dated
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

SEGMENT_PERIOD = """
SELECT n_name, count(*) AS n_orders, count(DISTINCT o_custkey) AS n_customers, sum(coalesce(CAST(o_totalprice AS DOUBLE), 0)) AS total_value
FROM {orders} JOIN {customer} ON o_custkey = c_custkey LEFT JOIN {nation} ON c_nationkey = n_nationkey
WHERE c_mktsegment = :segment AND CAST(o_orderdate AS DATE) BETWEEN :first_day AND :last_day
  AND order_month BETWEEN trunc(:first_day, 'month') AND trunc(:last_day, 'month')
GROUP BY n_name"""


def store_orders(spark: SparkSession, root: str) -> str:
    """Store the orders by month; returns their folder."""
    path = new_run_dir(spark, "orders-by-month")
    write_dated(read_table(spark, root, "orders"), path, "o_orderdate")
    return path


def segment_period_report(spark: SparkSession, root: str, orders_path: str, segment: str,
                          first_day: datetime.date, last_day: datetime.date) -> DataFrame:
    """Orders, customers and value per nation; only the months of the period are read."""
    return spark.sql(SEGMENT_PERIOD, args={"segment": segment, "first_day": first_day, "last_day": last_day},
                     orders=spark.read.parquet(orders_path), customer=read_table(spark, root, "customer"),
                     nation=read_table(spark, root, "nation"))


def segment_period_report_query(spark: SparkSession, root: str) -> DataFrame:
    return segment_period_report(spark, root, store_orders(spark, root), "BUILDING", datetime.date(1996, 1, 1), datetime.date(1996, 12, 31))


SEGMENT_PERIOD_REPORT_SQL = """
SELECT n_name, count(*) AS n_orders, count(DISTINCT o_custkey) AS n_customers, sum(coalesce(o_totalprice, 0)) AS total_value
FROM orders JOIN customer ON o_custkey = c_custkey LEFT JOIN nation ON c_nationkey = n_nationkey
WHERE c_mktsegment = 'BUILDING' AND CAST(o_orderdate AS DATE) BETWEEN DATE '1996-01-01' AND DATE '1996-12-31'
GROUP BY n_name"""
