"""All sales of a few customers, from a table stored by customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators.keyed_tables import lookup, write_keyed_table
from sluice.plans.sales import good_sales, parse_sales_lines
from sluice.sources.tables import read_table

WANTED = ("1000", "1007", "1")


def store_sales(lines: DataFrame, buckets: int = 64) -> str:
    """Store the good sales lines by customer; returns the table's name."""
    return write_keyed_table(good_sales(parse_sales_lines(lines)), "customer_id", buckets)


def sales_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    """The sales of the customers ``WANTED``."""
    return lookup(spark, store_sales(read_table(spark, root, "txn_feed", parallel=True)), "customer_id", WANTED)


SALES_LOOKUP_SQL = r"""
WITH cut AS (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM txn_feed)
SELECT line_no, trim(f[1], ' ') AS transaction_id, trim(f[2], ' ') AS customer_id, trim(f[3], ' ') AS item_id,
       CAST(trim(f[4], ' ') AS DOUBLE) AS item_value
FROM cut
WHERE len(f) >= 4 AND regexp_full_match(trim(f[4], ' '), '[+-]?[0-9]+(\.[0-9]+)?') AND trim(f[2], ' ') IN ('1000', '1007', '1')"""
