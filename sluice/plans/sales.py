"""Sales analytics over raw comma-separated sales lines.

A sales line is ``transaction_id,customer_id,item_id,item_value``. Lines are
parsed with built-in column expressions (no Python per row); malformed lines are
kept with a reason instead of stopping the job, so good plus malformed always
equals the input. Every aggregate below runs as a partial aggregate before the
shuffle, so a customer or item holding a large share of the lines costs one
pre-combined row per task, not a hot reducer.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.functions.text import parse_plain_decimal
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

SALE_COLUMNS = ("line_no", "transaction_id", "customer_id", "item_id", "item_value")

TOO_FEW_FIELDS = "too few fields"
BAD_VALUE = "bad value"


def parse_sales_lines(lines: DataFrame, line_col: str = "line", sep: str = ",") -> DataFrame:
    """Parse each line into the four sale fields, or mark it malformed.

    The line is split at every separator with trailing empty fields dropped.
    Fewer than four fields is 'too few fields'; a fourth field that is not a
    plain decimal number (after trimming) is 'bad value'. Extra fields are
    ignored. Malformed rows have NULL fields and keep the raw line.
    """
    raw = F.col(line_col)
    q = re.escape(sep)
    fields = F.split(F.regexp_replace(raw, f"({q})+$", ""), q, -1)
    n_fields = F.coalesce(F.size(fields), F.lit(0))
    value = parse_plain_decimal(F.get(fields, 3))
    error = (F.when(raw.isNull() | (n_fields < 4), F.lit(TOO_FEW_FIELDS))
             .when(value.isNull(), F.lit(BAD_VALUE)))
    parsed = lines.select("*", fields.alias("_f"), error.alias("error"))
    good = F.col("error").isNull()

    def part(i):
        return F.when(good, F.trim(F.get(F.col("_f"), i)))

    return parsed.select(
        *[c for c in lines.columns],
        part(0).alias("transaction_id"),
        part(1).alias("customer_id"),
        part(2).alias("item_id"),
        F.when(good, parse_plain_decimal(F.get(F.col("_f"), 3))).alias("item_value"),
        "error",
    )


def good_sales(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).select(*SALE_COLUMNS)


def malformed_sales(parsed: DataFrame, line_col: str = "line") -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("line_no", line_col, "error")


def sale_counts(parsed: DataFrame) -> DataFrame:
    """One row: number of good and malformed lines."""
    return parsed.agg(
        F.count_if(F.col("error").isNull()).alias("good"),
        F.count_if(F.col("error").isNotNull()).alias("malformed"),
    )


def customer_totals(good: DataFrame) -> DataFrame:
    return good.groupBy("customer_id").agg(F.sum("item_value").alias("total"))


def amount_discount(good: DataFrame, threshold: float = 500.0, pct: float = 10.0) -> DataFrame:
    """Customer total, less pct% of the whole total when strictly above threshold."""
    rate = pct / 100.0
    totals = customer_totals(good)
    discount = F.when(F.col("total") > F.lit(threshold), F.col("total") * F.lit(rate)).otherwise(F.lit(0.0))
    return totals.select("customer_id", "total", discount.alias("discount")) \
        .withColumn("net", F.col("total") - F.col("discount"))


def item_discount(good: DataFrame, pct: float = 5.0) -> DataFrame:
    """pct% off each line, summed per customer; the ids are never overwritten."""
    off = pct / 100.0
    return good.groupBy("customer_id").agg(
        F.sum(F.col("item_value") * F.lit(1.0 - off)).alias("net_total"),
        F.sum(F.col("item_value") * F.lit(off)).alias("discount_total"),
    )


def discount_value(good: DataFrame, rate: float = 0.1) -> DataFrame:
    """Per line, the amount off (value * rate) and the net value."""
    discount = F.col("item_value") * F.lit(rate)
    return good.select("line_no", "transaction_id", "customer_id", "item_value",
                       discount.alias("discount")) \
        .withColumn("net", F.col("item_value") - F.col("discount"))


def item_counts(good: DataFrame) -> DataFrame:
    return good.groupBy("item_id").agg(F.count(F.lit(1)).alias("sales"))


def total_amount(good: DataFrame) -> DataFrame:
    return good.agg(F.coalesce(F.sum("item_value"), F.lit(0.0)).alias("total"))


def largest_sale_per_customer(good: DataFrame) -> DataFrame:
    return good.groupBy("customer_id").agg(F.max("item_value").alias("max_value"))


def sale_extremes(good: DataFrame) -> DataFrame:
    return good.agg(F.min("item_value").alias("min_value"), F.max("item_value").alias("max_value"))


def largest_sale(good: DataFrame) -> DataFrame:
    """The whole row with the greatest value; ties go to the smallest line_no.

    A global max_by is a partial aggregate per task and one tiny final merge.
    """
    best = F.max_by(F.struct(*SALE_COLUMNS), F.struct(F.col("item_value"), -F.col("line_no")))
    return good.agg(best.alias("s")).where(F.col("s").isNotNull()).select("s.*")


def top_customers(good: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the greatest totals, ties by customer_id."""
    top = customer_totals(good).orderBy(F.col("total").desc(), F.col("customer_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "total")


# ---------------------------------------------------------------- jobs

def read_sales(spark: SparkSession, root: str) -> DataFrame:
    return parse_sales_lines(read_table(spark, root, "txn_feed", parallel=True))


def customer_discount_job(spark: SparkSession, root: str, out_dir: str | None = None,
                          threshold: float = 500.0, pct: float = 10.0) -> dict:
    """Parse, count, discount and quarantine without rewriting the input.

    The per-customer result is aggregated straight from the parsed lines, and
    the good and malformed counts are observed on that same pass (before the
    validity filter, so every line is counted once). The quarantine is a
    second, filtered pass that writes only the malformed lines.
    """
    out = out_dir or new_run_dir(spark, "customer_discount")
    obs = Observation("sales_line_counts")
    parsed = read_sales(spark, root)
    counted = parsed.observe(obs, F.count_if(F.col("error").isNull()).alias("good"),
                             F.count_if(F.col("error").isNotNull()).alias("malformed"))
    amount_discount(good_sales(counted), threshold, pct).write.mode("errorifexists").parquet(f"{out}/result")
    counts = obs.get
    malformed_sales(parsed).write.mode("errorifexists").parquet(f"{out}/quarantine")
    return {"out": out, "good": counts["good"], "malformed": counts["malformed"],
            "result": spark.read.parquet(f"{out}/result"),
            "quarantine": spark.read.parquet(f"{out}/quarantine")}


def customer_discount_query(spark: SparkSession, root: str) -> DataFrame:
    return customer_discount_job(spark, root)["result"]


def parse_records_query(spark: SparkSession, root: str) -> DataFrame:
    return read_sales(spark, root).select(*SALE_COLUMNS, "error")


def quarantine_malformed_query(spark: SparkSession, root: str) -> DataFrame:
    return malformed_sales(read_sales(spark, root))


def count_malformed_query(spark: SparkSession, root: str) -> DataFrame:
    return sale_counts(read_sales(spark, root))


def item_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return item_counts(good_sales(read_sales(spark, root)))


def total_amount_query(spark: SparkSession, root: str) -> DataFrame:
    return total_amount(good_sales(read_sales(spark, root)))


def item_discount_query(spark: SparkSession, root: str) -> DataFrame:
    return item_discount(good_sales(read_sales(spark, root)))


def discount_value_query(spark: SparkSession, root: str) -> DataFrame:
    return discount_value(good_sales(read_sales(spark, root)))


def largest_sale_per_customer_query(spark: SparkSession, root: str) -> DataFrame:
    return largest_sale_per_customer(good_sales(read_sales(spark, root)))


def sale_extremes_query(spark: SparkSession, root: str) -> DataFrame:
    return sale_extremes(good_sales(read_sales(spark, root)))


def largest_sale_query(spark: SparkSession, root: str) -> DataFrame:
    return largest_sale(good_sales(read_sales(spark, root)))


def top_customers_query(spark: SparkSession, root: str) -> DataFrame:
    return top_customers(good_sales(read_sales(spark, root)))


# ------------------------------ the same results in SQL (DuckDB), for tests
# The same results stated in SQL over the raw table ``txn_feed``; tests run
# these in DuckDB and compare them with the Spark jobs.

PARSED_SALES_SQL = r"""
parsed AS (
  SELECT line_no, line, n, f,
         CASE WHEN n < 4 THEN 'too few fields'
              WHEN NOT regexp_full_match(trim(f[4]), '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad value'
         END AS error
  FROM (SELECT line_no, line, f, len(f) AS n
        FROM (SELECT line_no, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
              FROM txn_feed))
),
good AS (
  SELECT line_no, trim(f[1]) AS transaction_id, trim(f[2]) AS customer_id,
         trim(f[3]) AS item_id, CAST(trim(f[4]) AS DOUBLE) AS item_value
  FROM parsed WHERE error IS NULL
)
"""

CUSTOMER_DISCOUNT_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT customer_id, total,
       CASE WHEN total > 500 THEN total * 0.1 ELSE 0.0 END AS discount,
       total - CASE WHEN total > 500 THEN total * 0.1 ELSE 0.0 END AS net
FROM (SELECT customer_id, sum(item_value) AS total FROM good GROUP BY customer_id)
"""

PARSE_RECORDS_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT p.line_no, g.transaction_id, g.customer_id, g.item_id, g.item_value, p.error
FROM parsed p LEFT JOIN good g USING (line_no)
"""

QUARANTINE_MALFORMED_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT line_no, line, error FROM parsed WHERE error IS NOT NULL
"""

COUNT_MALFORMED_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT count(*) FILTER (WHERE error IS NULL) AS good,
       count(*) FILTER (WHERE error IS NOT NULL) AS malformed
FROM parsed
"""

ITEM_COUNTS_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT item_id, count(*) AS sales FROM good GROUP BY item_id
"""

TOTAL_AMOUNT_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT coalesce(sum(item_value), 0.0) AS total FROM good
"""

ITEM_DISCOUNT_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT customer_id, sum(item_value * 0.95) AS net_total, sum(item_value * 0.05) AS discount_total
FROM good GROUP BY customer_id
"""

DISCOUNT_VALUE_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT line_no, transaction_id, customer_id, item_value,
       item_value * 0.1 AS discount, item_value - item_value * 0.1 AS net
FROM good
"""

LARGEST_SALE_PER_CUSTOMER_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT customer_id, max(item_value) AS max_value FROM good GROUP BY customer_id
"""

SALE_EXTREMES_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT min(item_value) AS min_value, max(item_value) AS max_value FROM good
"""

LARGEST_SALE_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT line_no, transaction_id, customer_id, item_id, item_value
FROM good ORDER BY item_value DESC, line_no ASC LIMIT 1
"""

TOP_CUSTOMERS_SQL = "WITH " + PARSED_SALES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY total DESC, customer_id) AS INTEGER) AS rank, customer_id, total
FROM (SELECT customer_id, sum(item_value) AS total FROM good GROUP BY customer_id)
ORDER BY total DESC, customer_id LIMIT 10
"""
