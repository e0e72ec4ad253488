import pytest
from pyspark.sql import functions as F

from sluice.plans import sales
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("customer_discount_query", "CUSTOMER_DISCOUNT_SQL"),
    ("parse_records_query", "PARSE_RECORDS_SQL"),
    ("quarantine_malformed_query", "QUARANTINE_MALFORMED_SQL"),
    ("count_malformed_query", "COUNT_MALFORMED_SQL"),
    ("item_counts_query", "ITEM_COUNTS_SQL"),
    ("total_amount_query", "TOTAL_AMOUNT_SQL"),
    ("item_discount_query", "ITEM_DISCOUNT_SQL"),
    ("discount_value_query", "DISCOUNT_VALUE_SQL"),
    ("largest_sale_per_customer_query", "LARGEST_SALE_PER_CUSTOMER_SQL"),
    ("sale_extremes_query", "SALE_EXTREMES_SQL"),
    ("largest_sale_query", "LARGEST_SALE_SQL"),
    ("top_customers_query", "TOP_CUSTOMERS_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_sales_matches_sql(spark, sf001, fn, sql):
    got = getattr(sales, fn)(spark, sf001)
    assert_same(got, duckdb_result(sf001, getattr(sales, sql)))


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")


def test_parse_edge_rows(spark):
    rows = [
        "1,c1,i1,10.5",          # good
        "2,c1,i2",               # too few
        "3,c1,i3,abc",           # bad value
        "4,c2,i4,$12.00",        # bad value
        "5,c2,i5,",              # trailing empty dropped -> too few
        "6, c2 ,i6, 7 ",         # padded fields are trimmed
        "7,c3,i7,-3,extra,more", # extra fields ignored, negative ok
        "",                      # blank
        "transaction_id,customer_id,item_id,item_value",  # header
        "8,c3,i8, ",             # empty value after trim
        "1,c1,i1,10.5",          # repeated line counts again
    ]
    parsed = sales.parse_sales_lines(_lines(spark, rows)).orderBy("line_no").collect()
    errors = [r.error for r in parsed]
    assert errors == [None, "too few fields", "bad value", "bad value", "too few fields", None,
                      None, "too few fields", "bad value", "bad value", None]
    assert parsed[5].customer_id == "c2" and parsed[5].item_value == 7.0
    assert parsed[6].item_value == -3.0
    assert all(r.transaction_id is None for r in parsed if r.error)


def test_good_plus_bad_is_input(spark):
    rows = ["1,a,b,1", "x", "2,a,b,2", "x", "3,a,b,z"]
    parsed = sales.parse_sales_lines(_lines(spark, rows))
    good = sales.good_sales(parsed).count()
    bad = sales.malformed_sales(parsed).count()
    assert good + bad == len(rows)


def test_discount_threshold_is_strict(spark):
    rows = ["1,a,i,500", "2,b,i,300", "3,b,i,200.01", "4,c,i,-5", "5,c,i,-1"]
    good = sales.good_sales(sales.parse_sales_lines(_lines(spark, rows)))
    res = {r.customer_id: r for r in sales.amount_discount(good).collect()}
    assert res["a"].discount == 0.0 and res["a"].net == 500.0
    assert res["b"].discount == pytest.approx(50.001)
    mx = {r.customer_id: r.max_value for r in sales.largest_sale_per_customer(good).collect()}
    assert mx["c"] == -1.0


def test_largest_sale_tie_goes_to_smallest_line(spark):
    rows = ["1,a,i,9", "2,b,i,9", "3,c,i,1"]
    good = sales.good_sales(sales.parse_sales_lines(_lines(spark, rows)))
    assert sales.largest_sale(good).collect()[0].line_no == 0
    empty = sales.good_sales(sales.parse_sales_lines(_lines(spark, ["bad"])))
    assert sales.largest_sale(empty).count() == 0
    ext = sales.sale_extremes(empty).collect()[0]
    assert ext.min_value is None and ext.max_value is None
    assert sales.total_amount(empty).collect()[0].total == 0.0


def test_job_counts_and_quarantine(spark, sf0001):
    res = sales.customer_discount_job(spark, sf0001)
    total = spark.read.parquet(f"{sf0001}/txn_feed.parquet").count()
    assert res["good"] + res["malformed"] == total
    assert res["quarantine"].count() == res["malformed"]
    assert res["result"].where(F.col("net") > F.col("total")).count() == 0
