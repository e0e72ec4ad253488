import datetime
import glob
import re

import pytest
from pyspark.sql import functions as F

from sluice.operators import keyed_tables as kt
from sluice.plans import sales_lookup, segment_report
from sluice.session import new_run_dir
from tests.oracle import assert_same, duckdb_result


def plan(df):
    return df._jdf.queryExecution().toString()


def test_lookup_reads_only_the_buckets_of_its_keys(spark):
    rows = [(i, str(i % 40), "x" * (i % 3)) for i in range(2000)] + [(-1, None, "no key"), (-2, "", "empty")] + [(-3, "7", "busy")] * 900
    path = new_run_dir(spark, "keyed")
    table = kt.write_keyed_table(spark.createDataFrame(rows, "n int, key string, t string"), "key", buckets=16, path=path)
    found = kt.lookup(spark, table, "key", ["7", "7", "12", "unknown", "", "07"])
    assert sorted(tuple(r) for r in found.collect()) == sorted(r for r in rows if r[1] in ("7", "12", ""))
    assert kt.lookup(spark, table, "key", map(str, range(40))).count() == 2900
    assert kt.lookup(spark, table, "key", []).count() == 0
    held, = spark.createDataFrame([("12",)], "key string").select(F.pmod(F.hash("key"), F.lit(16))).first()
    others = [f for f in glob.glob(f"{path}/part-*") if int(re.search(r"_(\d{5})\.", f)[1]) != held]
    for f in others:  # the files of all other buckets can no longer be read
        open(f, "w").write("unreadable " * 50)
    assert len(others) > 5 and kt.lookup(spark, table, "key", ["12"]).count() == 50
    with pytest.raises(Exception, match="(?i)checksum|parquet|footer"):
        spark.table(table).agg(F.sum("n")).collect()


def test_dated_table_reads_only_the_months_asked_for(spark):
    days = [datetime.date(2024, 1, 1) + datetime.timedelta(days=i) for i in range(366)]
    path = new_run_dir(spark, "dated")
    kt.write_dated(spark.createDataFrame([(d,) for d in days] + [(None,)], "day date"), path, "day", month="month")
    stored = spark.read.parquet(path)
    assert stored.count() == 367
    march = stored.where("month = DATE '2024-03-01' AND day >= DATE '2024-03-10'")
    assert march.count() == 22 and "PartitionFilters: [isnotnull(month" in plan(march)
    folders = stored.select(F.input_file_name().alias("f"), "month").distinct().groupBy("month").count()
    assert folders.count() == 13


def test_sales_lookup_matches_sql(spark, sf001):
    assert_same(sales_lookup.sales_lookup_query(spark, sf001), duckdb_result(sf001, sales_lookup.SALES_LOOKUP_SQL))


def test_segment_report_matches_sql(spark, sf001):
    assert_same(segment_report.segment_period_report_query(spark, sf001), duckdb_result(sf001, segment_report.SEGMENT_PERIOD_REPORT_SQL))


@pytest.mark.parametrize("segment,found", [("BUILDING", 1), ("building", 0), ("O'BRIEN", 1), ("' OR '1'='1", 0), (None, 0)])
def test_a_segment_is_a_value_and_never_part_of_the_statement(spark, segment, found):
    root = new_run_dir(spark, "segments")
    day = datetime.date(1996, 5, 5)
    spark.createDataFrame([(1, 1, day, 10.0), (2, 2, day, None), (3, 3, day, 5.0), (4, 1, None, 5.0), (5, 1, datetime.date(1997, 1, 1), 5.0)],
                          "o_orderkey long, o_custkey long, o_orderdate date, o_totalprice double").write.parquet(f"{root}/orders.parquet")
    spark.createDataFrame([(1, "BUILDING", 7), (2, "O'BRIEN", None), (3, None, 7)],
                          "c_custkey long, c_mktsegment string, c_nationkey int").write.parquet(f"{root}/customer.parquet")
    spark.createDataFrame([(7, "PERU")], "n_nationkey int, n_name string").write.parquet(f"{root}/nation.parquet")
    report = segment_report.segment_period_report(spark, root, segment_report.store_orders(spark, root), segment, datetime.date(1996, 1, 1), datetime.date(1996, 12, 31))
    assert report.agg(F.coalesce(F.sum("n_orders"), F.lit(0))).first()[0] == found
    assert "PartitionFilters: [isnotnull(order_month" in plan(report) or segment is None
