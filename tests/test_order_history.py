import datetime

import pytest

from sluice.plans import order_history as oh
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("shipping_delays_query", "SHIPPING_DELAYS_SQL"),
    ("trade_lanes_query", "TRADE_LANES_SQL"),
    ("customer_retention_query", "CUSTOMER_RETENTION_SQL"),
    ("customer_standing_query", "CUSTOMER_STANDING_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_reports_match_sql(spark, sf001, fn, sql):
    assert_same(getattr(oh, fn)(spark, sf001), duckdb_result(sf001, getattr(oh, sql)))


def orders(spark, rows):
    """Rows of (order, customer, date, priority)."""
    day = lambda d: d and datetime.datetime.fromisoformat(d)
    return spark.createDataFrame([(o, c, day(d), p) for o, c, d, p in rows],
                                 "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz, o_orderpriority string")


def test_retention_fills_years_without_orders(spark):
    got = oh.customer_retention(orders(spark, [
        (1, 1, "2020-01-05", None), (2, 1, "2020-12-31", None), (3, 2, "2020-06-01", None), (4, 1, "2021-03-01", None),
        (5, 3, "2021-03-01", None), (6, 3, "2024-03-01", None), (7, None, "2026-01-01", None), (8, 2, None, None)]))
    assert [tuple(r) for r in got.orderBy("order_year").collect()] == [
        (2020, 2, 0, 2, 0, 0), (2021, 2, 1, 1, 1, 1), (2022, 0, 0, 0, 2, 2), (2023, 0, 0, 0, 0, 0), (2024, 1, 0, 1, 0, 0)]
    assert oh.customer_retention(orders(spark, [])).count() == 0


def test_standing_shares_places_and_counts_full_years(spark):
    people = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A"), (4, "A"), (5, None), (6, None)], "c_custkey long, c_mktsegment string")
    got = oh.customer_standing(people, orders(spark, [
        (1, 1, "2020-02-29", None), (2, 1, None, None), (3, 2, "2020-02-28", None), (4, 3, None, None), (5, 5, "2021-02-28", None)]))
    day = datetime.date
    assert [tuple(r) for r in got.orderBy("c_custkey").collect()] == [
        (1, "A", 2, day(2020, 2, 29), day(2020, 2, 29), 0, 365, 1, 1), (2, "A", 1, day(2020, 2, 28), day(2020, 2, 28), 1, 366, 2, 2),
        (3, "A", 1, None, None, None, None, 2, 2), (4, "A", 0, None, None, None, None, 4, 3),
        (5, None, 1, day(2021, 2, 28), day(2021, 2, 28), 0, 0, 1, 1), (6, None, 0, None, None, None, None, 2, 2)]


def test_delays_of_open_undated_and_early_lines(spark):
    day = lambda d: d and datetime.datetime.fromisoformat(d)
    lines = spark.createDataFrame([(o, day(d)) for o, d in [
        (1, "2020-01-17T01:00"), (1, "2020-01-16"), (1, None), (2, "2020-04-01"), (3, "2020-05-01"), (9, "2020-05-01")]],
        "l_orderkey long, l_shipdate timestamp_ntz")
    got = oh.shipping_delays(lines, orders(spark, [
        (1, 1, "2020-01-01T23:00", "1-urgent"), (2, 1, "2020-04-03", "5-LOW"), (3, 1, None, "4-NOT SPECIFIED")]))
    assert sorted(map(tuple, got.collect()), key=str) == [
        (2020, 1, "Urgent", 3, 1, 1, 15.5, 16), (2020, 2, "Normal", 1, 0, 0, -2.0, -2), (None, None, "Unknown", 1, 0, 0, None, None)]
