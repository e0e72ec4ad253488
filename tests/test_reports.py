import pytest

from sluice.plans import reports
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("top_destinations_query", "TOP_DESTINATIONS_SQL"),
    ("top_air_destinations_query", "TOP_AIR_DESTINATIONS_SQL"),
    ("frequent_customers_query", "FREQUENT_CUSTOMERS_SQL"),
    ("top_spenders_query", "TOP_SPENDERS_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_reports_match_sql(spark, sf001, fn, sql):
    assert_same(getattr(reports, fn)(spark, sf001), duckdb_result(sf001, getattr(reports, sql)))


def test_frequent_customers_files_are_ordered(spark, sf001):
    import pandas as pd
    out = reports.frequent_customers_query(spark, sf001)
    frames = [pd.read_json(f, lines=True) for f in sorted(out.inputFiles())]
    rows = pd.concat([f for f in frames if len(f)])
    keys = list(zip(rows.order_count, rows.customer_id))
    assert keys == sorted(keys) and len(keys) == out.count()
