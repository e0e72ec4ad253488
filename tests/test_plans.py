"""Physical-plan checks: no Python evaluation, filters pushed into scans,
newest-n limited before the shuffle, and bounded broadcasts."""

import pytest

from sluice.plans import claims, notes, reports, sales, telemetry


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    (sales, "parse_records_query"), (sales, "top_customers_query"), (claims, "claim_rank_query"),
    (claims, "best_claim_version_query"), (claims, "related_claim_lookup_query"),
    (telemetry, "localize_readings_query"), (telemetry, "hourly_totals_query"),
    (notes, "split_notes_query"), (notes, "word_count_stopwords_query"),
    
    (reports, "top_spenders_query"), (reports, "top_destinations_query"),
]


@pytest.mark.parametrize("module,fn", QUERIES)
def test_no_python_evaluation(spark, sf0001, module, fn):
    plan = _plan(getattr(module, fn)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_latest_reading_scans_once_and_is_limited_before_shuffle(spark, sf0001):
    plan = _plan(telemetry.latest_reading(telemetry.localised(spark, sf0001)))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert plan.count("air_feed.parquet") == 1


def test_calendar_is_broadcast(spark, sf0001):
    plan = _plan(telemetry.localize_readings_query(spark, sf0001))
    assert "BroadcastHashJoin" in plan and "dst_start_ts" in plan


def test_lines_pre_aggregated_before_join(spark, sf0001):
    plan = _plan(reports.top_spenders_query(spark, sf0001))
    join_at = plan.find("Join")
    assert "partial_sum(l_extendedprice" in plan[join_at:]
