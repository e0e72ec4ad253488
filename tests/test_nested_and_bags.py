import datetime
from collections import Counter

import pytest
from pyspark.sql import Observation

from sluice.functions.dates import parse_mixed
from sluice.functions.nested import flatten
from sluice.operators import compare
from sluice.plans import claim_contexts
from tests.oracle import assert_same, duckdb_result


def test_claims_of_three_levels_become_flat_columns(spark):
    claim = (7, ("P1", ("C", [("R1", [("x", 1)]), ("R2", [])])), "taken", [[("n", 5)]], {"k": "v"})
    df = spark.createDataFrame([claim, (8, None, None, None, None)],
                               "id int, member struct<plan:string,group:struct<code:string,related:array<struct<reason:string,parts:array<struct<a:string,b:int>>>>>>, "
                               "member_plan string, pairs array<array<struct<a:string,b:int>>>, notes map<string,string>")
    flat = flatten(df)
    assert flat.columns == ["id", "member_plan_1", "member_group_code", "member_group_related_reason", "member_group_related_parts_a",
                            "member_group_related_parts_b", "member_plan", "pairs_a", "pairs_b", "notes"]
    first, second = flat.orderBy("id").collect()
    assert tuple(first) == (7, "P1", "C", ["R1", "R2"], [["x"], []], [[1], []], "taken", [["n"]], [[5]], {"k": "v"})
    assert tuple(second) == (8, *[None] * 9)


def test_context_entries_match_sql(spark, sf001):
    assert_same(claim_contexts.claim_context_entries_query(spark, sf001), duckdb_result(sf001, claim_contexts.CLAIM_CONTEXT_ENTRIES_SQL))


def test_a_broken_context_gives_no_row_and_leaves_the_others(spark):
    good = '[{"contextCode":" cagm","component2":"x"},{}]'
    rows = [(i, bad, None, good, "[]") for i, bad in enumerate([None, "", "[]", "{}", "[1]", '[{"contextCode":"A"},null]', '[{"contextCode":"A"}', "text"])]
    claims = spark.createDataFrame([(*r, "1", None) for r in rows], "claim_id long, client_ctx string, related_ctx string, member_ctx string, plan_ctx string, "
                                                                   "claim_seq string, received_at timestamp")
    got = sorted(tuple(r)[0:1] + tuple(r)[3:7] for r in claim_contexts.claim_context_entries(claims).select(
        "claim_id", "claim_seq", "received_at", "context", "position", "code", "component2").collect())
    assert got == [(i, "member", p, *v) for i in range(8) for p, v in ((1, (" cagm", "x")), (2, (None, None)))]


BAG_A = [(1, "a"), (1, "a"), (1, "a"), (None, "a"), (None, None), (None, None), (2, ""), (3, None)]
BAG_B = [(1, "a"), (None, None), (None, None), (None, None), (2, None), (4, "b"), (4, "b")]


def test_bags_of_rows_agree_with_counters(spark):
    a, b = (spark.createDataFrame(rows, "k int, v string") for rows in (BAG_A, BAG_B))
    counts = compare.bag_counts(a, b)
    left, right = Counter(BAG_A), Counter(BAG_B)
    assert {(r.k, r.v): (r.n_original, r.n_copy) for r in counts.collect()} == {k: (left[k], right[k]) for k in left | right}
    assert Counter(map(tuple, compare.common_rows(counts).collect())) == left & right
    assert Counter(map(tuple, compare.left_over_rows(counts).collect())) == left - right
    assert compare.bag_counts(a, a).where("n_original <> n_copy").count() == 0


def test_texts_of_several_formats(spark):
    formats = ("yyyy-MM-dd HH:mm:ss.SSS", "MM-dd-yyyy", "HH:mm:ss.SSS")
    day, zero = datetime.datetime, datetime.datetime(1970, 1, 1)
    cases = {"2024-02-29 23:59:59.001": (formats[0], day(2024, 2, 29, 23, 59, 59, 1000)), "2023-02-29 00:00:00.000": (formats[0], None),
             "12-31-1999": (formats[1], day(1999, 12, 31)), "13-01-1999": (formats[1], None), "01:02:03.400": (formats[2], zero.replace(hour=1, minute=2, second=3, microsecond=400000)),
             "25:00:00.000": (formats[2], None), "1211": (None, None), "12-31-1999 ": (None, None), "12-31-1999\n": (None, None), "": (None, None), None: (None, None)}
    seen = Observation("counts")
    parsed = parse_mixed(spark.createDataFrame([(t,) for t in cases], "t string"), "t", formats)
    assert {r.t: (r.format, r.parsed) for r in parsed.observe(seen, compare.F.count("*").alias("rows")).collect()} == cases
    assert seen.get["rows"] == len(cases)


def test_readable_and_unreadable_texts_are_counted_per_format(spark):
    pytest.importorskip("py4j")
    parsed = parse_mixed(spark.createDataFrame([("12-31-1999",), ("13-31-1999",), ("01-01-2000",), ("x",)], "t string"), "t", ("MM-dd-yyyy", "yyyy"))
    parsed.collect()
    row = parsed._jdf.queryExecution().observedMetrics().apply("date_texts")
    assert [list(map(int, str(row.getSeq(i).mkString(",")).split(","))) for i in (0, 1)] == [[2, 0], [1, 0]] and row.getLong(2) == 1
