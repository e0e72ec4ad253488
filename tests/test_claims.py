import pytest

from sluice.plans import claims
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("claim_rank_query", "CLAIM_RANK_SQL"),
    ("client_code_query", "CLIENT_CODE_SQL"),
    ("related_claim_query", "RELATED_CLAIM_SQL"),
    ("member_details_query", "MEMBER_DETAILS_SQL"),
    ("benefit_plans_query", "BENEFIT_PLANS_SQL"),
    ("qualified_ids_query", "QUALIFIED_IDS_SQL"),
    ("best_claim_version_query", "BEST_CLAIM_VERSION_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_claims_match_sql(spark, sf001, fn, sql):
    got = getattr(claims, fn)(spark, sf001)
    assert_same(got, duckdb_result(sf001, getattr(claims, sql)))


SCHEMA = ("claim_id bigint, claim_status string, claim_seq string, client_ctx string, related_ctx string, "
          "member_ctx string, plan_ctx string, prov_ctx_code string, pharmacy_id string, prod_code string, "
          "product_id string, received_at timestamp")


def _row(cid, status, seq, client=None, related=None, member=None, plan=None, prov=None, prod=None):
    import datetime
    return (cid, status, seq, client, related, member, plan, prov, "PH1", prod, "12345678901",
            datetime.datetime(2026, 3, 1, 12, 0))


def test_rank_edge_values(spark):
    rows = [_row(1, "P", "001"), _row(1, "X", " 2"), _row(1, "p", "001"), _row(1, " P", "001"),
            _row(1, "C", "1e1"), _row(1, "Z", "A1"), _row(1, "R", "001"), _row(1, None, "001"),
            _row(1, "P", ""), _row(1, "P", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = [r["rank"] for r in claims.rank_rows(df).collect()]
    assert got == [9991.0, 9982.0, 0.0, 0.0, 9901.0, 10002.0, 0.0, 0.0, 10001.0, 10001.0]


def test_context_extraction_last_match_and_defaults(spark):
    client = '[{"contextCode":"CAMMCLNT","componentiD1":"A"},{"contextCode":"cammclnt","componentiD1":"B"},' \
             '{"contextCode":"CAMMCLNT","componentiD1":"C"}]'
    related = '[{"relatedClaimReasonCode":"HIM","identifierComponentId1":"7"},' \
              '{"relatedClaimReasonCode":"synch","identifierComponentId1":"8"}]'
    member = '[{"contextCode":"cagm","component1":"c1","component2":"a1","component3":"g1"},' \
             '{"contextCode":"Ent_Prsn","component1":"P9"},{"component1":"skip"}]'
    plan = '[{"planCategoryCode":"FINAL","pharmacyBenefitPlanCode":"F1"},' \
           '{"planCategoryCode":"mbr","pharmacyBenefitPlanCode":"M0"},' \
           '{"planCategoryCode":"FINAL","pharmacyBenefitPlanCode":"F2"}]'
    rows = [_row(1, "P", "1", client, related, member, plan, "NCPDP", "ndc"),
            _row(2, "P", "1", "", "not json", None, "[]", "ncpdp", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = {r.claim_id: r for r in claims.normalise(df).collect()}
    a, b = out[1], out[2]
    assert a.client_code == "C"
    assert (a.related_claim_id, a.related_reason) == ("7", "HIM")
    assert (a.carrier_id, a.account_id, a.group_id, a.member_id) == ("c1", "a1", "g1", None)
    assert a.enterprise_person_id == "P9" and a.enterprise_member_id is None
    assert (a.member_plan, a.group_plan, a.final_plan) == (None, None, "F2")
    assert (a.pharmacy_id, a.ndc) == ("PH1", "12345678901")
    assert b.client_code is None and b.related_claim_id is None
    assert (b.carrier_id, b.account_id, b.group_id, b.member_id) == ("0", "0", "0", "0")
    assert (b.pharmacy_id, b.ndc) == ("0", "0")


def test_normalisation_collapses_exact_repeats(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/claims.parquet")
    out = claims.claim_normalisation_query(spark, sf001)
    assert out.count() == raw.distinct().count()


def test_related_lookup_matches_brute_force(spark, sf001):
    got = claims.related_claim_lookup_query(spark, sf001).toPandas()
    rel = claims.related_claim_query(spark, sf001).toPandas()
    best = claims.best_claim_version_query(spark, sf001).toPandas()
    ids = set(best.claim_id)
    expected = sum(1 for v in rel.related_claim_id if v is not None and v.isdigit() and int(v) in ids)
    assert len(got) == expected
    assert (got.gap_days >= 0).all()
