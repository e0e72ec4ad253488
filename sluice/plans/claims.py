"""Pharmacy claim normalisation.

Each claim row carries four JSON-array context columns. Every value is pulled
out with an exact parse against a fixed schema and array higher-order functions,
so the whole normalisation is one projection inside whole-stage codegen: no
Python per row and no shuffle except where rows of different claims meet
(``best_claim_version`` and ``related_claim_lookup``).

Where several context entries match, the last one in array order wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.messages import parse_array
from sluice.functions.text import parse_scientific
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

# Fixed schemas of the four context arrays.
CLIENT_CTX_SCHEMA = "array<struct<contextCode:string,componentiD1:string>>"
RELATED_CTX_SCHEMA = "array<struct<relatedClaimReasonCode:string,identifierComponentId1:string>>"
MEMBER_CTX_SCHEMA = ("array<struct<contextCode:string,component1:string,component2:string,"
                     "component3:string,component4:string>>")
PLAN_CTX_SCHEMA = "array<struct<planCategoryCode:string,pharmacyBenefitPlanCode:string>>"

# Context and reason codes the extraction looks for.
CLIENT_CONTEXT_CODE = "CAMMCLNT"
RELATED_REASONS = ("SYNCH", "HIM", "SVC")
MEMBER_CONTEXT = "CAGM"
ENTERPRISE_MEMBER = "ENT_MBR"
ENTERPRISE_PERSON = "ENT_PRSN"
PLAN_CATEGORIES = {"member_plan": "MBR", "group_plan": "GRP", "final_plan": "FINAL"}
PHARMACY_QUALIFIER = "NCPDP"
PRODUCT_QUALIFIER = "NDC"

KEY_COLUMNS = ("claim_id", "claim_seq")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def last_match(arr: Column, predicate) -> Column:
    """The last element of ``arr`` satisfying ``predicate``, or NULL."""
    return F.try_element_at(F.filter(arr, predicate), F.lit(-1))


def claim_rank(status="claim_status", seq="claim_seq") -> Column:
    """(1000 - seq) * 10, plus 1 for status P or C, plus 2 for X or Z; 0 otherwise.

    Statuses compare exactly (no trimming or case folding); an unreadable seq
    counts as 0.
    """
    s = F.coalesce(parse_scientific(seq), F.lit(0.0))
    base = (F.lit(1000.0) - s) * F.lit(10.0)
    st = _col(status)
    return (F.when(st.isin("P", "C"), base + F.lit(1.0))
            .when(st.isin("X", "Z"), base + F.lit(2.0))
            .otherwise(F.lit(0.0)))


def client_code(ctx="client_ctx", code: str = CLIENT_CONTEXT_CODE) -> Column:
    arr = parse_array(ctx, CLIENT_CTX_SCHEMA)
    return last_match(arr, lambda e: e["contextCode"] == F.lit(code))["componentiD1"]


def related_claim(ctx="related_ctx", reasons=RELATED_REASONS) -> Column:
    """Struct (related_claim_id, related_reason) of the last matching entry."""
    arr = parse_array(ctx, RELATED_CTX_SCHEMA)
    hit = last_match(arr, lambda e: e["relatedClaimReasonCode"].isin(*reasons))
    return F.struct(hit["identifierComponentId1"].alias("related_claim_id"),
                    hit["relatedClaimReasonCode"].alias("related_reason"))


def member_details(ctx="member_ctx") -> Column:
    """Struct of carrier, account, group and member ids (CAGM, all '0' when no
    such entry) and the enterprise member and person ids. Codes ignore case."""
    arr = parse_array(ctx, MEMBER_CTX_SCHEMA)

    def entry(code):
        return last_match(arr, lambda e: F.upper(e["contextCode"]) == F.lit(code))

    cagm = entry(MEMBER_CONTEXT)
    found = cagm.isNotNull()

    def part(name):
        return F.when(found, cagm[name]).otherwise(F.lit("0"))

    return F.struct(
        part("component1").alias("carrier_id"),
        part("component2").alias("account_id"),
        part("component3").alias("group_id"),
        part("component4").alias("member_id"),
        entry(ENTERPRISE_MEMBER)["component1"].alias("enterprise_member_id"),
        entry(ENTERPRISE_PERSON)["component1"].alias("enterprise_person_id"),
    )


def benefit_plans(ctx="plan_ctx", categories=None) -> Column:
    """Struct of plan codes per category; category codes are case-sensitive."""
    arr = parse_array(ctx, PLAN_CTX_SCHEMA)
    cats = categories or PLAN_CATEGORIES

    def plan(code):
        return last_match(arr, lambda e: e["planCategoryCode"] == F.lit(code))["pharmacyBenefitPlanCode"]

    return F.struct(*[plan(code).alias(name) for name, code in cats.items()])


def qualified_id(qualifier, value, expected: str, ignore_case: bool) -> Column:
    """The value when its qualifier matches, else '0' (also for a NULL qualifier)."""
    q = _col(qualifier)
    test = F.upper(q) == F.lit(expected.upper()) if ignore_case else q == F.lit(expected)
    return F.when(test, _col(value)).otherwise(F.lit("0"))


def utc_day(ts) -> Column:
    """Day number since 1970-01-01 of an instant, in UTC, whatever the session zone."""
    return F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("bigint")


# ------------------------------------------------------------ transforms

def with_rank(claims: DataFrame) -> DataFrame:
    return claims.withColumn("rank", claim_rank())


def rank_rows(claims: DataFrame) -> DataFrame:
    return claims.select(*KEY_COLUMNS, "claim_status", claim_rank().alias("rank"))


def client_rows(claims: DataFrame) -> DataFrame:
    return claims.select(*KEY_COLUMNS, client_code().alias("client_code"))


def related_rows(claims: DataFrame) -> DataFrame:
    return claims.select(*KEY_COLUMNS, related_claim().alias("r")).select(*KEY_COLUMNS, "r.*")


def member_rows(claims: DataFrame) -> DataFrame:
    return claims.select(*KEY_COLUMNS, member_details().alias("m")).select(*KEY_COLUMNS, "m.*")


def plan_rows(claims: DataFrame) -> DataFrame:
    return claims.select(*KEY_COLUMNS, benefit_plans().alias("p")).select(*KEY_COLUMNS, "p.*")


def qualified_rows(claims: DataFrame) -> DataFrame:
    return claims.select(
        *KEY_COLUMNS,
        qualified_id("prov_ctx_code", "pharmacy_id", PHARMACY_QUALIFIER, ignore_case=False).alias("pharmacy_id"),
        qualified_id("prod_code", "product_id", PRODUCT_QUALIFIER, ignore_case=True).alias("ndc"))


def normalise(claims: DataFrame) -> DataFrame:
    """One row per distinct claim row with every extracted value."""
    return claims.distinct().select(
        "claim_id", "claim_seq", "claim_status", "received_at",
        claim_rank().alias("rank"),
        client_code().alias("client_code"),
        related_claim().alias("r"),
        member_details().alias("m"),
        benefit_plans().alias("p"),
        qualified_id("prov_ctx_code", "pharmacy_id", PHARMACY_QUALIFIER, ignore_case=False).alias("pharmacy_id"),
        qualified_id("prod_code", "product_id", PRODUCT_QUALIFIER, ignore_case=True).alias("ndc"),
    ).select("claim_id", "claim_seq", "claim_status", "received_at", "rank", "client_code",
             "r.*", "m.*", "p.*", "pharmacy_id", "ndc")


def best_version(claims: DataFrame) -> DataFrame:
    """One row per claim_id: greatest rank, then later received_at, greater
    claim_seq, greater claim_status; NULLs lowest.

    ``max_by`` over a struct key is a partial aggregate per task, so even a
    claim with very many versions is combined before the shuffle.
    """
    row = F.struct("claim_id", "claim_seq", "claim_status", "received_at", claim_rank().alias("rank"))
    key = F.struct(claim_rank(), F.col("received_at"), F.col("claim_seq"), F.col("claim_status"))
    return claims.groupBy("claim_id").agg(F.max_by(row, key).alias("b")).select("b.*")


def related_lookup(claims: DataFrame) -> DataFrame:
    """Each claim row joined to the best version of the claim it relates to."""
    rel = claims.select(*KEY_COLUMNS, related_claim().alias("r"), "received_at") \
        .select(*KEY_COLUMNS, "r.*", "received_at") \
        .withColumn("related_key", F.col("related_claim_id").try_cast("bigint")) \
        .where(F.col("related_key").isNotNull())
    best = best_version(claims).select(
        F.col("claim_id").alias("related_key"),
        F.col("claim_status").alias("related_status"),
        F.col("received_at").alias("related_received_at"))
    gap = F.abs(utc_day("received_at") - utc_day("related_received_at")).cast("int")
    return rel.join(best, "related_key", "inner").select(
        "claim_id", "claim_seq", "related_claim_id", "related_reason", "related_status",
        gap.alias("gap_days"))


# ---------------------------------------------------------------- jobs

def _claims(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "claims")


def claim_normalisation_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Normalise the claims and write them as one Parquet table."""
    out = out_dir or new_run_dir(spark, "claim_normalisation")
    normalise(_claims(spark, root)).write.mode("errorifexists").parquet(f"{out}/table")
    return spark.read.parquet(f"{out}/table")


def claim_normalisation_query(spark: SparkSession, root: str) -> DataFrame:
    return claim_normalisation_job(spark, root)


def claim_rank_query(spark: SparkSession, root: str) -> DataFrame:
    return rank_rows(_claims(spark, root))


def client_code_query(spark: SparkSession, root: str) -> DataFrame:
    return client_rows(_claims(spark, root))


def related_claim_query(spark: SparkSession, root: str) -> DataFrame:
    return related_rows(_claims(spark, root))


def member_details_query(spark: SparkSession, root: str) -> DataFrame:
    return member_rows(_claims(spark, root))


def benefit_plans_query(spark: SparkSession, root: str) -> DataFrame:
    return plan_rows(_claims(spark, root))


def qualified_ids_query(spark: SparkSession, root: str) -> DataFrame:
    return qualified_rows(_claims(spark, root))


def best_claim_version_query(spark: SparkSession, root: str) -> DataFrame:
    return best_version(_claims(spark, root))


def related_claim_lookup_query(spark: SparkSession, root: str) -> DataFrame:
    return related_lookup(_claims(spark, root))


# ------------------------------ the same results in SQL (DuckDB), for tests

_CTX = r"""
ctx AS (
  SELECT *,
    CASE WHEN json_valid(client_ctx) AND json_type(client_ctx) = 'ARRAY'
         THEN from_json(client_ctx, '[{"contextCode":"VARCHAR","componentiD1":"VARCHAR"}]') END AS c_arr,
    CASE WHEN json_valid(related_ctx) AND json_type(related_ctx) = 'ARRAY'
         THEN from_json(related_ctx, '[{"relatedClaimReasonCode":"VARCHAR","identifierComponentId1":"VARCHAR"}]') END AS r_arr,
    CASE WHEN json_valid(member_ctx) AND json_type(member_ctx) = 'ARRAY'
         THEN from_json(member_ctx, '[{"contextCode":"VARCHAR","component1":"VARCHAR","component2":"VARCHAR","component3":"VARCHAR","component4":"VARCHAR"}]') END AS m_arr,
    CASE WHEN json_valid(plan_ctx) AND json_type(plan_ctx) = 'ARRAY'
         THEN from_json(plan_ctx, '[{"planCategoryCode":"VARCHAR","pharmacyBenefitPlanCode":"VARCHAR"}]') END AS p_arr,
    CASE WHEN claim_status IN ('P', 'C') THEN (1000 - s) * 10 + 1
         WHEN claim_status IN ('X', 'Z') THEN (1000 - s) * 10 + 2
         ELSE 0 END::DOUBLE AS rank
  FROM (SELECT *, CASE WHEN regexp_full_match(trim(claim_seq), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                       THEN CAST(trim(claim_seq) AS DOUBLE) ELSE 0 END AS s FROM claims)
)
"""

CLAIM_RANK_SQL = "WITH " + _CTX + "SELECT claim_id, claim_seq, claim_status, rank FROM ctx"

CLIENT_CODE_SQL = "WITH " + _CTX + """
SELECT claim_id, claim_seq, list_filter(c_arr, lambda e: e.contextCode = 'CAMMCLNT')[-1].componentiD1 AS client_code
FROM ctx"""

RELATED_CLAIM_SQL = "WITH " + _CTX + """
SELECT claim_id, claim_seq, m.identifierComponentId1 AS related_claim_id, m.relatedClaimReasonCode AS related_reason
FROM (SELECT *, list_filter(r_arr, lambda e: e.relatedClaimReasonCode IN ('SYNCH', 'HIM', 'SVC'))[-1] AS m FROM ctx)"""

MEMBER_DETAILS_SQL = "WITH " + _CTX + """
SELECT claim_id, claim_seq,
  CASE WHEN g IS NULL THEN '0' ELSE g.component1 END AS carrier_id,
  CASE WHEN g IS NULL THEN '0' ELSE g.component2 END AS account_id,
  CASE WHEN g IS NULL THEN '0' ELSE g.component3 END AS group_id,
  CASE WHEN g IS NULL THEN '0' ELSE g.component4 END AS member_id,
  em.component1 AS enterprise_member_id, ep.component1 AS enterprise_person_id
FROM (SELECT *, list_filter(m_arr, lambda e: upper(e.contextCode) = 'CAGM')[-1] AS g,
                list_filter(m_arr, lambda e: upper(e.contextCode) = 'ENT_MBR')[-1] AS em,
                list_filter(m_arr, lambda e: upper(e.contextCode) = 'ENT_PRSN')[-1] AS ep FROM ctx)"""

BENEFIT_PLANS_SQL = "WITH " + _CTX + """
SELECT claim_id, claim_seq,
  list_filter(p_arr, lambda e: e.planCategoryCode = 'MBR')[-1].pharmacyBenefitPlanCode AS member_plan,
  list_filter(p_arr, lambda e: e.planCategoryCode = 'GRP')[-1].pharmacyBenefitPlanCode AS group_plan,
  list_filter(p_arr, lambda e: e.planCategoryCode = 'FINAL')[-1].pharmacyBenefitPlanCode AS final_plan
FROM ctx"""

QUALIFIED_IDS_SQL = """
SELECT claim_id, claim_seq,
  CASE WHEN prov_ctx_code = 'NCPDP' THEN pharmacy_id ELSE '0' END AS pharmacy_id,
  CASE WHEN upper(prod_code) = 'NDC' THEN product_id ELSE '0' END AS ndc
FROM claims"""

BEST_CLAIM_VERSION_SQL = "WITH " + _CTX + """
SELECT claim_id, claim_seq, claim_status, received_at, rank FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY rank DESC, received_at DESC NULLS LAST,
                               claim_seq DESC NULLS LAST, claim_status DESC NULLS LAST) AS rn
  FROM ctx) WHERE rn = 1"""

CLAIM_NORMALISATION_SQL = "WITH " + _CTX.replace("FROM claims)", "FROM (SELECT DISTINCT * FROM claims))") + """
SELECT claim_id, claim_seq, claim_status, received_at, rank,
  list_filter(c_arr, lambda e: e.contextCode = 'CAMMCLNT')[-1].componentiD1 AS client_code,
  r.identifierComponentId1 AS related_claim_id, r.relatedClaimReasonCode AS related_reason,
  CASE WHEN g IS NULL THEN '0' ELSE g.component1 END AS carrier_id,
  CASE WHEN g IS NULL THEN '0' ELSE g.component2 END AS account_id,
  CASE WHEN g IS NULL THEN '0' ELSE g.component3 END AS group_id,
  CASE WHEN g IS NULL THEN '0' ELSE g.component4 END AS member_id,
  em.component1 AS enterprise_member_id, ep.component1 AS enterprise_person_id,
  list_filter(p_arr, lambda e: e.planCategoryCode = 'MBR')[-1].pharmacyBenefitPlanCode AS member_plan,
  list_filter(p_arr, lambda e: e.planCategoryCode = 'GRP')[-1].pharmacyBenefitPlanCode AS group_plan,
  list_filter(p_arr, lambda e: e.planCategoryCode = 'FINAL')[-1].pharmacyBenefitPlanCode AS final_plan,
  CASE WHEN prov_ctx_code = 'NCPDP' THEN pharmacy_id ELSE '0' END AS pharmacy_id,
  CASE WHEN upper(prod_code) = 'NDC' THEN product_id ELSE '0' END AS ndc
FROM (SELECT *, list_filter(r_arr, lambda e: e.relatedClaimReasonCode IN ('SYNCH', 'HIM', 'SVC'))[-1] AS r,
                list_filter(m_arr, lambda e: upper(e.contextCode) = 'CAGM')[-1] AS g,
                list_filter(m_arr, lambda e: upper(e.contextCode) = 'ENT_MBR')[-1] AS em,
                list_filter(m_arr, lambda e: upper(e.contextCode) = 'ENT_PRSN')[-1] AS ep FROM ctx)"""

RELATED_CLAIM_LOOKUP_SQL = "WITH " + _CTX + """,
best AS (
  SELECT claim_id, claim_status, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY rank DESC, received_at DESC NULLS LAST,
                                 claim_seq DESC NULLS LAST, claim_status DESC NULLS LAST) AS rn FROM ctx)
  WHERE rn = 1
),
rel AS (
  SELECT claim_id, claim_seq, received_at, r.identifierComponentId1 AS related_claim_id,
         r.relatedClaimReasonCode AS related_reason
  FROM (SELECT *, list_filter(r_arr, lambda e: e.relatedClaimReasonCode IN ('SYNCH', 'HIM', 'SVC'))[-1] AS r
        FROM ctx)
)
SELECT rel.claim_id, rel.claim_seq, rel.related_claim_id, rel.related_reason, b.claim_status AS related_status,
       CAST(abs(date_diff('day', CAST(timezone('UTC', rel.received_at) AS DATE), CAST(timezone('UTC', b.received_at) AS DATE))) AS INTEGER) AS gap_days
FROM rel JOIN best b ON TRY_CAST(rel.related_claim_id AS BIGINT) = b.claim_id"""
