"""The nested JSON contexts of claims as one long table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.messages import parse_array
from sluice.plans.claims import CLIENT_CTX_SCHEMA, MEMBER_CTX_SCHEMA, PLAN_CTX_SCHEMA, RELATED_CTX_SCHEMA
from sluice.sources.tables import read_table

#: Per context: its column, schema, code field and component fields.
CONTEXTS = {
    "client": ("client_ctx", CLIENT_CTX_SCHEMA, "contextCode", ["componentiD1"]),
    "related": ("related_ctx", RELATED_CTX_SCHEMA, "relatedClaimReasonCode", ["identifierComponentId1"]),
    "member": ("member_ctx", MEMBER_CTX_SCHEMA, "contextCode", ["component1", "component2", "component3", "component4"]),
    "plan": ("plan_ctx", PLAN_CTX_SCHEMA, "planCategoryCode", ["pharmacyBenefitPlanCode"]),
}


def context_entries(context: str) -> Column:
    """The entries of one context as an array of equal structs; empty unless the column holds an array of objects."""
    column, schema, code, components = CONTEXTS[context]
    entries = parse_array(column, schema)
    none = F.lit(None).cast("string")

    def entry(e: Column, at: Column) -> Column:
        parts = [e[components[i]] if i < len(components) else none for i in range(4)]
        return F.struct(F.lit(context).alias("context"), (at + 1).alias("position"), e[code].alias("code"),
                        *[p.alias(f"component{i + 1}") for i, p in enumerate(parts)])

    objects = ~F.exists(entries, lambda e: e.isNull())
    return F.when(objects, F.transform(entries, entry)).otherwise(F.array())


def claim_context_entries(claims: DataFrame) -> DataFrame:
    """One row per entry of any context of any claims row."""
    every = F.concat(*[context_entries(c) for c in CONTEXTS])
    return claims.select("claim_id", "claim_seq", "received_at", F.inline(every))


def claim_context_entries_query(spark: SparkSession, root: str) -> DataFrame:
    return claim_context_entries(read_table(spark, root, "claims", parallel=True))


def _entries_sql(context: str) -> str:
    column, _, code, components = CONTEXTS[context]
    parts = ", ".join(f"json_extract_string(e, '$.{components[i]}')" if i < len(components) else "NULL" for i in range(4))
    return f"""SELECT claim_id, claim_seq, received_at, '{context}' AS context, CAST(i AS INTEGER) AS position, json_extract_string(e, '$.{code}') AS code, {parts}
FROM (SELECT claim_id, claim_seq, received_at, unnest(es) AS e, generate_subscripts(es, 1) AS i
      FROM (SELECT *, CAST(CASE WHEN json_valid({column}) AND json_type({column}) = 'ARRAY' THEN {column} END AS JSON[]) AS es FROM claims))"""


CLAIM_CONTEXT_ENTRIES_SQL = ("SELECT * FROM (" + "\nUNION ALL\n".join(map(_entries_sql, CONTEXTS))
                             + ") t(claim_id, claim_seq, received_at, context, position, code, component1, component2, component3, component4)")
