"""Find secrets in every version of every text, scanning each content once per rule version.

Contents are addressed by their SHA-256 (a blob). A ledger folder remembers which pairs
of blob and rule version were scanned and what was found. A run scans only the pairs that
the ledger lacks, and joins all findings back to every row that holds the blob. Editing a
rule changes its version, so that only this rule runs again over old contents.

The ledger only grows: findings are appended first and the scanned pairs after them, so a
run that breaks off is repeated and its doubled findings are read once.

Positions are code points, the end exclusive. Defined cases: a null text is an empty one
and has no findings; repeated rows each get the findings of their text; an empty table
gives an empty result; other columns pass through, those named like the results are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.session import new_run_dir
from sluice.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches, left to right without overlap, count if ``group`` has ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}-{sha256(repr((self.pattern, self.group, self.least)).encode()).hexdigest()[:12]}"


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
    Rule("key_block", "-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\\s+[A-Za-z0-9+/=]{24,})*"),
)
BASE_KINDS = ("assign", "access", "hex")
MASK = "[SECRET]"


def _matches(rule: Rule) -> Column:
    """Array of (kind_no, rule_version, n, gap, held, valid) for the matches of a rule: the
    number of the match, the characters before it since the last one, and its own."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(F.regexp_extract_all("text", pattern, F.lit(0)).alias("whole"),
                         F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("part"),
                         F.split("text", rule.pattern, -1).alias("gaps"))
    found = F.transform(found, lambda m, n: F.struct(
        F.lit(rule.version).alias("rule_version"), n.alias("n"), F.length(m["gaps"]).alias("gap"),
        F.length(m["whole"]).alias("held"), (F.length(m["part"]) >= rule.least).alias("valid")))
    # The text after the last match is a gap without a match.
    found = F.filter(found, lambda m: m["held"].isNotNull())
    return F.when(F.array_contains("rules", rule.version), found).otherwise(F.array().cast(
        "array<struct<rule_version:string,n:int,gap:int,held:int,valid:boolean>>"))


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings (blob, rule_version, start, end) of rows (blob, text, rules), where ``rules``
    lists the rule versions to run."""
    any_rule = F.lit(False)
    for rule in rules:
        any_rule = any_rule | (F.array_contains("rules", rule.version) & F.col("text").rlike(rule.pattern))
    found = blobs.where(any_rule).select("blob", F.explode(F.concat(*map(_matches, rules))).alias("m")).select("blob", "m.*")
    upto = Window.partitionBy("blob", "rule_version").orderBy("n")
    end = F.sum(F.col("gap") + F.col("held")).over(upto)
    return (found.withColumn("end", end.cast("int")).where("valid")
            .select("blob", "rule_version", (F.col("end") - F.col("held")).alias("start"), "end"))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A ledger table; a ledger that was never written to is empty."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    if hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def update_ledger(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what is new in rows of (blob, text); return all findings of ``rules`` in the ledger."""
    spark = texts.sparkSession
    scanned_path, findings_path = f"{ledger}/scanned", f"{ledger}/findings"
    versions = [r.version for r in rules]
    scanned = (_stored(spark, scanned_path, "blob binary, rules array<string>").withColumn("rule", F.explode("rules"))
               .groupBy("blob").agg(F.collect_set("rule").alias("done")))
    every = F.array(*map(F.lit, versions))

    def unseen(blobs: DataFrame) -> DataFrame:
        missing = F.array_except(every, F.coalesce("done", F.array().cast("array<string>")))
        return blobs.join(scanned, "blob", "left").withColumn("rules", missing).drop("done").where(F.size("rules") > 0)

    scan(unseen(texts.dropDuplicates(["blob"])), rules).write.mode("append").parquet(findings_path)
    unseen(texts.select("blob").distinct()).write.mode("append").parquet(scanned_path)
    findings = spark.read.parquet(findings_path).where(F.col("rule_version").isin(versions))
    return findings.distinct()


def with_findings(docs: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                  out: str = "findings") -> DataFrame:
    """``docs`` with the new column ``out``: its spans by start, then by order of the rules, as an array
    of (start, rule_no, kind, end, covered), where ``covered`` is the furthest end of earlier spans."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    addressed = docs.drop(out).withColumn("_blob", F.unhex(F.sha2(text.cast("binary"), 256)))
    found = update_ledger(addressed.select(F.col("_blob").alias("blob"), text.alias("text")), ledger, rules)
    names = docs.sparkSession.createDataFrame([(r.version, i, r.kind) for i, r in enumerate(rules)],
                                              "rule_version string, rule_no int, kind string")
    earlier = Window.partitionBy("blob").orderBy("start", "rule_no").rowsBetween(Window.unboundedPreceding, -1)
    by_blob = (found.join(F.broadcast(names), "rule_version")  # one row per rule
               .withColumn("covered", F.coalesce(F.max("end").over(earlier), F.lit(0)))
               .groupBy(F.col("blob").alias("_blob"))
               .agg(F.sort_array(F.collect_list(F.struct("start", "rule_no", "kind", "end", "covered"))).alias(out)))
    return addressed.join(by_blob, "_blob", "left").drop("_blob").withColumn(
        out, F.coalesce(out, F.array().cast(by_blob.schema[out].dataType)))


def redact(docs: DataFrame, ledger: str, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every span of a secret replaced by ``MASK``; overlapping spans give one mask."""
    found, text = with_findings(docs, ledger, text_col, rules, "_findings"), F.col(text_col)
    parts = F.transform("_findings", lambda f: F.when(
        (f["start"] >= f["covered"]), F.concat(text.substr(f["covered"] + 1, f["start"] - f["covered"]), F.lit(MASK))).otherwise(""))
    rest = text.substr(F.array_max(F.transform("_findings", lambda f: f["end"])) + 1, F.length(text))
    clean = F.when(F.size("_findings") > 0, F.concat(F.array_join(parts, ""), rest)).otherwise(text)
    return found.withColumn(text_col, clean).select(docs.columns)


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def secrets_query(spark: SparkSession, root: str) -> DataFrame:
    """Counts and spans of the secrets in every document, scanned into a new ledger."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = with_findings(docs, new_run_dir(spark, "secret-ledger"))
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint")
    base = F.filter("findings", lambda f: f["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in BASE_KINDS),
                        F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))
