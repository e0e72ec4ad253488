import random

from pyspark.sql import functions as F

from sluice.llm import toxicity


def make(spark, n, seed=4):
    """Invented words stand in for insults, some with endings, some disguised."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randrange(2, 8))) for _ in range(rng.randrange(20, 120))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(["you", "the"]) + " " + rng.choice(["grobnik", "grobn1k", "Wexo" + rng.choice("abcde") + "!", "zzurp"]))
        rows.append((i, " ".join(words), toxic))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_held_out_accuracy(spark):
    rows = make(spark, 1500)
    docs = rows.select("doc_id", "text", F.lit("x").alias("features"), F.lit(1).alias("score"))
    model = toxicity.train(docs, rows.select("doc_id", "toxic"), ~toxicity.held_out())
    assert {"grobnik", "zzurp", "wexo*"} <= set(model.lexicon)
    got = model.score(docs).join(rows.select("doc_id", "toxic"), "doc_id").where(toxicity.held_out()).collect()
    right = sum((r.score >= toxicity.TOXIC_FROM) == bool(r.toxic) for r in got)
    assert len(got) > 300 and right / len(got) > 0.98 and all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "grobnik " * 5000)], "doc_id long, text string")
    assert sorted(r.score >= toxicity.TOXIC_FROM for r in model.score(odd).collect()) == [False, False, False, True]
    assert model.score(odd.limit(0)).count() == 0


def test_without_both_labels(spark):
    rows = make(spark, 20)
    model = toxicity.train(rows, rows.withColumn("toxic", F.lit(0)))
    assert {r.score for r in model.score(rows).collect()} == {0.0}
