"""Score texts for toxicity with boosted trees over a few dense features.

The lexicon is learned: it holds the words and word stems that occur far more often in
texts labelled toxic than chance allows. Features are the density and strength of its words, how many of
them stand near a second person, and the rates of capitals, punctuation and disguised
words (``1d1ot``). Boosted trees combine them, and an isotonic fit turns their output into
a probability. So that the trees see terms as they come in new texts, each half of the
labelled texts is measured with a lexicon learned from the other; the calibration has texts
of its own.

Labels are read from at most ``MAX_LABELLED`` texts, the first by a hash of their id; the
model then scores every text whole. Language, source and ids never enter a score.

Defined cases: null and empty texts are scored as texts without words; rows without an id
or with a repeated one are each scored; without labels of both kinds the score is 0 for
all; an empty table gives an empty result; columns named like the results are replaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.text_batches import text_slices
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

MAX_LABELLED = 20_000
#: Standard deviations above chance that a term of the lexicon needs.
LEAST_SURPRISE = 5.0
STEMS = (4, 5, 6)
TOXIC_FROM = 0.3
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta vous votre tú ti usted ustedes tus".split())
EDGES = ".,;:!?'\"()[]{}<>#*$%&|…«»„“”-"
#: Digits and signs that stand in for letters.
DISGUISE = str.maketrans("013457@$!", "oieastasi", "*._-")
FEATURES = ("hits", "hit_rate", "distinct_hits", "strength", "near_second_person", "capitals", "exclamations", "punctuation", "disguised", "log_words")


def terms_of(word: str) -> list[str]:
    """The word itself and its stems, which end in a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def plain(word: str) -> str:
    """A lower-case word without the marks around it, and with disguised letters put back."""
    word = word.strip(EDGES)
    return word if word.isalpha() else word.translate(DISGUISE)


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms of toxic texts and how closely they go with the label (1 at most), from rows (text, toxic)."""
    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 1 << 20):
            texts, toxic = Counter(), Counter()
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
                found = {t for w in set(text.lower().split()) if len(p := plain(w)) >= STEMS[0] for t in terms_of(p)}
                texts.update(found)
                if label:
                    toxic.update(found)
            yield pa.RecordBatch.from_pydict({"term": list(texts), "texts": list(texts.values()), "toxic": [toxic[t] for t in texts]},
                                             schema=pa.schema([("term", pa.string()), ("texts", pa.int64()), ("toxic", pa.int64())]))

    n, toxic = labelled.select(F.count("*"), F.sum("toxic")).first()
    if not n or not toxic or toxic == n:
        return {}
    share = toxic / n
    surprise = (F.col("toxic") - F.col("texts") * share) / F.sqrt(F.col("texts") * share * (1 - share))
    found = (labelled.mapInArrow(terms, "term string, texts bigint, toxic bigint").groupBy("term")
             .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")).withColumn("surprise", surprise)
             .where(F.col("surprise") >= LEAST_SURPRISE))
    return {r.term: r.surprise / n ** 0.5 for r in found.collect()}  # terms of MAX_LABELLED texts at most


def features(text: str, lexicon: dict[str, float], heads: frozenset[str]) -> list[float]:
    """One number for each of ``FEATURES``; ``heads`` holds the first letters of all terms."""
    words = text.lower().split()
    n, size = max(len(words), 1), max(len(text), 1)
    strength = {}
    disguised = 0
    for word, times in Counter(words).items():
        bare = plain(word)
        disguised += times * (bare != word.strip(EDGES) and any(c.isalpha() for c in word))
        if bare[:STEMS[0]] in heads:
            best = max((lexicon.get(t, 0.0) for t in terms_of(bare)), default=0.0)
            if best:
                strength[word] = best
    hits = [i for i, w in enumerate(words) if w in strength] if strength else []
    near = sum(any(w.strip(EDGES) in SECOND_PERSON for w in words[max(0, i - 4):i + 5]) for i in hits)
    marks = sum(map(text.count, ".,;:?#*$%&|"))
    return [len(hits), len(hits) / n, len(strength), max(strength.values(), default=0.0), near / max(len(hits), 1),
            sum(map(str.isupper, text)) / size, text.count("!") / size, marks / size, disguised / n, float(np.log1p(n))]


@dataclass
class ToxicityModel:
    """A lexicon, trees over the features, and a calibration; without trees all scores are 0."""

    lexicon: dict[str, float]
    trees: object = None
    calibration: object = None

    def measure(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with the array ``features``."""
        docs, lexicon = docs.drop("features"), self.lexicon
        heads = frozenset(t[:STEMS[0]] for t in lexicon)

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches, text_col):
                found = [features(t, lexicon, heads) for t in batch[text_col].to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.float64()))], names=[*batch.schema.names, "features"])

        return docs.mapInArrow(add, T.StructType(list(docs.schema)).add("features", T.ArrayType(T.DoubleType())))

    def raw(self, measured: DataFrame) -> DataFrame:
        """The trees' share for toxic as ``raw`` in place of ``features``."""
        out = self.trees.transform(measured.withColumn("features", array_to_vector("features")))
        return out.withColumn("raw", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with ``score``, from 0 to 1."""
        docs = docs.drop("score", "raw", "rawPrediction", "probability", "prediction")
        if self.trees is None:
            return docs.withColumn("score", F.lit(0.0))
        scored = self.raw(self.measure(docs, text_col))
        return self.calibration.transform(scored).withColumn("score", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0))).drop("raw")


def train(docs: DataFrame, labels: DataFrame, usable: Column | None = None) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) with a label in ``labels`` (doc_id, toxic)
    for which ``usable``, a condition on doc_id, holds."""
    spark = docs.sparkSession
    known = labels.select("doc_id", "toxic").where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    chosen = (known if usable is None else known.where(usable)).orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(MAX_LABELLED)
    path = new_run_dir(spark, "toxicity-labelled")
    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")  # at most MAX_LABELLED rows
     .select("text", "toxic", F.pmod(F.xxhash64("text"), F.lit(8)).alias("fold")).write.parquet(path))
    labelled = spark.read.parquet(path)
    halves = [labelled.where("fold % 2 = 0"), labelled.where("fold % 2 = 1")]
    measured = [ToxicityModel(learn_lexicon(a)).measure(b) for a, b in (halves, halves[::-1])]
    path = new_run_dir(spark, "toxicity-features")
    measured[0].union(measured[1]).select("fold", F.col("toxic").cast("double").alias("label"), "features").write.parquet(path)
    model = ToxicityModel(learn_lexicon(labelled))
    measured = spark.read.parquet(path).coalesce(4).cache()
    for_trees = measured.where("fold < 6")
    if for_trees.select("label").distinct().count() == 2:
        model.trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=7).fit(
            for_trees.select("label", array_to_vector("features").alias("features")))
        held = model.raw(measured.where("fold >= 6"))
        if held.isEmpty():
            held = model.raw(for_trees)
        model.calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held)
    measured.unpersist()
    return model


def held_out() -> Column:
    """Documents whose labels are never learned, a quarter of all."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_query(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict for every document, learned from the labels that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, root, "labels"), ~held_out())
    return model.score(docs).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
