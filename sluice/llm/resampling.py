"""Draw the documents of a corpus that resemble a target collection.

Texts are split by an untrained pre-tokenizer, and every run of one to three words is a
feature. The CRC of a feature's text gives its bucket. Buckets that the target fills more
densely than the corpus gain, the others lose, and a document weighs as much as the gains
of its features. Adding Gumbel noise to the weights and taking the highest sums draws
documents without replacement, each in proportion to its likelihood under the target.

Texts are split once; the buckets of their features are stored, counted over the whole
corpus and then summed per document. Only the counts per bucket pass through the driver.

Defined cases: null texts and texts without words have no features and weigh 0; rows
without an id draw their noise from the seed alone; repeated ids and rows are each scored
and can each be drawn; an empty table gives an empty result, and an empty target makes
every feature lose alike; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from sluice.llm.text_batches import text_slices
from sluice.operators.windows import serial_number
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

BUCKETS = 10_000
LONGEST = 3
PERCENT, LEAST_WORDS, SEED = 5, 20, 42
#: Words are runs of digits, lower-case letters and bytes outside ASCII; all else becomes a space.
SEPARATORS = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else 32 for b in range(256))
SPACES = re.compile(rb" {2,}")
WORDS = Split(Regex(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "removed", invert=True)
#: Longer texts are handed to the pre-tokenizer in parts, which end between words.
PART_BYTES = 1 << 16


def word_offsets(data: bytes) -> np.ndarray:
    """Rows (first byte, end) of the words of a text."""
    found, at = [np.zeros((0, 2), np.int64)], 0
    while at < len(data):
        end = data.find(b" ", at + PART_BYTES)
        end = len(data) if end < 0 else end
        # Each byte is passed as one character, so offsets count bytes.
        words = WORDS.pre_tokenize_str(data[at:end].decode("latin-1"))
        found.append(at + np.fromiter(chain.from_iterable(o for _, o in words), np.int64, 2 * len(words)).reshape(-1, 2))
        at = end
    return np.concatenate(found)


def feature_buckets(text: str) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of one to ``LONGEST`` words."""
    data = SPACES.sub(b" ", text.encode().lower().translate(SEPARATORS))
    starts, ends = word_offsets(data).T.tolist()
    codes = [[crc32(data[a:b]) for a, b in zip(starts, ends[k:])] for k in range(LONGEST)]
    return len(starts), np.fromiter(chain.from_iterable(codes), np.uint32, sum(map(len, codes))) % BUCKETS


def split_features(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): doc_id, n_words and ``buckets``, two bytes for each feature."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [feature_buckets(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([n for n, _ in found], pa.int64()), pa.array([b.astype("<u2").tobytes() for _, b in found], pa.binary())],
                names=["doc_id", "n_words", "buckets"])

    return docs.mapInArrow(split, "doc_id bigint, n_words bigint, buckets binary")


def bucket_counts(features: DataFrame) -> np.ndarray:
    """The number of features in every bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for row in batch["buckets"]:
                counts += np.bincount(np.frombuffer(row.as_buffer(), "<u2"), minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], names=["bucket", "n"])

    found = features.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(BUCKETS, np.int64)
    for row in found.collect():  # at most BUCKETS rows
        counts[row.bucket] = row.n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed shares of target and corpus, rounded down."""
    s, t = corpus.astype(np.float64), target.astype(np.float64)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weigh(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per document: doc_id, n_words, n_features and ``weight``, the sum of its features' gains."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(row.as_buffer(), "<u2") for row in batch["buckets"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array([len(h) for h in held], pa.int64()), pa.array([int(gains[h].sum()) for h in held], pa.int64())],
                names=["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(add, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def gumbel_noise(seed: int) -> Column:
    """Thousandths of a Gumbel draw that depends on the seed and the id alone."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Per document: doc_id, n_words, n_features, weight, score and ``rank``, null unless drawn.

    ``percent`` of the documents with ``least_words`` words or more are drawn. ``target``
    holds texts of the wanted kind in a column of the same name.
    """
    spark = docs.sparkSession
    path = new_run_dir(spark, "resampling-features")
    split_features(docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))).write.parquet(path)
    features = spark.read.parquet(path)
    wanted = split_features(target.select(F.lit(0).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")))
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))
    scored = weigh(features, gains).withColumn("score", F.col("weight") + gumbel_noise(seed)).withColumn("short", F.col("n_words") < least_words)
    ordered = serial_number(spark, scored, ["short", F.desc("score"), "doc_id"], name="place")
    drawn = ordered.where(~F.col("short")).count() * percent // 100
    rank = F.when(~F.col("short") & (F.col("place") <= drawn), F.col("place"))
    return ordered.select("doc_id", "n_words", "n_features", "weight", "score", rank.alias("rank"))


def resampling_query(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the documents drawn for it."""
    found = resample(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
