"""Fingerprints of documents that can be kept up to date and compared.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, each place modulo 2^32. So the order of paragraphs doesn't matter, and
a paragraph is inserted or deleted by adding or taking away its vector, without the rest of
the text.

The first ``EXACT`` places come from a cryptographic hash of the whole paragraph and tell
documents apart. The other ``ALIKE`` places count the paragraph's 16-byte windows, each with
a sign of its own in one place, so the angle between two fingerprints tells how much text
the documents share.

Defined cases: a null text is an empty one, which is one empty paragraph; repeated rows have
equal fingerprints; rows without an id come first in the order of documents, and rows that
share an id are ordered by text; an empty table gives an empty result; other columns are
ignored.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Iterator
from hashlib import blake2b, sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text_batches import text_slices
from sluice.llm.text_hashes import mix
from sluice.sources.tables import read_table

EXACT, ALIKE = 16, 128
WINDOW = 16
SLICE_BYTES = 2 << 20
#: Stands behind a paragraph, so that its last bytes begin windows too. UTF-8 never holds this byte.
FILL = 255
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _window_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ``WINDOW`` bytes from every position."""
    h, size = _BYTES[data], 1
    while size < WINDOW:
        h = h[:-size] * np.uint64(0x9E3779B97F4A7C15) + (h[size:] ^ (h[size:] >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        size *= 2
    return mix(h)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of places for each text."""
    out = np.zeros((len(texts), EXACT + ALIKE), np.uint32)
    if not texts:
        return out
    paragraphs = [t.split(b"\n") for t in texts]
    counts = np.array([len(p) for p in paragraphs])
    digests = np.frombuffer(b"".join(blake2b(p).digest() for each in paragraphs for p in each), "<u4").reshape(-1, EXACT)
    out[:, :EXACT] = np.add.reduceat(digests, np.cumsum(counts) - counts, axis=0, dtype=np.uint32)

    fill = bytes([FILL]) * (WINDOW - 1)
    padded = [t.replace(b"\n", fill) + fill for t in texts]
    data = np.frombuffer(b"".join(padded), np.uint8)
    if len(data) < WINDOW:
        return out
    real = np.flatnonzero(data[:len(data) - WINDOW + 1] != FILL)
    hashes = _window_hashes(data)[real]
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in padded])[real]
    place = owner * ALIKE + (hashes % np.uint64(ALIKE)).astype(np.int64)
    sign = np.where(hashes >> np.uint64(63), 1.0, -1.0)
    sums = np.bincount(place, sign, minlength=len(texts) * ALIKE).astype(np.int64)
    out[:, EXACT:] = sums.reshape(len(texts), ALIKE).astype(np.uint32)
    return out


def as_text(fingerprint: np.ndarray) -> str:
    return b64encode(fingerprint.astype("<u4").tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    return np.frombuffer(b64decode(fingerprint), "<u4")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """From 0 (nothing in common) to 1 (equal), for each row of two arrays of fingerprints."""
    x, y = (f[:, EXACT:].astype(np.int32).astype(np.float64) for f in (a, b))
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    cosine = np.divide((x * y).sum(axis=1), size, out=np.zeros(len(x)), where=size > 0)
    return np.where((a == b).all(axis=1), 1.0, np.clip(cosine, 0.0, 1.0))


def replace_end(text: str, kept: int, end: str) -> tuple[str, str, str]:
    """The text whose first ``kept`` characters are followed by ``end``, then the paragraphs
    that this deletes and those that it inserts."""
    first = text.rfind("\n", 0, kept) + 1
    return text[:kept] + end, text[first:], text[first:kept] + end


def in_order(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in ascending order of ids within each partition, in ranges.

    Each range ends with the document that follows it, marked ``ahead``; after the last one
    the first follows. Ranges and their first ids are as many as the shuffle has partitions.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(-(1 << 63)))).withColumn("number", F.col("place").cast("double"))
    borders = docs.approxQuantile("number", [i / partitions for i in range(1, partitions)], 0.2 / partitions) if partitions > 1 else []
    splits = [-np.inf, *(sorted(set(borders)) or [0.0]), np.inf]
    docs = Bucketizer(splits=splits, inputCol="number", outputCol="range").transform(docs).withColumn("range", F.col("range").cast("int"))
    firsts = sorted(docs.groupBy("range").agg(F.min("place")).collect())
    before = [(place, firsts[i - 1][0]) for i, (_, place) in enumerate(firsts)]
    ahead = docs.sparkSession.createDataFrame(before, "place bigint, range_before int")
    # One small row per range.
    ranges = F.array_compact(F.array(F.struct("range", F.lit(False).alias("ahead")),
                                     F.when(F.col("range_before").isNotNull(), F.struct(F.col("range_before").alias("range"), F.lit(True).alias("ahead")))))
    return (docs.join(F.broadcast(ahead), "place", "left").select("doc_id", "place", "text", F.inline(ranges))
            .repartitionByRange(partitions, "range").sortWithinPartitions("range", "ahead", "place", "text").select("doc_id", "ahead", "text"))


def compare_edited(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document before and after its last quarter is replaced by the
    beginning of the next document, and compare it with both the edited and the next one."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last: list[tuple] = []
        for batch in text_slices(batches, "text", SLICE_BYTES):
            texts = batch["text"].to_pylist()
            rows = last + list(zip(batch["doc_id"].to_pylist(), batch["ahead"].to_pylist(), texts, fingerprints([t.encode() for t in texts]), strict=True))
            pairs = [(row, after) for row, after in zip(rows, rows[1:]) if not row[1]]
            last = rows[-1:]
            if not pairs:
                continue
            sizes = [len(row[2]) for row, _ in pairs]
            edits = [replace_end(row[2], n - n // 4, after[2][:n // 4]) for (row, after), n in zip(pairs, sizes, strict=True)]
            own, following = (np.array([p[side][3] for p in pairs]) for side in (0, 1))
            edited = own - fingerprints([old.encode() for _, old, _ in edits]) + fingerprints([new.encode() for *_, new in edits])
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[0] for row, _ in pairs], pa.int64()), pa.array(sizes, pa.int64()), pa.array([sha256(e.encode()).hexdigest() for e, *_ in edits]),
                 pa.array(map(as_text, own), pa.string()), pa.array(map(as_text, edited), pa.string()),
                 pa.array(likeness(own, edited)), pa.array(likeness(own, following))],
                names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    slim = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return in_order(slim).mapInArrow(compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                              "edited_fingerprint string, near_edited double, near_next double")


def fingerprints_query(spark: SparkSession, root: str) -> DataFrame:
    """The fingerprint of every document, and its likeness to its edited text and to the next document."""
    return compare_edited(read_table(spark, root, "documents"))
