"""Find near-duplicate documents by circulant MinHash and exact verification.

A document is the set of its distinct 5-word shingles. A first permutation deals the
shingles to places on a circle; a second one, shifted by k, gives coordinate k of the
signature, so two permutations yield all coordinates. Six coordinates form a band key;
documents that share one of 50 keys are candidates, and candidates are linked only if
their full sets agree. At a similarity of 0.75 a pair shares no key with a chance of 1 in 18,000.

Before their full sets are read, candidates must be alike in size and in the last bit of
768 coordinates. Most pairs below a similarity of 0.65 drop out there, and a pair at 0.75
stays but for 1 in 30,000.

Documents with equal sets are merged first. Then every member of a bucket is compared with
the smallest id in it, which joins large groups of near copies at one comparison per member.
Components that still share a bucket are compared by members of the smaller one with the
centre of the larger one, the member that shares most buckets with the others. A document
that is not linked with the centre can only be linked with two kinds of members: those that
share a shingle with it that the centre lacks, and smaller ones that have enough in common
with the centre. Only these are compared, so a large group costs its neighbours few
comparisons, and no link is lost.

Defined cases: texts without words have no shingles and no links; rows without an id are
kept and linked with nothing; rows that share an id are each judged by their own text; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import connected_components
from sluice.llm.text_batches import text_slices
from sluice.llm.text_hashes import mix, shingle_hashes, word_hashes
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

PERCENT = 75
BANDS, BAND_SIZE = 50, 6
CIRCLE_BITS = 22
COORDINATES = 768
#: Column w holds the last bits of the coordinates 64 w to 64 w + 63.
BITS = [f"bits_{w}" for w in range(COORDINATES // 64)]
#: At a similarity of 0.75, 96 coordinates differ in this bit on average, with a deviation of 9.2.
MOST_UNLIKE = 133
SLICE_BYTES = 2 << 20


@cache
def _shifted() -> np.ndarray:
    """Row p holds what the second permutation, shifted by 0, 1, 2 and so on, gives for place p."""
    order = np.random.default_rng(20).permutation(1 << CIRCLE_BITS).astype(np.int32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([order, order[:COORDINATES]]), COORDINATES)


def signatures(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of coordinates per document, given all shingles in document order."""
    shifted = _shifted()
    places = (mix(shingles ^ np.uint64(0x5851F42D4C957F2D)) >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    out = np.full((len(sizes), shifted.shape[1]), np.iinfo(np.int32).max, dtype=np.int32)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    for at in range(0, len(places), 256):  # small enough to stay in the processor's cache
        own = owner[at:at + 256]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        least = np.minimum.reduceat(shifted[places[at:at + 256]], first, axis=0)
        out[own[first]] = np.minimum(out[own[first]], least)
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.zeros((len(coordinates), 1), np.uint64)
    for k in range(BAND_SIZE):
        keys = mix(keys + coordinates[:, k:BANDS * BAND_SIZE:BAND_SIZE].astype(np.uint64))
    return keys.view(np.int64)


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text in ascending order, and their number."""
    shingles, sizes = shingle_hashes(*word_hashes(texts, lower=True))
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(sizes))


def _lists(flat: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(flat))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        shingles, sizes = _sets(batch["text"])
        sums = []  # two independent sums name a set
        for seed in (1, 2):
            ends = np.concatenate([[0], np.cumsum(mix(shingles + np.uint64(seed)))]).astype(np.uint64)
            at = np.concatenate([[0], np.cumsum(sizes)])
            sums.append(pa.array((ends[at[1:]] - ends[at[:-1]]).view(np.int64)))
        coordinates = signatures(shingles, sizes)
        keys = band_keys(coordinates)
        bits = np.ascontiguousarray(np.packbits((coordinates & 1).astype(bool), axis=1).view(np.int64).T)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes.astype(np.int64)), *sums,
                                          *map(pa.array, bits), _lists(keys.ravel(), np.full(len(sizes), BANDS))],
                                         names=["doc_id", "n_shingles", "set_a", "set_b", *BITS, "keys"])


def _shingle_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        shingles, sizes = _sets(batch["text"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists(shingles.view(np.int64), sizes)], names=["doc_id", "shingles"])


def _write(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _alike(a: str, b: str):
    """Whether the rows named ``a`` and ``b`` can be similar enough, by size and bits."""
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    unlike = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in BITS), F.lit(0))
    return (100 * F.least(x, y) >= PERCENT * F.greatest(x, y)) & (unlike <= MOST_UNLIKE)


def _sets_of(named: DataFrame, docs: DataFrame) -> DataFrame:
    """The full shingle sets of the documents in ``named``."""
    # The named documents grow with the corpus, so they are never broadcast.
    return _write(docs.join(named.distinct().hint("merge"), "doc_id", "left_semi").mapInArrow(_shingle_lists, "doc_id bigint, shingles array<bigint>"), "near-sets")


def _needed(x, y):
    """How many shingles two sets of these sizes must have in common to be linked."""
    return F.ceil(PERCENT * (x + y) / (100 + PERCENT))


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with both sets, their sizes, and the number of shingles they have in common."""
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"{name}_set"), F.size("shingles").alias(f"{name}_size"))
    return pairs.join(side("a"), "a").join(side("b"), "b").withColumn("common", F.size(F.array_intersect("a_set", "b_set")))


def verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    return _with_sets(pairs, sets).where(F.col("common") >= _needed(F.col("a_size"), F.col("b_size"))).select("a", "b").distinct()


def _centres(keyed: DataFrame) -> DataFrame:
    """Per component its number of members and the one that shares most buckets with the others."""
    shared = keyed.join(keyed.groupBy("component", "key").agg(F.count("*").alias("shared")), ["component", "key"])
    return (shared.groupBy("component", "doc_id").agg(F.sum("shared").alias("shared")).groupBy("component")
            .agg(F.count("*").alias("n"), F.max_by("doc_id", F.struct("shared", "doc_id")).alias("centre")))


def links_between(apart: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (a, b) that connect components, given documents with their component, band keys, size and bits."""
    short = apart.select("doc_id", "n_shingles", *BITS)
    keyed = apart.withColumn("key", F.explode("keys")).drop("keys")
    centres = _write(_centres(keyed.select("component", "doc_id", "key")), "near-centres")
    sized = keyed.join(centres.select("component", "n"), "component")
    # The largest component of a bucket is only ever the other side, so its members are left out here.
    largest = sized.groupBy("key").agg(F.max(F.struct("n", "component")).alias("largest"))
    a = sized.join(largest, "key").where(F.struct("n", "component") < F.col("largest")).alias("a")
    c = (keyed.select("key", "component").distinct().join(centres, "component")
         .join(short.withColumnRenamed("doc_id", "centre"), "centre").alias("c"))
    smaller = F.struct("a.n", "a.component") < F.struct("c.n", "c.component")
    outside = _write(a.join(c, (F.col("a.key") == F.col("c.key")) & smaller & ((F.col("c.n") > 1) | _alike("a", "c")))
                     .select(F.col("a.doc_id").alias("a"), F.col("c.centre").alias("b")).distinct(), "near-outside")
    members = (apart.join(centres.select("component", F.col("centre").alias("b")), "component")
               .join(outside.select("b").distinct(), "b").select(F.col("doc_id").alias("a"), "b").distinct())
    sets = _sets_of(outside.union(members).select(F.col("a").alias("doc_id")), docs)

    extra = F.array_except("a_set", "b_set").alias("extra")
    theirs, ours = (_write(_with_sets(pairs, sets).select("a", F.col("b").alias("centre"), "a_size", "b_size", "common", extra), "near-compared")
                    for pairs in (outside, members.where("a != b")))
    linked = F.col("common") >= _needed(F.col("a_size"), F.col("b_size"))
    links, theirs = theirs.where(linked).select("a", F.col("centre").alias("b")), theirs.where(~linked)
    ours = ours.withColumnsRenamed({"a": "b", "a_size": "size", "b_size": "centre_size", "common": "held"})
    # A link needs PERCENT of a document's shingles, so one shared extra is among as many as may be missing and one more.
    some = F.slice("extra", F.lit(1), (F.col("a_size") - F.ceil(PERCENT * F.col("a_size") / 100) + 1).cast("int"))
    sharing = (theirs.select("a", "centre", F.explode(some).alias("shingle"))
               .join(ours.select("b", "centre", F.explode("extra").alias("shingle")), ["centre", "shingle"]).select("a", "b"))
    # Without a shared extra, two documents have no more in common than either has with the centre.
    kinds = ours.where("size < centre_size").select("centre", "size", "held").distinct()
    within = (theirs.join(kinds, "centre").where(F.least("common", "held") >= _needed(F.col("a_size"), F.col("size")))
              .select("a", "centre", "size", "held").join(ours, ["centre", "size", "held"]).select("a", "b"))
    pairs = (sharing.union(within).distinct()
             .join(short.alias("x"), F.col("a") == F.col("x.doc_id")).join(short.alias("y"), F.col("b") == F.col("y.doc_id"))
             .where(_alike("x", "y")).select("a", "b"))
    return links.union(verified(_write(pairs, "near-pairs"), sets))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_shingles, component_id (smallest id linked with it, over any number
    of links) and kept, true for the one document of each component that stays."""
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    sketches = _write(docs.mapInArrow(_sketch, "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, "
                                      + "".join(f"{c} bigint, " for c in BITS) + "keys array<bigint>"), "near-sketches")
    full = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    same = full.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"))
    bands = full.join(same, ["doc_id", "set_a", "set_b"], "left_semi").select("doc_id", F.explode("keys").alias("key"))
    hubs = bands.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").drop("last")
    buckets = _write(bands.join(hubs, "key"), "near-buckets")

    short = full.join(same, ["doc_id", "set_a", "set_b"], "left_semi").select("doc_id", "n_shingles", *BITS)
    stars = (buckets.where("hub < doc_id").select("hub", F.col("doc_id").alias("other")).distinct()
             .join(short.alias("a"), F.col("hub") == F.col("a.doc_id")).join(short.alias("b"), F.col("other") == F.col("b.doc_id")))
    stars = _write(stars.where(_alike("a", "b")).select(F.col("hub").alias("a"), F.col("other").alias("b")), "near-pairs")
    links = verified(stars, _sets_of(stars.select("a").union(stars.select("b")).toDF("doc_id"), docs))
    groups = _write(connected_components(links), "near-groups")
    labelled = buckets.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("key")
    apart = _write(labelled.join(mixed, "key", "left_semi").groupBy("doc_id", "component").agg(F.collect_set("key").alias("keys"))
                   .join(short, "doc_id"), "near-apart")
    more = links_between(apart, docs)
    found = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))

    by_set = same.join(found, F.col("doc_id") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "doc_id").alias("linked"))
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("linked")).otherwise(F.col("doc_id"))
    return (sketches.drop("keys", *BITS).join(by_set, ["set_a", "set_b"], "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def near_duplicates_query(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, and which documents stay."""
    return near_duplicates(read_table(spark, root, "documents"))
