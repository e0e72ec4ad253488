"""Deal documents to shards under a byte limit by extendible hashing.

A row's place is the leading bits of a hash of its key. All rows start in one bucket;
a bucket above the byte limit splits on its next bit, the others stay as they are. A
directory row is therefore a hash prefix, its number of bits, and the bytes and rows
below it, and neighbouring shards may have prefixes of different lengths.

The splits are found from byte sums of fine hash cells, not from the rows: one grouped
pass over (key, size) builds the cells, and every split works on the cells alone.

Defined cases: a null text has no bytes; rows with a null key hash by their text; rows
that agree in key and text cannot be told apart by a hash and stay together, as does a
single row above the limit: such a shard is marked ``oversized``. An empty table has an
empty directory. Columns named like the results are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import new_run_dir
from sluice.sources.tables import read_table

SHARD_BYTES = 64 << 20
HASH_BITS = 62
#: Hash bits that one pass over the buckets can split on.
STEP_BITS = 12


def _prefix(bits: int):
    return F.shiftrightunsigned("hash", 64 - bits) if bits else F.lit(0).cast("bigint")


def hashed_sizes(docs: DataFrame, key: str, text_col: str) -> DataFrame:
    """``docs`` with the 64-bit ``hash`` that places a row and its size ``n_bytes``."""
    return docs.withColumns({"hash": F.xxhash64(F.col(key), F.col(text_col)),
                             "n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")})


def shard_directory(sizes: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Directory over rows of (hash, n_bytes): one row per shard with depth (number of
    prefix bits), prefix, shard_bytes, shard_rows and oversized.

    A pass sums the open buckets by their next ``STEP_BITS`` bits and keeps each shallowest
    prefix that fits. Another pass follows only below prefixes that do not fit at the last
    of these bits, so where one bucket holds thousands of times the byte limit.
    """
    spark = sizes.sparkSession
    open_rows, shards, depth = sizes.select("hash", "n_bytes"), [], 0
    while True:
        last = min(depth + STEP_BITS, HASH_BITS)
        first = depth + 1 if depth else 0
        path = new_run_dir(spark, "shard-cells")
        open_rows.groupBy(_prefix(last).alias("cell")).agg(
            F.sum("n_bytes").alias("shard_bytes"), F.count("*").alias("shard_rows"),
            (F.min("hash") == F.max("hash")).alias("one_hash")).write.parquet(path)
        sums = (spark.read.parquet(path)
                .withColumn("depth", F.explode(F.sequence(F.lit(first), F.lit(last))))
                .groupBy("depth", F.expr(f"shiftright(cell, {last} - depth)").alias("prefix"))
                .agg(F.sum("shard_bytes").alias("shard_bytes"), F.sum("shard_rows").alias("shard_rows"),
                     ((F.count("*") == 1) & F.bool_and("one_hash")).alias("one_hash")))
        fits = (F.col("shard_bytes") <= max_bytes) | F.col("one_hash") | (F.col("depth") == HASH_BITS)
        split = sums.where(~fits)
        halves = split.select((F.col("depth") + 1).alias("depth"),
                              F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
        kept = sums.where(fits)
        shards += [kept.where(F.col("depth") == first), kept.join(halves, ["depth", "prefix"], "left_semi")]
        still = split.where(F.col("depth") == last).select(F.col("prefix").alias("cell"))
        if still.isEmpty():
            break
        open_rows = open_rows.withColumn("cell", _prefix(last)).join(still, "cell", "left_semi").drop("cell")
        depth = last
    return reduce(DataFrame.unionByName, shards).select(
        "depth", "prefix", "shard_bytes", "shard_rows", (F.col("shard_bytes") > max_bytes).alias("oversized"))


def assign_shards(docs: DataFrame, key: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``docs`` with n_bytes and ``shard``, the bits of the row's shard as text ('' if one
    shard holds everything), and ``oversized``."""
    rows = hashed_sizes(docs, key, text_col)
    path = new_run_dir(docs.sparkSession, "shard-directory")
    shard_directory(rows, max_bytes).write.parquet(path)
    directory = docs.sparkSession.read.parquet(path)
    # At most one depth per hash bit, whatever the number of shards.
    depths = sorted(r.depth for r in directory.select("depth").distinct().collect())
    # A row looks up its prefix at each depth in use; exactly one of them is a shard.
    places = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(d).alias("prefix")) for d in depths])) \
        if depths else F.lit(None).cast("struct<depth:int,prefix:bigint>")
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(bin(prefix), depth, '0')"))
    entries = directory.select(F.struct("depth", "prefix").alias("_place"), bits.alias("shard"), "oversized")
    return (rows.drop("shard", "oversized").withColumn("_place", places)
            .join(entries, "_place").drop("_place", "hash"))


def write_shards(docs: DataFrame, path: str, key: str = "doc_id", text_col: str = "text", max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write every shard as one folder ``shard=b<bits>`` below the new folder ``path``; the table that was written."""
    sharded = assign_shards(docs, key, text_col, max_bytes).withColumn("shard", F.concat(F.lit("b"), "shard"))
    sharded.repartition("shard").write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def shards_query(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as shards of 64 MiB of text at most: the shard and size of each, read from the files."""
    written = write_shards(read_table(spark, root, "documents"), new_run_dir(spark, "shards"))
    return written.select("doc_id", "n_bytes", F.substring("shard", 2, HASH_BITS).alias("shard"), "oversized")
