"""Connected components of a graph held as rows of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import new_run_dir


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of edges (a, b): the smallest node reachable.

    Every step ties the neighbours of a node to the smallest of them, first those above
    the node, then those below, until nothing changes. The steps grow with the logarithm
    of the longest path, and each is written, so a lost executor costs one step at most.
    Edges of a node to itself keep it in the result.
    """
    edges = _stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        above = both.join(low, "a").where("b > a OR b = m").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(low, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = _stored(below.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        state = now
