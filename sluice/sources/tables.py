"""Named Parquet tables under a root folder (one ``<name>.parquet`` per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin an input that arrives in fewer partitions than the session
    has cores (a few large, unsplittable files), so per-row parsing runs in
    parallel. Inputs already split at least that finely are returned as they
    are, so a large multi-file dataset gets no extra shuffle."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def read_table(spark: SparkSession, root: str, name: str, parallel: bool = False) -> DataFrame:
    """Read one named table; column pruning and filters reach the scan.

    With ``parallel`` the rows are spread over the cores first (see ``spread``),
    for inputs whose per-row work (text or JSON parsing) dominates.
    """
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if parallel else df
