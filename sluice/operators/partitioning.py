"""Data layout: repartitioning, bucketing by rule and skew reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, n: int, by=None, how: str = "hash") -> DataFrame:
    """Hash, range or round-robin layout into n partitions, or a shuffle-free shrink."""
    cols = [] if by is None else ([by] if isinstance(by, str) else list(by))
    if how == "hash":
        return df.repartition(n, *cols)
    if how == "range":
        return df.repartitionByRange(n, *cols)
    if how == "round_robin":
        return df.repartition(n)
    if how == "shrink":
        return df.coalesce(n)
    raise ValueError(f"unknown layout {how!r}")


def initial_bucket(col) -> F.Column:
    """Lower-cased first letter to 0-25; empty or any other character to 0."""
    code = F.ascii(F.lower(F.col(col) if isinstance(col, str) else col)) - F.lit(97)
    return F.when((code >= 0) & (code <= 25), code).otherwise(F.lit(0)).cast("int")


def threshold_bucket(col, threshold: float = 2) -> F.Column:
    """NULL or below the threshold to 0, otherwise 1."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | (c < threshold), F.lit(0)).otherwise(F.lit(1))


def write_bucketed(df: DataFrame, path: str, bucket: F.Column, name: str = "bucket") -> None:
    """Write one folder per bucket value."""
    df.withColumn(name, bucket).write.mode("errorifexists").partitionBy(name).parquet(path)


def keys_per_bucket(df: DataFrame, key: str, bucket: F.Column) -> DataFrame:
    return df.groupBy(bucket.alias("bucket")).agg(F.count_distinct(key).alias("keys"))


def partition_profile(df: DataFrame, value: str | None = None) -> DataFrame:
    """Rows (and optionally a sum) per physical partition: a skew report."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    if value:
        aggs.append(F.sum(value).alias("total"))
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(*aggs)
