"""Aggregation and reshaping beyond a single groupBy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def min_max(df: DataFrame, col: str) -> DataFrame:
    """Both extremes in one pass; NULLs on empty input."""
    return df.agg(F.min(col).alias("min"), F.max(col).alias("max"))


def arg_max(df: DataFrame, col: str, tiebreak: str) -> DataFrame:
    """The whole row with the largest value; ties to the largest tiebreak."""
    best = F.max_by(F.struct(*df.columns), F.struct(F.col(col), F.col(tiebreak)))
    return df.agg(best.alias("_r")).where(F.col("_r").isNotNull()).select("_r.*")


def group_by_expr(df: DataFrame, expr: Column, col: str) -> DataFrame:
    """Members grouped by a derived key (initial, parity, length), sorted."""
    return df.groupBy(expr.alias("group")).agg(F.sort_array(F.collect_list(col)).alias("members"))


def collect_values(df: DataFrame, keys, col: str, distinct: bool = False) -> DataFrame:
    """Sorted list (or set) per group; NULLs dropped, an all-NULL group gives []."""
    agg = F.collect_set(col) if distinct else F.collect_list(col)
    return df.groupBy(*([keys] if isinstance(keys, str) else keys)).agg(F.sort_array(agg).alias(f"{col}_values"))


def collect_map(df: DataFrame, group: str, key: str, value: str) -> DataFrame:
    """Pairs to a map column with one value per key (the greatest)."""
    one = df.where(F.col(key).isNotNull()).groupBy(group, key).agg(F.max(value).alias(value))
    return one.groupBy(group).agg(F.map_from_entries(F.collect_list(F.struct(key, value))).alias("map"))


def dedupe_by(df: DataFrame, keys, order=None) -> DataFrame:
    """One row per key: the first in ``order`` (a total order), else any."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if order is None:
        return df.dropDuplicates(keys)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def describe(df: DataFrame, cols) -> DataFrame:
    """Typed count, mean, sample standard deviation, min and max per column."""
    rows = None
    for c in cols:
        one = df.agg(F.lit(c).alias("column"), F.count(c).alias("count"), F.avg(c).alias("mean"),
                     F.stddev_samp(c).alias("stddev"), F.min(c).cast("double").alias("min"),
                     F.max(c).cast("double").alias("max"))
        rows = one if rows is None else rows.unionByName(one)
    return rows


def pivot_sum(df: DataFrame, index, col: str, value: str, values=None) -> DataFrame:
    """Long to wide with sums; pass ``values`` to skip the discovery job. Gaps are NULL."""
    return df.groupBy(*([index] if isinstance(index, str) else index)).pivot(col, values).sum(value)


def unpivot(df: DataFrame, ids, values, drop_nulls: bool = True,
            name: str = "name", value: str = "value") -> DataFrame:
    """Wide to long; NULL values dropped unless asked to keep them."""
    out = df.unpivot(ids, values, name, value)
    return out.where(F.col(value).isNotNull()) if drop_nulls else out


def top_k(df: DataFrame, order, k: int) -> DataFrame:
    """Largest or smallest k by a total order; duplicates kept."""
    return df.orderBy(*order).limit(k)


def random_split(df: DataFrame, weights, seed: int = 0):
    """Disjoint seeded splits (Spark's sampler)."""
    return df.randomSplit(list(weights), seed)
