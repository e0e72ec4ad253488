"""Ranking operators that scale past one task.

``Window.orderBy(...)`` without a partition puts every row in one task. The
global serial number here instead range-partitions by the order key, numbers
rows inside each range, and adds the cumulative row count of all earlier
ranges (one small row per range, broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sluice.session import new_run_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def serial_number(spark: SparkSession, df: DataFrame, order_cols, name: str = "serial",
                  partitions: int | None = None, work_dir: str | None = None) -> DataFrame:
    """``df`` with a gap-free 1-based serial in ``order_cols`` order.

    Rows with equal keys land in the same range and get consecutive serials.
    The ranged rows are written once to the shared work folder, so the
    sampled range bounds cannot change between the two passes.
    """
    cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = work_dir or new_run_dir(spark, "serial")
    ranged = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    ranged.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_offset"))
    return stored.join(F.broadcast(offsets), "_pid") \
        .withColumn(name, F.col("_offset") + F.col("_local") + F.lit(1)) \
        .drop("_pid", "_local", "_offset")


def top_n_per_key(df: DataFrame, keys, order, n: int) -> DataFrame:
    """The first n rows per key in the given order (planned as a partial
    WindowGroupLimit before the shuffle, then the final limit)."""
    w = Window.partitionBy(*([keys] if isinstance(keys, str) else keys)).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def rank_within(df: DataFrame, keys, order) -> DataFrame:
    """Rank (1, 2, 2, 4) and dense rank (1, 2, 2, 3) within each key."""
    w = Window.partitionBy(*([keys] if isinstance(keys, str) else keys)).orderBy(*order)
    return df.withColumn("rank", F.rank().over(w)).withColumn("dense_rank", F.dense_rank().over(w))
