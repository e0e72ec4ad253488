"""Tables laid out by key or by range, so that a question about a few rows reads a few files.

``write_keyed_table`` hashes rows into buckets; asking for keys with ``lookup`` reads only
the buckets that can hold them. ``write_dated`` puts rows in one folder per month; a filter
on ``MONTH`` skips all other folders. Both let adaptive execution split a busy bucket or
month over several files and join small ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.session import new_run_dir

MONTH = "order_month"


def write_keyed_table(df: DataFrame, key: str, buckets: int = 64, table: str | None = None, path: str | None = None) -> str:
    """Store ``df`` in ``buckets`` buckets of ``key`` and return the name of the new catalog table.

    Choose the number of buckets so that one is worth reading for a single key."""
    table = table or f"keyed_{uuid.uuid4().hex[:12]}"
    bucket = F.pmod(F.hash(key), F.lit(buckets))  # the hash that Spark deals buckets by
    dealt = df.withColumn("_bucket", bucket).hint("rebalance", "_bucket").drop("_bucket")
    (dealt.write.format("parquet").bucketBy(buckets, key).sortBy(key)
     .option("path", path or new_run_dir(df.sparkSession, table)).saveAsTable(table))
    return table


def lookup(spark: SparkSession, table: str, key: str, wanted) -> DataFrame:
    """All rows of a keyed table whose ``key`` is among ``wanted``; unknown keys give no row."""
    return spark.table(table).where(F.col(key).isin(list(dict.fromkeys(wanted))))


def write_dated(df: DataFrame, path: str, date_col: str, month: str = MONTH) -> None:
    """Store ``df`` in one folder per month of ``date_col``, in date order within each file.
    Rows without a date have a folder of their own."""
    dated = df.withColumn(month, F.trunc(F.col(date_col).cast("date"), "month")).hint("rebalance", month)
    dated.sortWithinPartitions(month, date_col).write.partitionBy(month).parquet(path)
