"""Format conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sinks.files import convert_to_parquet
from sluice.sources.files import read_avro

CLAIM_COLUMNS = ("claim_id", "claim_status", "claim_seq", "received_at")


def avro_to_parquet(spark: SparkSession, avro_path: str, out_path: str, columns, codec: str = "gzip") -> DataFrame:
    """Read Avro under its embedded schema, write projected compressed Parquet,
    and return the Parquet output."""
    convert_to_parquet(read_avro(spark, avro_path), out_path, columns, codec)
    return spark.read.parquet(out_path)
