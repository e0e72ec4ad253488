"""Streaming jobs over Avro messages: decode their values into columns, and transcode JSON
messages into Avro. Both append to a Parquet table with a checkpoint, so that a restarted
job goes on behind the last finished batch and every message is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.avro_values import decode_messages, encode_record, spark_schema
from sluice.session import new_run_dir
from sluice.sources.streams import table_stream
from sluice.streaming.runner import run_stream

_OPTIONAL = '{{"name": "{}", "type": ["{}", "null"]}}'
#: The record of a person message; every field may be null.
PERSON_SCHEMA = '{"type": "record", "name": "person", "fields": [' + ", ".join(_OPTIONAL.format(*f) for f in (
    ("id", "int"), ("firstname", "string"), ("middlename", "string"), ("lastname", "string"), ("dob_year", "int"),
    ("dob_month", "int"), ("gender", "string"), ("salary", "int"))) + "]}"


def decode_stream(messages: DataFrame, avro_schema: str, out_dir: str, value_col: str = "msg_value") -> DataFrame:
    """Append every message with its fields as columns; unreadable values are kept as they came."""
    run_stream(decode_messages(messages, avro_schema, value_col), "parquet", f"{out_dir}/_checkpoint", path=f"{out_dir}/messages")
    return messages.sparkSession.read.parquet(f"{out_dir}/messages")


def json_to_avro(messages: DataFrame, avro_schema: str, value_col: str = "msg_value") -> DataFrame:
    """``messages`` with JSON values re-encoded as Avro. Text that does not fit the schema gives
    a null value and stays in ``rejected``."""
    schema = spark_schema(avro_schema).add("_rejected", "string")
    text = F.col(value_col).cast("string")
    parsed = messages.withColumn("_data", F.from_json(text, schema, {"columnNameOfCorruptRecord": "_rejected"}))
    fits = F.col("_data").isNotNull() & F.col("_data._rejected").isNull()
    return parsed.withColumns({value_col: F.when(fits, encode_record(F.col("_data"), avro_schema)),
                               "rejected": F.when(~fits, text)}).drop("_data")


def transcode_stream(messages: DataFrame, avro_schema: str, out_dir: str, value_col: str = "msg_value") -> DataFrame:
    """Append every JSON message with its value in Avro."""
    run_stream(json_to_avro(messages, avro_schema, value_col), "parquet", f"{out_dir}/_checkpoint", path=f"{out_dir}/messages")
    return messages.sparkSession.read.parquet(f"{out_dir}/messages")


def stream_avro_decode_query(spark: SparkSession, root: str) -> DataFrame:
    """The person topic with its Avro values as columns."""
    return decode_stream(table_stream(spark, root, "person_feed"), PERSON_SCHEMA, new_run_dir(spark, "person-messages"))
