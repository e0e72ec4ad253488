"""Tables read as streams.

A table stored as Parquet files is streamed with a fixed schema (taken from
the table, never inferred per batch); ``maxFilesPerTrigger`` cuts it into
micro-batches. Message tables carry the columns of a message-log source
(topic, partition, offset, key, value, ingest time), so the same transforms run
unchanged on a broker source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.sources.tables import table_path


#: Files in one micro-batch unless the caller sets another number, so that a backlog is worked off in parts.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, source_dir: str, table: str, schema=None,
                 max_files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Stream the table ``<table>.parquet`` in ``source_dir``, stored as one file or as a
    folder of part files; with ``glob``, the files of ``source_dir`` that match it."""
    if schema is None:
        schema = spark.read.parquet(table_path(source_dir, table)).schema
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, table))
    is_folder = not glob and path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()
    reader = spark.readStream.schema(schema)
    if not is_folder:
        reader = reader.option("pathGlobFilter", glob or f"{table}.parquet")
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return reader.parquet(table_path(source_dir, table) if is_folder else source_dir)


def topic_stream(spark: SparkSession, servers: str, topics: str | None = None, pattern: str | None = None,
                 assign: str | None = None, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a message broker by names, pattern or explicit partitions,
    from given offsets, with an optional rate limit. Needs the Kafka source on
    the classpath; key and value come back as strings."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("startingOffsets", starting_offsets)
    if topics:
        reader = reader.option("subscribe", topics)
    elif pattern:
        reader = reader.option("subscribePattern", pattern)
    elif assign:
        reader = reader.option("assign", assign)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().selectExpr("topic", "partition AS kafka_partition", "offset AS msg_offset",
                                    "CAST(key AS STRING) AS msg_key", "CAST(value AS STRING) AS msg_value",
                                    "timestamp AS ingest_ts")
