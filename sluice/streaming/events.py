"""Streaming ingest of product events into a catalog table partitioned by event date.

The table and the quarantine are file sinks with a checkpoint each. Their logs commit whole
batches, so a stop and restart neither drops nor repeats a row. The running count per event
type is replaced after every batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.messages import parse_payload, type_mismatch, well_formed_object
from sluice.session import new_run_dir
from sluice.sources.streams import table_stream
from sluice.sources.tables import read_table
from sluice.streaming.runner import running_counts_job

PROPERTIES = T.StructType([T.StructField("k", T.LongType())])
EVENT_COLUMNS = ("event_id", "ts", "event_date", "user_id", "event_type", "value", "k", "bad_props")


def typed_events(events: DataFrame) -> DataFrame:
    """Events with their date and the typed property ``k``.

    Properties that are not exactly one well-formed JSON object, or whose ``k`` is no 64-bit
    integer, stay as text in ``bad_props``. Missing properties are no fault."""
    parsed = F.col("parsed")
    good = well_formed_object("props", parsed) & ~type_mismatch(parsed)
    return events.withColumn("parsed", parse_payload("props", PROPERTIES)) \
        .withColumn("event_date", F.to_date("ts")).withColumn("k", F.when(good, parsed["k"])) \
        .withColumn("bad_props", F.when(~good, F.col("props"))).select(*EVENT_COLUMNS)


def event_ingest_job(spark: SparkSession, root: str, out_dir: str | None = None, table: str | None = None,
                     source_dir: str | None = None, max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Append new events to ``table`` and return it with the quarantine and the counts per type.

    Restart with the same ``out_dir`` and ``table`` to resume from the checkpoints."""
    out, table = out_dir or new_run_dir(spark, "event_ingest"), table or f"events_{uuid.uuid4().hex[:12]}"
    schema = read_table(spark, root, "events").schema
    stream = table_stream(spark, source_dir or root, "events", schema, max_files_per_trigger, glob)
    events = typed_events(stream)
    (events.writeStream.format("parquet").outputMode("append").partitionBy("event_date")
     .option("path", f"{out}/events").option("checkpointLocation", f"{out}/_checkpoint_events")
     .trigger(availableNow=True).toTable(table).awaitTermination())
    (events.where(F.col("bad_props").isNotNull()).writeStream.format("parquet").outputMode("append")
     .option("path", f"{out}/quarantine").option("checkpointLocation", f"{out}/_checkpoint_quarantine")
     .trigger(availableNow=True).start().awaitTermination())
    counts = running_counts_job(spark, stream.select("event_type"), ["event_type"], f"{out}/counts", "events")
    quarantine = spark.read.schema(events.schema).parquet(f"{out}/quarantine")
    return spark.table(table).select(*EVENT_COLUMNS), quarantine, counts


def event_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return event_ingest_job(spark, root)[0]
