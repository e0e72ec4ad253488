"""Streaming jobs over the filter-sensor message feed.

``sensor_ingest_job`` runs one ``foreachBatch`` per micro-batch that, in order:
quarantines corrupt and invalid messages, archives valid ones as JSON under the
processing date, appends new distinct readings to a table partitioned by
reading date and to one partitioned by ingest date, keeps the newest battery
state per filter, logs the offset range of each partition, and commits. All
outputs go to a write-once ``BatchStore``, so a batch that is run again after a
failure supersedes its earlier attempt without anything being deleted, and
the checkpoint resumes the stream exactly after the last committed batch.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.epoch import instant_date, utc_date
from sluice.operators.state import BatchStore, Compacted, kept_rows, not_seen_before, seen_in_partitions, upsert_newest
from sluice.plans import sensor as sn
from sluice.session import new_run_dir
from sluice.sources.streams import table_stream
from sluice.sources.tables import read_table
from sluice.streaming.runner import running_counts_job

def newest_battery_states(rows: DataFrame) -> DataFrame:
    return upsert_newest(None, rows, ["filter_id"], sn.battery_order())


def sensor_store(spark: SparkSession, root: str, compact_every: int = 20) -> BatchStore:
    """The ingest's outputs; the readings that batches are checked against and the battery states are compacted."""
    return BatchStore(spark, root, {"readings_by_event_date": Compacted(partition_by=("reading_date",)),
                                    "battery": Compacted(newest_battery_states)}, compact_every)


READINGS_COLUMNS = ("filter_id", "reading_ts", "temperature", "pressure", "reading_date")


def offset_ranges(batch: DataFrame) -> DataFrame:
    return batch.groupBy("topic", "kafka_partition").agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + F.lit(1)).alias("until_offset"))


def process_sensor_batch(spark: SparkSession, store: BatchStore, batch: DataFrame, batch_id: int,
                         processing_date: datetime.date) -> None:
    attempt = store.new_attempt()
    with kept_rows() as keep:
        triaged = keep(sn.triage(batch))
        bad = triaged.where(F.col("status") != sn.VALID) \
            .select("kafka_partition", "msg_offset", "msg_value", "status",
                    instant_date("ingest_ts").alias("ingest_date"))
        store.write("quarantine", bad, batch_id, attempt)
        valid = triaged.where(F.col("status") == sn.VALID)
        store.write(f"archive/{processing_date:%Y}/{processing_date:%Y%m%d}",
                    valid.select("topic", "kafka_partition", "msg_offset", "msg_key", "msg_value", "ingest_ts"),
                    batch_id, attempt, fmt="json")
        rows = sn.reading_rows(valid)
        firsts = keep(rows.groupBy(*sn.READING_KEY).agg(F.min("ingest_ts").alias("ingest_ts")))
        seen = seen_in_partitions(store, "readings_by_event_date", batch_id, firsts,
                                  "reading_date", utc_date("reading_epoch"))
        new = firsts if seen is None else keep(not_seen_before(firsts, seen, sn.READING_KEY))
        timed = sn.with_reading_time(new, instant_date("ingest_ts").alias("ingest_date"))
        store.write("readings_by_event_date", timed.drop("ingest_date"), batch_id, attempt,
                    extra_partitions=("reading_date",))
        store.write("readings_by_ingest_date", timed, batch_id, attempt, extra_partitions=("ingest_date",))
        store.write("battery", sn.newest_battery(valid), batch_id, attempt)
        store.write("offsets", offset_ranges(triaged), batch_id, attempt)
        store.commit(batch_id, attempt)
        store.compact()


def sensor_ingest_job(spark: SparkSession, root: str, state_dir: str | None = None,
                      source_dir: str | None = None, max_files_per_trigger: int | None = None,
                      glob: str | None = None, processing_date: datetime.date | None = None, compact_every: int = 20) -> BatchStore:
    """Stream sensor_feed through the per-batch ingest until drained.

    Restart with the same ``state_dir`` to resume from the checkpoint.
    """
    store = sensor_store(spark, state_dir or new_run_dir(spark, "sensor_ingest"), compact_every)
    run_date = processing_date or datetime.datetime.now(datetime.timezone.utc).date()
    schema = read_table(spark, root, "sensor_feed").schema
    stream = table_stream(spark, source_dir or root, "sensor_feed", schema, max_files_per_trigger, glob)

    def process(batch: DataFrame, batch_id: int) -> None:
        process_sensor_batch(spark, store, batch, batch_id, run_date)

    (stream.writeStream.foreachBatch(process)
     .option("checkpointLocation", store.path("_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return store


def readings_table(spark: SparkSession, store: BatchStore) -> DataFrame:
    return store.read("readings_by_event_date").select(*READINGS_COLUMNS)


def battery_table(spark: SparkSession, store: BatchStore) -> DataFrame:
    return newest_battery_states(store.read("battery").drop("batch_id"))


def quarantine_table(spark: SparkSession, store: BatchStore) -> DataFrame:
    return store.read("quarantine")


def offsets_table(spark: SparkSession, store: BatchStore) -> DataFrame:
    return store.read("offsets").select("topic", "kafka_partition", "from_offset", "until_offset", "batch_id")


def sensor_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return readings_table(spark, sensor_ingest_job(spark, root))


def sensor_offset_audit_query(spark: SparkSession, root: str) -> DataFrame:
    return offsets_table(spark, sensor_ingest_job(spark, root))


# ------------------------------------------------------ running counts

def sensor_key_counts_job(spark: SparkSession, root: str, out_dir: str | None = None,
                          source_dir: str | None = None, max_files_per_trigger: int | None = None,
                          glob: str | None = None) -> DataFrame:
    out = out_dir or new_run_dir(spark, "sensor_key_counts")
    schema = read_table(spark, root, "sensor_feed").schema
    stream = table_stream(spark, source_dir or root, "sensor_feed", schema, max_files_per_trigger, glob)
    return running_counts_job(spark, stream.select("msg_key"), ["msg_key"], out, "messages")


def sensor_key_counts_query(spark: SparkSession, root: str) -> DataFrame:
    return sensor_key_counts_job(spark, root)


# ------------------------------------------------------------ re-keying

def sensor_rekey_job(spark: SparkSession, root: str, out_dir: str | None = None,
                     source_dir: str | None = None, max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> DataFrame:
    """Republish valid messages keyed by filter id into a topic-shaped table.

    The file sink commits each batch through its log together with the
    checkpoint, so a restart neither drops nor repeats a message.
    """
    out = out_dir or new_run_dir(spark, "sensor_rekey")
    schema = read_table(spark, root, "sensor_feed").schema
    stream = table_stream(spark, source_dir or root, "sensor_feed", schema, max_files_per_trigger, glob)
    valid = sn.triage(stream).where(F.col("status") == sn.VALID)
    (sn.rekeyed(valid).writeStream.format("parquet").outputMode("append")
     .option("path", f"{out}/table").option("checkpointLocation", f"{out}/_checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(f"{out}/table")


def sensor_rekey_query(spark: SparkSession, root: str) -> DataFrame:
    return sensor_rekey_job(spark, root)
