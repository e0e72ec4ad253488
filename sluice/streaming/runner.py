"""Running streaming queries.

``run_stream`` starts a query with the sink, output mode, checkpoint and
trigger given, and waits for it when the trigger drains the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.state import BatchStore


def run_stream(df: DataFrame, sink: str, checkpoint: str, mode: str = "append", path: str | None = None,
               trigger: dict | None = None, callback=None, options: dict | None = None):
    """Start a streaming query into a file format, a topic or a per-batch
    callback. ``trigger`` is e.g. ``{"availableNow": True}`` or
    ``{"processingTime": "10 seconds"}``. Returns the started query; an
    ``availableNow`` query is awaited before returning."""
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if callback is not None:
        writer = writer.foreachBatch(callback)
    else:
        writer = writer.format(sink)
        if path:
            writer = writer.option("path", path)
    trig = trigger or {"availableNow": True}
    query = writer.trigger(**trig).start()
    if trig.get("availableNow") or trig.get("once"):
        query.awaitTermination()
    return query


def running_counts_job(spark: SparkSession, stream: DataFrame, key_cols, out_dir: str,
                       count_name: str = "count") -> DataFrame:
    """Keep a complete per-key count table, replaced after every micro-batch.

    The running aggregate lives in the checkpointed state store; each batch
    writes the complete result into its own folder and the table is the
    newest one, so a reader never sees a half-written table.
    """
    counts = stream.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(count_name))
    store = BatchStore(spark, out_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        attempt = store.new_attempt()
        store.write("snapshots", batch, batch_id, attempt)
        store.commit(batch_id, attempt)

    (counts.writeStream.outputMode("complete").foreachBatch(publish)
     .option("checkpointLocation", store.path("_checkpoint"))
     .trigger(availableNow=True).start().awaitTermination())
    return store.latest("snapshots")


def directory_counts(stream: DataFrame, key: str) -> DataFrame:
    """Running count per key over a watched folder (complete output mode)."""
    return stream.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def write_topic(df: DataFrame, servers: str, topic: str, key: str | None = None) -> None:
    """Publish rows as JSON values (optionally keyed) to a message topic.
    Needs the Kafka sink on the classpath."""
    value = F.to_json(F.struct(*[c for c in df.columns])).alias("value")
    out = df.select(F.col(key).cast("string").alias("key"), value) if key else df.select(value)
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
