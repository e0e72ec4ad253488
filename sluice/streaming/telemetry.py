"""Replay-safe incremental ingest of air-quality messages.

State lives in a write-once ``BatchStore``: every attempt at a micro-batch (or
day batch) appends its outputs under its own attempt folder and then commits,
and readers see only the newest committed attempt of each batch. A batch that
is run again therefore replaces its earlier output for every reader without
anything being deleted, which makes the at-least-once delivery of ``foreachBatch``
safe.

Tables in the store:

* ``readings``    distinct readings first seen in the batch (sorted by epoch day)
* ``partials``    per (device, local date, local hour): particle sum, reading
                  count and valued count of those readings
* ``emitted``     the merged hourly rows the batch touched
* ``quarantine``  unparseable messages with payload and reason
* ``archive``     raw readings as text cells keyed by token and epoch
* ``unlocalised`` registered readings that produced no local time
* ``latest``      newest readings per (device, account) of each batch; the newest of all count
* ``offsets``     per partition, the offset range the batch read (written last)

The stored hourly average is the count-weighted merge of all partials:
``sum(total) / sum(n)``, which equals folding ``(old_avg*old_n + s)/(old_n + c)``
batch by batch, and equals a full recompute. Daily and monthly rollups are
derived from the hourly table, so late readings update their old hour, day and
month.

The streaming ingest compacts ``readings``, ``partials`` and ``latest``, which later batches
or readers look up, so a batch costs the same after a year as on the first day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.operators.relational import join_dimension
from sluice.operators.state import BatchStore, Compacted, kept_rows, not_seen_before, seen_in_partitions, upsert_keep_ties
from sluice.plans import telemetry as tm
from sluice.session import new_run_dir
from sluice.sources.streams import table_stream
from sluice.sources.tables import read_table

PARTIAL_KEY = ("device_id", "local_date", "local_hour")
LAST_EPOCH = 253402300799  # 9999-12-31 23:59:59 UTC


def newest_readings(rows: DataFrame) -> DataFrame:
    return upsert_keep_ties(None, rows, ["device_id", "account_id"], "unix_ts")


def sum_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*PARTIAL_KEY).agg(*[F.sum(c).alias(c) for c in ("total_particles", "n_records", "n_valued")])


def air_store(spark: SparkSession, root: str, compact_every: int = 20) -> BatchStore:
    return BatchStore(spark, root, {"readings": Compacted(sort_by=("reading_day",)), "partials": Compacted(sum_partials, sort_by=("local_date",)),
                                    "latest": Compacted(newest_readings)}, compact_every)


def reading_day():
    """Epoch day number of a stored reading; stored readings are sorted by it so
    that history checks skip row groups of other days. Epochs after the year 9999,
    such as milliseconds, have none, so a batch never spans more days than the calendar."""
    return F.when(F.col("unix_ts") <= LAST_EPOCH, F.floor(F.col("unix_ts") / F.lit(86400)).cast("bigint"))


def new_readings(store: BatchStore, batch: DataFrame, batch_id: int, keep=lambda rows: rows) -> DataFrame:
    """Distinct readings of the batch, with their days, not already merged by an earlier batch.

    Only the stored days the batch's readings fall on are read back. ``keep`` persists the
    parsed readings, which are then needed twice: for their days and for the comparison."""
    found = tm.readings(batch).withColumn("reading_day", reading_day())
    if store.committed("readings") is None:
        return found
    found = keep(found)
    seen = seen_in_partitions(store, "readings", batch_id, found, "reading_day", F.col("reading_day"))
    return not_seen_before(found, seen, tm.READING_COLUMNS)


def partial_totals(local: DataFrame) -> DataFrame:
    return local.where(F.col("local_date").isNotNull()).groupBy(*PARTIAL_KEY).agg(
        F.coalesce(F.sum("particles"), F.lit(0.0)).alias("total_particles"),
        F.count(F.lit(1)).alias("n_records"),
        F.count("particles").alias("n_valued"))


def device_key():
    return F.concat_ws("_", F.col("device_id").cast("string"), "local_date", "local_hour").alias("device_key")


def merge_partials(partials: DataFrame) -> DataFrame:
    """Stored hourly averages from all batch partials."""
    merged = partials.groupBy(*PARTIAL_KEY).agg(
        F.sum("total_particles").alias("total"), F.sum("n_records").alias("n_records"))
    return merged.select(
        device_key(), "device_id", "local_date", "local_hour",
        (F.col("total") / F.col("n_records")).alias("avg_particles"),
        "n_records")


def touched_hours(partials: DataFrame) -> DataFrame:
    """For every batch, its hours with the averages stored after it, from the partials of all batches."""
    so_far = Window.partitionBy(*PARTIAL_KEY).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    sums = partials.select("batch_id", *PARTIAL_KEY, F.sum("total_particles").over(so_far).alias("total"),
                           F.sum("n_records").over(so_far).alias("n_records"))
    return sums.select("batch_id", device_key(), *PARTIAL_KEY, (F.col("total") / F.col("n_records")).alias("avg_particles"),
                       "n_records")


def _write_touched_hours(store: BatchStore, batch_id: int, attempt: str) -> None:
    """The hours a batch touched, with their averages after it."""
    mine = store.read_attempt("partials", batch_id, attempt).dropna(subset=list(PARTIAL_KEY))
    history, earlier = mine, store.read("partials", before=batch_id)
    if earlier is not None:
        # Only the local dates this batch touched can change; the dates of one
        # batch are few, and stored partials are clustered by date.
        dates = [r[0] for r in mine.select("local_date").distinct().collect()]
        earlier = earlier.where(F.col("local_date").isin(dates)).drop("batch_id")
        history = earlier.join(mine.select(*PARTIAL_KEY), list(PARTIAL_KEY), "left_semi").unionByName(mine)
    store.write("emitted", merge_partials(history), batch_id, attempt)


def unlocalised_readings(enriched: DataFrame, local: DataFrame, registry: DataFrame, calendar: DataFrame) -> DataFrame:
    """Registered readings that produced no local time, measures compared with NULLs equal."""
    rows = tm.without_local_date(enriched, calendar).alias("rows")
    # Where a token is registered more than once, another of its rows can have localised the reading.
    repeated = registry.groupBy("device_token").count().where("count > 1 AND device_token IS NOT NULL").select("device_token")
    if not repeated.isEmpty():
        done = join_dimension(local.where(F.col("local_date").isNotNull()), repeated, "device_token", "left_semi").alias("done")
        same = [F.col(f"rows.{c}").eqNullSafe(F.col(f"done.{c}")) for c in ("device_id", *tm.READING_COLUMNS)]
        rows = rows.join(done, same, "left_anti")
    return rows.select("device_token", "device_id", "unix_ts", *tm.MEASURES, "utc_date", "utc_year")


def merge_air_batch(spark: SparkSession, store: BatchStore, batch: DataFrame, batch_id: int,
                    registry: DataFrame, calendar: DataFrame, all_sinks: bool = True) -> None:
    """Merge one batch of raw messages into the store, as one committed attempt."""
    attempt = store.new_attempt()
    with kept_rows() as keep:
        new = new_readings(store, batch, batch_id, keep)
        if all_sinks:
            new = keep(new)
        store.write("readings", new, batch_id, attempt, sort_by=("reading_day",))
        if not all_sinks:  # one more use, for which the stored rows cost less than keeping them
            new = store.read_attempt("readings", batch_id, attempt)
        fresh = new.select(*tm.READING_COLUMNS)
        enriched = tm.enrich(fresh, registry).drop("utc_hour")
        if all_sinks:
            enriched = keep(enriched)
        active, _ = tm.route(enriched)
        local = tm.localize(active, calendar)
        store.write("partials", partial_totals(local), batch_id, attempt, sort_by=("local_date",))
        _write_touched_hours(store, batch_id, attempt)
        if all_sinks:
            store.write("quarantine", tm.quarantine(batch), batch_id, attempt)
            store.write("archive", tm.raw_archive(fresh), batch_id, attempt)
            store.write("unlocalised", unlocalised_readings(enriched, local, registry, calendar), batch_id, attempt)
            store.write("latest", tm.latest_reading(local), batch_id, attempt)
            store.write("offsets", offset_ranges(batch), batch_id, attempt)  # last of the outputs
    store.commit(batch_id, attempt)


def offset_ranges(batch: DataFrame) -> DataFrame:
    """Per topic and partition: smallest offset read and largest plus one."""
    return batch.groupBy("topic", "kafka_partition").agg(
        F.min("msg_offset").alias("from_offset"),
        (F.max("msg_offset") + F.lit(1)).alias("until_offset"))


def hourly_table(spark: SparkSession, store: BatchStore) -> DataFrame:
    return merge_partials(store.read("partials"))


def daily_table(spark: SparkSession, store: BatchStore) -> DataFrame:
    hourly = store.read("partials").groupBy(
        "device_id", "local_date", "local_hour").agg(
        F.sum("total_particles").alias("total_particles"), F.sum("n_records").alias("n_records"))
    return tm.daily_rollup(hourly)


def monthly_table(spark: SparkSession, store: BatchStore) -> DataFrame:
    return tm.monthly_rollup(daily_table(spark, store))


def latest_table(spark: SparkSession, store: BatchStore) -> DataFrame:
    return newest_readings(store.read("latest").drop("batch_id"))


# ---------------------------------------------------------------- jobs

def day_batch(ts_col: str = "ingest_ts"):
    """Batch number of a message: its UTC ingest day as days since 1970-01-01."""
    return F.floor(F.unix_seconds(F.col(ts_col)) / F.lit(86400)).cast("bigint")


def backfill_air_batches(spark: SparkSession, store: BatchStore, feed: DataFrame, batch_col,
                         registry: DataFrame, calendar: DataFrame) -> None:
    """Write the state that merging the batches one after another would
    leave, in one pass: each distinct reading belongs to the first batch it
    appears in, and each batch's partials cover exactly its new readings.
    All batches are written as one attempt and committed together.

    The result equals running ``merge_air_batch`` batch by batch (tested), and
    later batches can continue incrementally from it.
    """
    attempt = store.new_attempt()
    rows = tm.readings(feed.withColumn("batch_id", batch_col), distinct=False, carry=("batch_id",))
    first = rows.groupBy(*tm.READING_COLUMNS).agg(F.min("batch_id").alias("batch_id")) \
        .withColumn("reading_day", reading_day())
    store.write_all("readings", first, attempt, sort_by=("reading_day",))
    stored = spark.read.parquet(store.path("readings")).where(F.col("attempt").cast("string") == attempt)
    enriched = tm.enrich(stored.select("batch_id", *tm.READING_COLUMNS), registry, carry=("batch_id",))
    local = tm.localize(enriched.where(F.col("active_flag") == 1), calendar, carry=("batch_id",))
    partials = local.where(F.col("local_date").isNotNull()).groupBy("batch_id", *PARTIAL_KEY).agg(
        F.coalesce(F.sum("particles"), F.lit(0.0)).alias("total_particles"),
        F.count(F.lit(1)).alias("n_records"),
        F.count("particles").alias("n_valued"))
    store.write_all("partials", partials, attempt, sort_by=("local_date",))
    written = spark.read.parquet(store.path("partials")).where(F.col("attempt").cast("string") == attempt)
    store.write_all("emitted", touched_hours(written), attempt)
    batches = [r[0] for r in stored.select("batch_id").distinct().collect()]
    store.commit(batches, attempt)


def incremental_hourly_rollup_job(spark: SparkSession, root: str, state_dir: str | None = None,
                                  one_by_one: bool = False) -> DataFrame:
    """Batches are the UTC days of ingest, in day order.

    By default all day batches are merged in one pass (``backfill_air_batches``);
    with ``one_by_one`` each day is merged separately through ``merge_air_batch``,
    each scan pushing an ingest-time range filter into the Parquet reader. Both
    leave the same state. Only the list of day numbers reaches the driver.
    """
    store = air_store(spark, state_dir or new_run_dir(spark, "air_rollup"))
    feed = read_table(spark, root, "air_feed", parallel=True)
    registry = read_table(spark, root, "air_devices")
    calendar = read_table(spark, root, "dst_calendar")
    if not one_by_one:
        backfill_air_batches(spark, store, feed, day_batch(), registry, calendar)
        return hourly_table(spark, store)
    days = [r[0] for r in feed.select(day_batch().alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        start = int(day) * 86400
        batch = feed.where((F.col("ingest_ts") >= F.timestamp_seconds(F.lit(start)))
                           & (F.col("ingest_ts") < F.timestamp_seconds(F.lit(start + 86400))))
        merge_air_batch(spark, store, batch, int(day), registry, calendar, all_sinks=False)
    return hourly_table(spark, store)


def incremental_hourly_rollup_query(spark: SparkSession, root: str) -> DataFrame:
    return incremental_hourly_rollup_job(spark, root)


def telemetry_ingest_job(spark: SparkSession, root: str, state_dir: str | None = None,
                         source_dir: str | None = None, max_files_per_trigger: int | None = None,
                         glob: str | None = None, all_sinks: bool = True, compact_every: int = 20) -> BatchStore:
    """Run the streaming ingest until the source is drained (restartable).

    ``root`` holds the registry and calendar; ``source_dir`` (default ``root``)
    holds the ``air_feed.parquet`` files to stream. The registry is re-read in
    every batch. The checkpoint lives in the state folder, so starting again
    with the same ``state_dir`` resumes after the last committed batch. With
    ``all_sinks=False`` only the readings, rollup partials and touched hours are kept.
    """
    store = air_store(spark, state_dir or new_run_dir(spark, "telemetry_ingest"), compact_every)
    feed_schema = read_table(spark, root, "air_feed").schema
    stream = table_stream(spark, source_dir or root, "air_feed", feed_schema, max_files_per_trigger, glob)

    def process(batch: DataFrame, batch_id: int) -> None:
        registry = read_table(spark, root, "air_devices")
        calendar = read_table(spark, root, "dst_calendar")
        batch.persist()
        try:
            merge_air_batch(spark, store, batch, batch_id, registry, calendar, all_sinks=all_sinks)
            store.compact()
        finally:
            batch.unpersist()

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", store.path("_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def telemetry_ingest_query(spark: SparkSession, root: str) -> DataFrame:
    return hourly_table(spark, telemetry_ingest_job(spark, root))


def telemetry_daily_rollup_query(spark: SparkSession, root: str) -> DataFrame:
    """Daily averages as kept by the streaming ingest's state (rollup-only run)."""
    return daily_table(spark, telemetry_ingest_job(spark, root, all_sinks=False))


def telemetry_monthly_rollup_query(spark: SparkSession, root: str) -> DataFrame:
    """Monthly averages as kept by the streaming ingest's state (rollup-only run)."""
    return monthly_table(spark, telemetry_ingest_job(spark, root, all_sinks=False))
