"""Indoor air-quality telemetry in batch: flatten, enrich, localise, roll up.

Messages arrive as ``{"devices":[{"deviceId":token,"data":[[epoch, particles,
temperature, humidity], ...]}]}``. Every step is a DataFrame transform, so the
same functions serve the batch queries here and the streaming ingest in
``sluice.streaming.telemetry``.

Scale notes
* Readings are de-duplicated with a hash aggregate keyed on the whole reading;
  partial aggregation removes repeats inside each task before the shuffle, and
  the key includes the epoch, so one very busy device spreads across reducers.
* The registry is broadcast only after a row count proves it small; beyond
  that the join is shuffled and adaptive execution splits a hot token's
  partition over several tasks.
* The daylight-saving calendar has one row per year and is always broadcast.
* "Latest per device" keeps rank 1, which Spark applies in every task before the
  shuffle, so a device holding a third of all readings sends on a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.epoch import (utc_timestamp, instant_date, utc_date, utc_date_text, utc_hour_key, utc_hour_text,
                                    utc_year_text, whole_seconds)
from sluice.functions.messages import malformed_reason, parse_payload, well_formed_object
from sluice.functions.text import double_text
from sluice.operators.relational import join_dimension
from sluice.operators.state import BatchStore, materialize, upsert_keep_ties, upsert_snapshot
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

AIR_MESSAGE_SCHEMA = T.StructType([
    T.StructField("devices", T.ArrayType(T.StructType([
        T.StructField("deviceId", T.StringType()),
        T.StructField("data", T.ArrayType(T.ArrayType(T.DoubleType()))),
    ]))),
])

READING_COLUMNS = ("device_token", "unix_ts", "particles", "temperature", "humidity")
MEASURES = ("particles", "temperature", "humidity")
ENRICHED_COLUMNS = ("device_token", "device_id", "account_id", "active_flag", "unix_ts", "particles",
                    "temperature", "humidity", "utc_hour", "utc_date", "utc_year")
LOCAL_COLUMNS = ("device_id", "account_id", "device_token", "unix_ts", "particles", "temperature",
                 "humidity", "local_epoch", "local_ts", "local_date", "local_hour")
HOURLY_KEY = ("device_id", "account_id", "local_date", "local_hour")


# ---------------------------------------------------------------- parsing

def parse_messages(feed: DataFrame) -> DataFrame:
    """Add ``msg`` (typed payload) and ``well_formed`` to each message row."""
    parsed = parse_payload("msg_value", AIR_MESSAGE_SCHEMA)
    return feed.withColumn("msg", parsed).withColumn("well_formed", well_formed_object("msg_value", F.col("msg")))


def quarantine(feed: DataFrame) -> DataFrame:
    """Messages that are NULL or not one well-formed JSON object, payload kept."""
    parsed = parse_payload("msg_value", AIR_MESSAGE_SCHEMA)
    return feed.select("kafka_partition", "msg_offset", "ingest_ts", "msg_value",
                       malformed_reason("msg_value", parsed).alias("error_message")) \
        .where(F.col("error_message").isNotNull()) \
        .select("kafka_partition", "msg_offset", instant_date("ingest_ts").alias("ingest_date"),
                "msg_value", "error_message")


def readings(feed: DataFrame, distinct: bool = True, carry=()) -> DataFrame:
    """One row per device reading of the well-formed messages.

    Position 0 is the epoch (fraction dropped), then particles, temperature
    and humidity; missing positions are NULL. With ``distinct`` repeated
    readings and replayed messages collapse to one row. Columns named in
    ``carry`` are kept from the message row (not with ``distinct``).
    """
    msgs = parse_messages(feed).where(F.col("well_formed"))
    devices = msgs.select(*carry, F.explode("msg.devices").alias("d"))
    rows = devices.select(*carry, F.col("d.deviceId").alias("device_token"), F.explode("d.data").alias("r")) \
        .where(F.col("r").isNotNull()) \
        .select(*carry, "device_token",
                whole_seconds(F.get(F.col("r"), 0)).alias("unix_ts"),
                F.get(F.col("r"), 1).alias("particles"),
                F.get(F.col("r"), 2).alias("temperature"),
                F.get(F.col("r"), 3).alias("humidity"))
    return rows.distinct() if distinct else rows


# --------------------------------------------------------------- enrichment

def enrich(readings_df: DataFrame, registry: DataFrame, carry=()) -> DataFrame:
    """Inner join on token; add UTC hour, date and year text."""
    reg = registry.select("device_token", "device_id", "account_id", "gmt_offset", "dst_offset", "active_flag")
    return join_dimension(readings_df, reg, "device_token", "inner").select(
        *carry, "device_token", "device_id", "account_id", "active_flag", "unix_ts", *MEASURES,
        utc_hour_key("unix_ts").alias("utc_hour"),
        utc_date_text("unix_ts").alias("utc_date"),
        utc_year_text("unix_ts").alias("utc_year"),
        "gmt_offset", "dst_offset")


def route(enriched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(active, inactive) readings by the registry's active flag."""
    active = enriched.where(F.col("active_flag") == 1)
    inactive = enriched.where(~(F.col("active_flag") == 1) | F.col("active_flag").isNull())
    return active, inactive


def _years(calendar: DataFrame) -> DataFrame:
    return F.broadcast(calendar.select(F.col("year").alias("cal_year"), "dst_start_ts", "dst_end_ts"))


def _in_year():
    return F.col("utc_year").try_cast("int") == F.col("cal_year")


def _local_epoch():
    """Epoch in local time of a reading joined with its calendar year."""
    in_dst = (F.col("unix_ts") >= F.col("dst_start_ts")) & (F.col("unix_ts") <= F.col("dst_end_ts"))
    offset = F.when(in_dst, F.col("dst_offset")).otherwise(F.col("gmt_offset"))
    return (F.col("unix_ts") + offset * F.lit(3600.0)).try_cast("bigint")


def localize(active: DataFrame, calendar: DataFrame, carry=()) -> DataFrame:
    """Local time of each active reading from the device's offsets.

    The daylight offset replaces the standard one when the epoch lies within
    the year's [start, end]; offsets are hours and may be fractional. Readings
    whose UTC year is not in the calendar are dropped by the inner join.
    """
    return active.join(_years(calendar), _in_year(), "inner").select(
        *carry, "device_id", "account_id", "device_token", "unix_ts", *MEASURES,
        _local_epoch().alias("local_epoch")) \
        .select("*",
                utc_timestamp("local_epoch").alias("local_ts"),
                utc_date_text("local_epoch").alias("local_date"),
                utc_hour_text("local_epoch").alias("local_hour"))


def without_local_date(enriched: DataFrame, calendar: DataFrame) -> DataFrame:
    """The enriched readings that ``route`` and ``localize`` leave without a local date."""
    dated = (F.col("active_flag") == 1) & utc_date(_local_epoch()).isNotNull()
    return enriched.join(_years(calendar), _in_year() & dated, "left_anti")


def latest_reading(local: DataFrame) -> DataFrame:
    """Every reading at the greatest epoch of its (device, account); ties kept."""
    newest_first = Window.partitionBy("device_id", "account_id").orderBy(F.col("unix_ts").desc())
    return local.withColumn("_rank", F.rank().over(newest_first)).where("_rank = 1").select(
        "device_id", "account_id", "device_token", "unix_ts", *MEASURES, "local_ts")


def silent_devices(devices: DataFrame, local: DataFrame, recent_seconds: int = 3600) -> DataFrame:
    """When each active device last reported, how long before the newest reading of all
    devices that was, and whether it lies within ``recent_seconds`` of it."""
    seen = materialize(devices.sparkSession, local.groupBy("device_id").agg(F.max("unix_ts").alias("seen")), "last_seen")
    silent = F.lit(seen.agg(F.max("seen")).first()[0]).cast("bigint") - F.col("seen")
    return devices.where("active_flag = 1").join(seen, "device_id", "left").select(
        "device_id", "account_id", utc_timestamp("seen").alias("last_seen"), silent.alias("silent_seconds"),
        F.coalesce(silent <= recent_seconds, F.lit(False)).alias("recent"))


def hourly_totals(local: DataFrame) -> DataFrame:
    """Sum of non-NULL particles (0 when none) and counts per local hour."""
    return local.where(F.col("local_date").isNotNull()).groupBy(*HOURLY_KEY).agg(
        F.coalesce(F.sum("particles"), F.lit(0.0)).alias("total_particles"),
        F.count(F.lit(1)).alias("n_records"),
        F.count("particles").alias("n_valued"))


def daily_rollup(hourly: DataFrame) -> DataFrame:
    """Count-weighted daily average from hourly (total, count) rows."""
    month = F.substring("local_date", 1, 6)
    daily = hourly.groupBy("device_id", month.alias("month"), "local_date").agg(
        F.sum("total_particles").alias("total"), F.sum("n_records").alias("n_records"))
    return daily.select(
        F.concat_ws("_", F.col("device_id").cast("string"), "month", "local_date").alias("device_key"),
        "device_id", "month", "local_date",
        F.when(F.col("n_records") > 0, F.col("total") / F.col("n_records")).otherwise(F.lit(0.0))
        .alias("avg_particles"),
        "n_records")


def monthly_rollup(daily: DataFrame) -> DataFrame:
    """Count-weighted monthly average from daily (average, count) rows."""
    year = F.substring("month", 1, 4)
    monthly = daily.groupBy("device_id", year.alias("year"), "month").agg(
        F.sum(F.col("avg_particles") * F.col("n_records")).alias("total"),
        F.sum("n_records").alias("n_records"))
    return monthly.select(
        F.concat_ws("_", F.col("device_id").cast("string"), "year", "month").alias("device_key"),
        "device_id", "year", "month",
        F.when(F.col("n_records") > 0, F.col("total") / F.col("n_records")).otherwise(F.lit(0.0))
        .alias("avg_particles"),
        "n_records")


def inactive_readings(enriched: DataFrame, local: DataFrame) -> DataFrame:
    """Enriched readings whose token has no localised reading at all."""
    tokens = local.select("device_token").distinct()
    return enriched.join(tokens, "device_token", "left_anti").select(
        "device_token", "device_id", "unix_ts", *MEASURES, "utc_date", "utc_year")


def raw_archive(readings_df: DataFrame) -> DataFrame:
    """Readings as text cells under a token_epoch row key; NULL measures as '0.0'."""
    def measure(name):
        return F.coalesce(double_text(name), F.lit("0.0")).alias(name)

    return readings_df.select(
        F.concat(F.col("device_token"), F.lit("_"), F.col("unix_ts").cast("string")).alias("device_key"),
        "device_token",
        F.col("unix_ts").cast("string").alias("unix_ts"),
        *[measure(m) for m in MEASURES],
        utc_year_text("unix_ts").alias("utc_year"))


def unpivot_readings(readings_df: DataFrame) -> DataFrame:
    """One row per reading and non-NULL measure."""
    return readings_df.unpivot(["device_token", "unix_ts"], list(MEASURES), "measure", "value") \
        .where(F.col("value").isNotNull())


# ---------------------------------------------------------------- queries

def _inputs(spark: SparkSession, root: str):
    return (read_table(spark, root, "air_feed", parallel=True), read_table(spark, root, "air_devices"),
            read_table(spark, root, "dst_calendar"))


def localised(spark: SparkSession, root: str) -> DataFrame:
    feed, registry, calendar = _inputs(spark, root)
    active, _ = route(enrich(readings(feed), registry))
    return localize(active, calendar)


def flatten_devices_query(spark: SparkSession, root: str) -> DataFrame:
    return readings(read_table(spark, root, "air_feed", parallel=True))


def enrich_and_route_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write active and inactive readings as separate outputs in one pass
    (``route=active`` and ``route=inactive`` folders); return their union."""
    out = out_dir or new_run_dir(spark, "enrich_and_route")
    feed, registry, _ = _inputs(spark, root)
    enriched = enrich(readings(feed), registry).select(*ENRICHED_COLUMNS)
    enriched.withColumn("route", F.when(F.col("active_flag") == 1, F.lit("active")).otherwise(F.lit("inactive"))) \
        .write.mode("errorifexists").partitionBy("route").parquet(f"{out}/routes")
    return spark.read.parquet(f"{out}/routes").select(*ENRICHED_COLUMNS)


def enrich_and_route_query(spark: SparkSession, root: str) -> DataFrame:
    return enrich_and_route_job(spark, root)


def localize_readings_query(spark: SparkSession, root: str) -> DataFrame:
    return localised(spark, root).select(*LOCAL_COLUMNS)


def latest_reading_job(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Upsert the newest readings into the latest-reading table (a snapshot
    per run under ``table_dir``), keyed by device and account, ties kept."""
    store = BatchStore(spark, table_dir or new_run_dir(spark, "latest_reading"))
    return upsert_snapshot(store, "latest", latest_reading(localised(spark, root)),
                           lambda prev, new: upsert_keep_ties(prev, new, ["device_id", "account_id"], "unix_ts"))


def latest_reading_query(spark: SparkSession, root: str) -> DataFrame:
    return latest_reading_job(spark, root)


def silent_devices_query(spark: SparkSession, root: str) -> DataFrame:
    return silent_devices(read_table(spark, root, "air_devices"), localised(spark, root))


def hourly_totals_query(spark: SparkSession, root: str) -> DataFrame:
    return hourly_totals(localised(spark, root))


def daily_rollup_query(spark: SparkSession, root: str) -> DataFrame:
    return daily_rollup(hourly_totals(localised(spark, root)))


def monthly_rollup_query(spark: SparkSession, root: str) -> DataFrame:
    return monthly_rollup(daily_rollup(hourly_totals(localised(spark, root))))


def inactive_readings_query(spark: SparkSession, root: str) -> DataFrame:
    feed, registry, calendar = _inputs(spark, root)
    enriched = materialize(spark, enrich(readings(feed), registry), "enriched")
    active, _ = route(enriched)
    return inactive_readings(enriched, localize(active, calendar))


def raw_archive_query(spark: SparkSession, root: str) -> DataFrame:
    return raw_archive(readings(read_table(spark, root, "air_feed", parallel=True)))


def air_quarantine_query(spark: SparkSession, root: str) -> DataFrame:
    return quarantine(read_table(spark, root, "air_feed", parallel=True))


def reading_unpivot_query(spark: SparkSession, root: str) -> DataFrame:
    return unpivot_readings(readings(read_table(spark, root, "air_feed", parallel=True)))


# ------------------------------ the same results in SQL (DuckDB), for tests
# The batch queries stated over the raw tables air_feed, air_devices and
# dst_calendar; tests run them in DuckDB and compare.

_READINGS_SQL = r"""
msgs AS (
  SELECT from_json(msg_value, '{"devices":[{"deviceId":"VARCHAR","data":[["DOUBLE"]]}]}') AS m
  FROM air_feed WHERE json_valid(msg_value) AND json_type(msg_value) = 'OBJECT'
),
dev AS (SELECT unnest(m.devices) AS d FROM msgs),
rd AS (SELECT d.deviceId AS device_token, unnest(d.data) AS r FROM dev),
readings AS (
  SELECT DISTINCT device_token, TRY_CAST(trunc(r[1]) AS BIGINT) AS unix_ts,
         r[2] AS particles, r[3] AS temperature, r[4] AS humidity
  FROM rd WHERE r IS NOT NULL
),
enriched AS (
  SELECT r.device_token, a.device_id, a.account_id, a.active_flag, r.unix_ts,
         r.particles, r.temperature, r.humidity,
         CASE WHEN r.unix_ts <= 253402300799 THEN strftime(make_timestamp(r.unix_ts * 1000000), '%Y%m%d%H') END AS utc_hour,
         CASE WHEN r.unix_ts <= 253402300799 THEN strftime(make_timestamp(r.unix_ts * 1000000), '%Y%m%d') END AS utc_date,
         CASE WHEN r.unix_ts <= 253402300799 THEN strftime(make_timestamp(r.unix_ts * 1000000), '%Y') END AS utc_year,
         a.gmt_offset, a.dst_offset
  FROM readings r JOIN air_devices a ON r.device_token = a.device_token
),
loc0 AS (
  SELECT e.*, TRY_CAST(trunc(e.unix_ts + (CASE WHEN e.unix_ts BETWEEN c.dst_start_ts AND c.dst_end_ts
                                             THEN e.dst_offset ELSE e.gmt_offset END) * 3600) AS BIGINT) AS local_epoch
  FROM enriched e JOIN dst_calendar c ON c.year = TRY_CAST(e.utc_year AS INTEGER)
  WHERE e.active_flag = 1
),
loc AS (
  SELECT device_id, account_id, device_token, unix_ts, particles, temperature, humidity, local_epoch,
         make_timestamp(local_epoch * 1000000) AS local_ts,
         strftime(make_timestamp(local_epoch * 1000000), '%Y%m%d') AS local_date,
         strftime(make_timestamp(local_epoch * 1000000), '%H') AS local_hour
  FROM loc0
),
hourly AS (
  SELECT device_id, account_id, local_date, local_hour,
         coalesce(sum(particles), 0.0) AS total_particles, count(*) AS n_records, count(particles) AS n_valued
  FROM loc WHERE local_date IS NOT NULL GROUP BY ALL
),
daily AS (
  SELECT device_id || '_' || substr(local_date, 1, 6) || '_' || local_date AS device_key,
         device_id, substr(local_date, 1, 6) AS month, local_date,
         sum(total_particles) / sum(n_records) AS avg_particles, sum(n_records) AS n_records
  FROM hourly GROUP BY device_id, local_date
)
"""

FLATTEN_DEVICES_SQL = "WITH " + _READINGS_SQL + "SELECT * FROM readings"

ENRICH_AND_ROUTE_SQL = "WITH " + _READINGS_SQL + """
SELECT device_token, device_id, account_id, active_flag, unix_ts, particles, temperature, humidity,
       utc_hour, utc_date, utc_year FROM enriched"""

LOCALIZE_READINGS_SQL = "WITH " + _READINGS_SQL + "SELECT * FROM loc"

LATEST_READING_SQL = "WITH " + _READINGS_SQL + """
SELECT device_id, account_id, device_token, unix_ts, particles, temperature, humidity, local_ts
FROM loc WHERE (device_id, account_id, unix_ts) IN
  (SELECT (device_id, account_id, max(unix_ts)) FROM loc GROUP BY device_id, account_id)"""

HOURLY_TOTALS_SQL = "WITH " + _READINGS_SQL + "SELECT * FROM hourly"

DAILY_ROLLUP_SQL = "WITH " + _READINGS_SQL + "SELECT * FROM daily"

MONTHLY_ROLLUP_SQL = "WITH " + _READINGS_SQL + """
SELECT device_id || '_' || substr(month, 1, 4) || '_' || month AS device_key,
       device_id, substr(month, 1, 4) AS year, month,
       sum(avg_particles * n_records) / sum(n_records) AS avg_particles, sum(n_records) AS n_records
FROM daily GROUP BY device_id, month"""

INACTIVE_READINGS_SQL = "WITH " + _READINGS_SQL + """
SELECT device_token, device_id, unix_ts, particles, temperature, humidity, utc_date, utc_year
FROM enriched WHERE device_token NOT IN (SELECT device_token FROM loc)"""

READING_UNPIVOT_SQL = "WITH " + _READINGS_SQL + """
SELECT device_token, unix_ts, measure, value FROM (
  SELECT device_token, unix_ts, 'particles' AS measure, particles AS value FROM readings
  UNION ALL SELECT device_token, unix_ts, 'temperature', temperature FROM readings
  UNION ALL SELECT device_token, unix_ts, 'humidity', humidity FROM readings) WHERE value IS NOT NULL"""

HOURLY_AVERAGES_SQL = "WITH " + _READINGS_SQL + """
SELECT device_id || '_' || local_date || '_' || local_hour AS device_key, device_id, local_date, local_hour,
       sum(total_particles) / sum(n_records) AS avg_particles, sum(n_records) AS n_records
FROM hourly GROUP BY device_id, local_date, local_hour"""

RAW_ARCHIVE_SQL = "WITH " + _READINGS_SQL + """
SELECT device_token || '_' || CAST(unix_ts AS VARCHAR) AS device_key, device_token,
       CAST(unix_ts AS VARCHAR) AS unix_ts,
       coalesce(CAST(particles AS VARCHAR), '0.0') AS particles,
       coalesce(CAST(temperature AS VARCHAR), '0.0') AS temperature,
       coalesce(CAST(humidity AS VARCHAR), '0.0') AS humidity,
       CASE WHEN unix_ts <= 253402300799 THEN strftime(make_timestamp(unix_ts * 1000000), '%Y') END AS utc_year
FROM readings"""
