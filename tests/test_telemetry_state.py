import os
import tempfile

from pyspark.sql import functions as F

from sluice.plans import telemetry as tm
from sluice.streaming import telemetry as st
from tests.oracle import assert_same


def _full_hourly(spark, root):
    return st.merge_partials(
        tm.hourly_totals(tm.localised(spark, root)).drop("account_id").drop("n_valued"))


def test_day_batches_equal_full_recompute(spark, sf0001):
    got = st.incremental_hourly_rollup_query(spark, sf0001)
    assert_same(got, _full_hourly(spark, sf0001).toPandas())


def test_backfill_state_equals_one_by_one(spark, sf0001):
    a, b = tempfile.mkdtemp(prefix="bf-"), tempfile.mkdtemp(prefix="seq-")
    fast = st.incremental_hourly_rollup_job(spark, sf0001, state_dir=a)
    slow = st.incremental_hourly_rollup_job(spark, sf0001, state_dir=b, one_by_one=True)
    assert_same(fast, slow.toPandas())
    cols = ["batch_id", "device_id", "local_date", "local_hour", "total_particles", "n_records", "n_valued"]
    pa = spark.read.parquet(a + "/partials").select(*cols)
    pb = spark.read.parquet(b + "/partials").select(*cols)
    assert_same(pa, pb.toPandas())


def test_each_batch_emits_its_touched_hours(spark, sf0001):
    states = [tempfile.mkdtemp(prefix="hours-") for _ in range(2)]
    for state_dir, one_by_one in zip(states, (False, True)):
        st.incremental_hourly_rollup_job(spark, sf0001, state_dir=state_dir, one_by_one=one_by_one)
    at_once, in_turn = (st.air_store(spark, s).read("emitted") for s in states)
    assert_same(at_once, in_turn.select(*at_once.columns).toPandas())


def test_touched_hours_hold_the_average_so_far(spark):
    partials = spark.createDataFrame([(1, 7, "2025-01-01", "00", 10.0, 2, 2), (1, 7, "2025-01-01", "01", 5.0, 1, 1),
                                      (3, 7, "2025-01-01", "00", 20.0, 1, 1)],
                                     "batch_id bigint, device_id bigint, local_date string, local_hour string, "
                                     "total_particles double, n_records bigint, n_valued bigint")
    got = {(r.batch_id, r.device_key): (r.avg_particles, r.n_records) for r in st.touched_hours(partials).collect()}
    assert got == {(1, "7_2025-01-01_00"): (5.0, 2), (1, "7_2025-01-01_01"): (5.0, 1), (3, "7_2025-01-01_00"): (10.0, 3)}


def test_rerun_batch_changes_nothing(spark, sf0001):
    state = st.air_store(spark, tempfile.mkdtemp(prefix="air-state-"))
    feed = spark.read.parquet(f"{sf0001}/air_feed.parquet")
    reg = spark.read.parquet(f"{sf0001}/air_devices.parquet")
    cal = spark.read.parquet(f"{sf0001}/dst_calendar.parquet")
    first = feed.where(F.col("msg_offset") % 2 == 0)
    second = feed.where(F.col("msg_offset") % 2 == 1)
    st.merge_air_batch(spark, state, first, 0, reg, cal)
    st.merge_air_batch(spark, state, second, 1, reg, cal)
    before = st.hourly_table(spark, state).toPandas()
    st.merge_air_batch(spark, state, second, 1, reg, cal)  # replay of the last batch
    assert_same(st.hourly_table(spark, state), before)
    assert_same(st.hourly_table(spark, state), _full_hourly(spark, sf0001).toPandas())


def stage_parts(spark, parts, stage, table):
    """Write each DataFrame as one Parquet file named <table>-<i>.parquet in stage."""
    for i, part in enumerate(parts):
        tmp = tempfile.mkdtemp(prefix="part-")
        part.coalesce(1).write.mode("overwrite").parquet(tmp + "/out")
        f = [x for x in os.listdir(tmp + "/out") if x.endswith(".parquet")][0]
        os.link(os.path.join(tmp, "out", f), os.path.join(stage, f"{table}-{i}.parquet"))


def test_streaming_ingest_many_batches_and_restart(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/air_feed.parquet")
    parts = [feed.where(F.col("msg_offset") % 3 == i) for i in range(3)]
    stage = tempfile.mkdtemp(prefix="air-stage-")
    stage_parts(spark, parts[:2], stage, "air_feed")
    state_dir = tempfile.mkdtemp(prefix="air-ingest-")
    kw = dict(state_dir=state_dir, source_dir=stage, max_files_per_trigger=1, glob="air_feed-*.parquet", compact_every=1)
    st.telemetry_ingest_job(spark, sf0001, **kw)
    # a stop, more data, and a restart from the checkpoint
    later = tempfile.mkdtemp(prefix="air-late-")
    stage_parts(spark, [parts[2]], later, "air_feed")
    os.link(os.path.join(later, "air_feed-0.parquet"), os.path.join(stage, "air_feed-2.parquet"))
    st.telemetry_ingest_job(spark, sf0001, **kw)
    state = st.air_store(spark, state_dir)
    assert_same(st.hourly_table(spark, state), _full_hourly(spark, sf0001).toPandas())
    assert state.read("offsets").select("batch_id").distinct().count() == 3
    assert state.read("quarantine").count() == tm.quarantine(feed).count()
    latest = st.latest_table(spark, state).drop("local_ts")
    assert_same(latest, tm.latest_reading(tm.localised(spark, sf0001)).drop("local_ts").toPandas())


def test_unlocalised_readings_are_those_without_a_localised_equal(spark):
    readings = spark.createDataFrame(
        [(token, at, particles, None, 40.0) for token in ("once", "off", "twice", "other-id", "no-id", "no-offset", "unknown")
         for at in (1735689600, 1750000000, 1900000000, None) for particles in (1.5, None)],
        "device_token string, unix_ts bigint, particles double, temperature double, humidity double")
    registry = spark.createDataFrame(
        [("once", 1, 1), ("off", 2, 0), ("twice", 3, 1), ("twice", 3, 0), ("other-id", 4, 1), ("other-id", 5, None),
         ("no-id", None, 1), ("no-id", None, 0), ("no-offset", 6, 1), (None, 7, 1), (None, 7, 1)],
        "device_token string, device_id bigint, active_flag int") \
        .selectExpr("*", "7L AS account_id", "IF(device_id = 6, NULL, -5.0D) AS gmt_offset", "-4.0D AS dst_offset")
    calendar = spark.createDataFrame([(2025, 1741503600, 1762063200), (2025, 1741503600, 1762063200)],
                                     "year int, dst_start_ts bigint, dst_end_ts bigint")
    enriched = tm.enrich(readings, registry)
    local = tm.localize(tm.route(enriched)[0], calendar)
    key = ("device_id", *tm.READING_COLUMNS)
    done = {tuple(r[c] for c in key) for r in local.where("local_date IS NOT NULL").collect()}
    expected = sorted(str(tuple(r[c] for c in key)) for r in enriched.collect() if tuple(r[c] for c in key) not in done)
    got = st.unlocalised_readings(enriched, local, registry, calendar).collect()
    assert len(expected) > 20 and sorted(str(tuple(r[c] for c in key)) for r in got) == expected


def test_unlocalised_readings_need_no_shuffle_where_tokens_are_registered_once(spark, sf0001):
    registry, calendar = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("air_devices", "dst_calendar"))
    enriched = tm.enrich(tm.readings(spark.read.parquet(f"{sf0001}/air_feed.parquet"), distinct=False), registry)
    local = tm.localize(tm.route(enriched)[0], calendar)
    plan = st.unlocalised_readings(enriched, local, registry, calendar)._jdf.queryExecution().executedPlan().toString()
    assert "LeftAnti" in plan and "hashpartitioning" not in plan


def test_a_batch_reads_its_readings_once(spark, sf0001, monkeypatch):
    store = st.air_store(spark, tempfile.mkdtemp(prefix="air-once-"))
    read = []
    monkeypatch.setattr(store, "read_attempt", lambda table, *at: read.append(table) or type(store).read_attempt(store, table, *at))
    feed, registry, calendar = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("air_feed", "air_devices", "dst_calendar"))
    st.merge_air_batch(spark, store, feed, 0, registry, calendar)
    assert read == ["partials"]
    assert store.read("archive").count() == store.read("readings").count() == tm.readings(feed).count()
