import datetime

import pytest

from sluice.plans import telemetry
from tests.oracle import assert_same, duckdb_result

CASES = [
    ("flatten_devices_query", "FLATTEN_DEVICES_SQL"),
    ("enrich_and_route_query", "ENRICH_AND_ROUTE_SQL"),
    ("localize_readings_query", "LOCALIZE_READINGS_SQL"),
    ("latest_reading_query", "LATEST_READING_SQL"),
    ("hourly_totals_query", "HOURLY_TOTALS_SQL"),
    ("daily_rollup_query", "DAILY_ROLLUP_SQL"),
    ("monthly_rollup_query", "MONTHLY_ROLLUP_SQL"),
    ("inactive_readings_query", "INACTIVE_READINGS_SQL"),
    ("reading_unpivot_query", "READING_UNPIVOT_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_telemetry_matches_sql(spark, sf001, fn, sql):
    got = getattr(telemetry, fn)(spark, sf001)
    assert_same(got, duckdb_result(sf001, getattr(telemetry, sql)))


FEED = "topic string, kafka_partition int, msg_offset bigint, msg_key string, msg_value string, ingest_ts timestamp"


def _feed(spark, payloads):
    ts = datetime.datetime(2026, 3, 1, 12, 0)
    return spark.createDataFrame([("indoor-air", 0, i, None, p, ts) for i, p in enumerate(payloads)], FEED)


def test_quarantine_and_flatten_edges(spark):
    payloads = [
        '{"devices":[{"deviceId":"t1","data":[[1772354279.9,1.5,20.0,30.0],[1772354279,1.5,20.0,30.0]]}]}',
        '{"devices":[{"deviceId":"t1","data":[[1772354300,null,21.0]]}]}',  # null and missing positions
        '{"devices":null}',                   # well-formed, no readings
        '{}',                                 # well-formed, no readings
        '{"devices":[{"deviceId":"t2"',       # truncated
        'ERR payload unavailable',            # plain text
        None,                                 # null payload
        '{"devices":[]} trailing',            # not exactly one object
    ]
    feed = _feed(spark, payloads)
    q = {r.msg_offset for r in telemetry.quarantine(feed).collect()}
    assert q == {4, 5, 6, 7}
    rows = sorted(telemetry.readings(feed).collect(), key=lambda r: r.unix_ts)
    assert [(r.unix_ts, r.particles, r.humidity) for r in rows] == [(1772354279, 1.5, 30.0), (1772354300, None, None)]


def test_localize_uses_dst_offset_and_drops_unknown_years(spark):
    reg = spark.createDataFrame([(1, 10, "t1", -5.0, -4.0, 1), (2, 10, "t2", 5.5, None, 1), (3, 11, "t3", 0.0, 0.0, 0)],
                                "device_id bigint, account_id bigint, device_token string, gmt_offset double, "
                                "dst_offset double, active_flag int")
    cal = spark.createDataFrame([(2026, 1773000000, 1790000000)], "year int, dst_start_ts bigint, dst_end_ts bigint")
    rd = spark.createDataFrame([("t1", 1772000000, 1.0, None, None), ("t1", 1773000000, 2.0, None, None),
                                ("t2", 1773000000, None, None, None), ("t1", 1700000000, 3.0, None, None),
                                ("t3", 1772000000, 4.0, None, None), ("t9", 1772000000, 5.0, None, None),
                                ("t1", 1772000000000, 6.0, None, None)],
                               "device_token string, unix_ts bigint, particles double, temperature double, humidity double")
    enriched = telemetry.enrich(rd, reg)
    assert enriched.count() == 6
    active, inactive = telemetry.route(enriched)
    local = {(r.device_token, r.unix_ts): r for r in telemetry.localize(active, cal).collect()}
    assert local[("t1", 1772000000)].local_epoch == 1772000000 - 5 * 3600
    assert local[("t1", 1773000000)].local_epoch == 1773000000 - 4 * 3600
    assert local[("t2", 1773000000)].local_epoch is None
    assert ("t1", 1700000000) not in local and ("t1", 1772000000000) not in local
    inact = telemetry.inactive_readings(enriched, telemetry.localize(active, cal)).collect()
    assert {r.device_token for r in inact} == {"t3"}


def test_silent_devices_include_the_last_hour_and_unheard_ones(spark):
    devices = spark.createDataFrame([(1, 10, 1), (2, 10, 1), (3, 11, 1), (4, 11, 1), (5, 12, 0)],
                                    "device_id bigint, account_id bigint, active_flag int")
    local = spark.createDataFrame([(1, 7200), (1, 100), (1, 7200), (2, 3600), (3, 3599)], "device_id bigint, unix_ts bigint")
    got = {r.device_id: (r.last_seen and r.last_seen.timestamp(), r.silent_seconds, r.recent)
           for r in telemetry.silent_devices(devices, local).collect()}
    assert got == {1: (7200, 0, True), 2: (3600, 3600, True), 3: (3599, 3601, False), 4: (None, None, False)}
    assert {r.recent for r in telemetry.silent_devices(devices, local.limit(0)).collect()} == {False}
