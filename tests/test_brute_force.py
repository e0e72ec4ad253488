"""Queries without a SQL statement of their result, checked against a plain
Python computation over the same rows."""

import json
from sluice.streaming import notes as notes_stream
from sluice.streaming import sensor as sensor_stream

FIELDS = ("version", "filterID", "batteryLife", "batteryLifeTS", "sensorData")


def _valid(payload):
    if payload is None:
        return None
    text = payload.strip()
    if not (text.startswith("{") and text.endswith("}")):
        return None
    try:
        msg = json.loads(text)
    except ValueError:
        return None
    if not isinstance(msg, dict) or any(msg.get(f) is None for f in FIELDS):
        return None
    return msg


def test_rekey_values_equal_parsed_messages(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/sensor_feed.parquet").toPandas()
    expected = {}
    for part, off, payload in zip(feed.kafka_partition, feed.msg_offset, feed.msg_value):
        msg = _valid(payload)
        if msg is not None:
            expected[(int(part), int(off))] = (msg["filterID"], {f: msg[f] for f in FIELDS})
    got = sensor_stream.sensor_rekey_query(spark, sf001).toPandas()
    assert len(got) == len(expected)
    for part, off, key, value in zip(got.kafka_partition, got.msg_offset, got.key, got.value):
        exp_key, exp_value = expected[(int(part), int(off))]
        assert key == exp_key
        parsed = json.loads(value)
        assert set(parsed) == set(FIELDS)
        assert parsed["sensorData"]["data"] == exp_value["sensorData"]["data"]
        assert float(parsed["batteryLife"]) == float(exp_value["batteryLife"])
        assert int(parsed["batteryLifeTS"]) == int(exp_value["batteryLifeTS"])


def test_upper_matches_full_case_mapping(spark, sf001):
    notes = spark.read.parquet(f"{sf001}/note_texts.parquet").toPandas()
    expected = {int(i): (t.upper() if t is not None else None) for i, t in zip(notes.inst_note_ver_id, notes.note_text)}
    got = notes_stream.stream_map_values_query(spark, sf001).toPandas()
    assert len(got) == len(expected)
    for i, upper in zip(got.inst_note_ver_id, got.upper):
        assert upper == expected[int(i)]


def _is_object(payload):
    if payload is None:
        return False
    text = payload.strip()
    if not (text.startswith("{") and text.endswith("}")):
        return False
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_air_quarantine_matches_python(spark, sf001):
    from sluice.plans import telemetry
    feed = spark.read.parquet(f"{sf001}/air_feed.parquet").toPandas()
    expected = {(int(p), int(o)) for p, o, v in zip(feed.kafka_partition, feed.msg_offset, feed.msg_value)
                if not _is_object(v)}
    got = telemetry.air_quarantine_query(spark, sf001).toPandas()
    assert {(int(p), int(o)) for p, o in zip(got.kafka_partition, got.msg_offset)} == expected
    assert got.error_message.notna().all()


def test_offset_audit_laws(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/sensor_feed.parquet").toPandas()
    audit = sensor_stream.sensor_offset_audit_query(spark, sf001).toPandas()
    for part, rows in audit.groupby("kafka_partition"):
        offs = feed[feed.kafka_partition == part].msg_offset
        rows = rows.sort_values("from_offset")
        assert rows.from_offset.iloc[0] == offs.min() and rows.until_offset.iloc[-1] == offs.max() + 1
        assert (rows.from_offset.iloc[1:].values == rows.until_offset.iloc[:-1].values).all()


def test_account_device_map_matches_python(spark, sf001):
    from sluice.plans import registry
    devices = spark.read.parquet(f"{sf001}/air_devices.parquet").toPandas()
    expected = {}
    for acc, tok, dev in zip(devices.account_id, devices.device_token, devices.device_id):
        m = expected.setdefault(int(acc), {})
        if tok is not None:
            m[tok] = max(m.get(tok, dev), dev)
    got = {int(r.account_id): (dict(r.devices), r.n_devices)
           for r in registry.account_device_map_query(spark, sf001).collect()}
    assert got.keys() == expected.keys()
    for acc, m in expected.items():
        assert got[acc] == (m, len(m))
