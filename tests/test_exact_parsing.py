"""Payloads and values at the edge of what the parsers accept; all are made up for the tests."""

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from sluice.functions.columns import split_to_columns
from sluice.functions.text import double_text, parse_plain_decimal
from sluice.plans import claims, registry
from sluice.sources.streams import table_stream

GOOD = '{"version":"1","filterID":"F","batteryLife":2.5,"batteryLifeTS":7,"sensorData":{"data":[[1,2,3]]}}'


def test_context_arrays_must_be_exact(spark):
    entry = '{"contextCode":"CAMMCLNT","componentiD1":"C9"}'
    texts = [f"[{entry}]", f" [{entry}]\n", f"[{entry}] junk", f"[{entry}]".replace('"', "'"), entry]
    rows = spark.createDataFrame([(t,) for t in texts], "client_ctx string").select(claims.client_code().alias("c")).collect()
    assert [r.c for r in rows] == ["C9", "C9", None, None, None]


def test_number_text_reads_back(spark):
    values = [0.0, -0.5, 27.3, 1e-20, 1.2345678901234568e-05, -3e-4, 1e7, 1.5e10, 123456789012.25, 1e300, 5e-324]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", double_text("x").alias("t")).collect()
    assert all(float(r.t) == r.x and "E" not in r.t and r.t[-2:] != "." for r in rows)
    assert [r.t for r in rows][5:9] == ["-0.0003", "10000000.0", "15000000000.0", "123456789012.25"]
    assert spark.createDataFrame([("1.5\n",)], "x string").select(parse_plain_decimal("x")).first()[0] is None


def test_null_account_and_literal_separator(spark):
    devices = spark.createDataFrame([(None, "a", 1), (None, "a", 2), (5, None, 3)], "account_id long, device_token string, device_id long")
    assert {r.account_id: r.devices for r in registry.account_device_map(devices).collect()} == {None: {"a": 2}, 5: {}}
    row = split_to_columns(spark.createDataFrame([("ab|c",)], "x string"), "x", "|", ["p", "q"]).first()
    assert (row.p, row.q) == ("ab", "c")


def test_tables_stream_from_a_file_or_a_folder(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    spark.range(30).repartition(3).write.parquet(f"{root}/parts.parquet")
    spark.range(30).coalesce(1).write.parquet(f"{root}/one")
    file = next(f for f in os.listdir(f"{root}/one") if f.endswith(".parquet"))
    shutil.copy(f"{root}/one/{file}", f"{root}/single.parquet")
    for table in ("parts", "single"):
        name = f"streamed_{table}"
        query = table_stream(spark, root, table).writeStream.format("memory").queryName(name).trigger(availableNow=True).start()
        query.awaitTermination()
        assert sorted(r.id for r in spark.table(name).collect()) == list(range(30))
