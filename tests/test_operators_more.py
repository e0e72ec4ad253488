import datetime
import os
import tempfile

from pyspark.sql import functions as F

from sluice.functions import dates
from sluice.operators import partitioning, reshape, windows
from sluice.streaming import runner


def test_rank_and_top_n(spark):
    df = spark.createDataFrame([("d1", "a", 300), ("d1", "b", 200), ("d1", "c", 200), ("d1", "e", 100),
                                ("d2", "f", 50)], "dept string, name string, salary int")
    r = {x.name: (x["rank"], x.dense_rank) for x in windows.rank_within(df, "dept", [F.col("salary").desc()]).collect()}
    assert r["a"] == (1, 1) and r["b"] == (2, 2) and r["c"] == (2, 2) and r["e"] == (4, 3)
    top = windows.top_n_per_key(df, "dept", [F.col("salary").desc(), F.col("name")], 2).collect()
    assert sorted(x.name for x in top) == ["a", "b", "f"]


def test_maps_groups_describe(spark):
    df = spark.createDataFrame([("g", "k1", 1), ("g", "k1", 5), ("g", "k2", 2), ("h", None, 3)],
                               "grp string, key string, v int")
    m = {x.grp: dict(x.map) for x in reshape.collect_map(df, "grp", "key", "v").collect()}
    assert m == {"g": {"k1": 5, "k2": 2}}
    words = spark.createDataFrame([("apple",), ("avocado",), ("kiwi",)], "w string")
    g = {x.group: x.members for x in reshape.group_by_expr(words, F.substring("w", 1, 1), "w").collect()}
    assert g == {"a": ["apple", "avocado"], "k": ["kiwi"]}
    d = {x.column: x for x in reshape.describe(df, ["v"]).collect()}
    assert d["v"]["count"] == 4 and d["v"]["min"] == 1.0 and d["v"]["max"] == 5.0
    assert reshape.top_k(df, [F.col("v").desc()], 2).count() == 2
    a, b = reshape.random_split(df, [0.5, 0.5], seed=1)
    assert a.count() + b.count() == 4


def test_bucket_counts(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "k int")
    got = {x.bucket: x["keys"] for x in partitioning.keys_per_bucket(df, "k", partitioning.threshold_bucket("k")).collect()}
    assert got == {0: 1, 1: 2}
    out = tempfile.mkdtemp(prefix="buckets-")
    partitioning.write_bucketed(df, out + "/t", partitioning.threshold_bucket("k"))
    assert {"bucket=0", "bucket=1"} <= set(os.listdir(out + "/t"))


def test_date_windows(spark):
    row = spark.createDataFrame([(datetime.datetime(2026, 3, 1, 12, 0), datetime.datetime(2026, 3, 1, 12, 30))],
                                "ts timestamp, asof timestamp").select(
        dates.within_last("ts", "asof", 1.0).alias("in1"),
        dates.within_last("ts", "asof", 0.25).alias("in_q"),
        dates.days_between(F.lit("2026-03-10").cast("date"), F.lit("2026-03-01").cast("date")).alias("d"),
        dates.years_between_truncated(F.lit("2026-03-01").cast("date"), F.lit("2020-03-02").cast("date")).alias("y"),
        dates.to_epoch("ts").alias("e"),
        dates.format_timestamp("ts", "EEEE MMMM").alias("f"),
        *dates.fixed_offset_local(F.lit(1772366400), -4.0)).first()
    # 2190 days / 365 truncates to 6, although only 5 calendar years have passed
    assert row.in1 is True and row.in_q is False and row.d == 9 and row.y == 6
    assert row.e == 1772366400 and row.f == "Sunday March"
    assert row.local_hour == "08" and row.local_date == datetime.date(2026, 3, 1)


def test_directory_stream_counts(spark):
    src = tempfile.mkdtemp(prefix="zips-")
    for i, rows in enumerate([[("7001",), ("7002",)], [("7001",)]]):
        spark.createDataFrame(rows, "zip string").coalesce(1).write.mode("overwrite").json(f"{src}/b{i}")
    stream = spark.readStream.schema("zip string").option("recursiveFileLookup", "true").json(src)
    out = tempfile.mkdtemp(prefix="zipcounts-")
    got = {}

    def collect(batch, _):
        got.update({r.zip: r["count"] for r in batch.collect()})

    runner.run_stream(runner.directory_counts(stream, "zip"), "memory", out + "/cp", mode="complete",
                      callback=collect)
    assert got == {"7001": 2, "7002": 1}
