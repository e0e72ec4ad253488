import datetime

import pytest
from pyspark.sql import functions as F

from sluice.functions import columns as cf
from sluice.functions import dates as df_
from sluice.operators import compare, partitioning, relational, reshape


@pytest.fixture(scope="module")
def pair(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], "id int, value string")
    right = spark.createDataFrame([(3, "x"), (4, "y"), (4, "z"), (5, "v"), (6, "w")], "id int, value string")
    return left, right


def test_join_kinds(spark, pair):
    left, right = pair
    assert left.join(right, "id", "inner").count() == 3          # duplicate keys multiply
    assert left.join(right, "id", "left").count() == 5
    assert left.join(right, "id", "right").count() == 5
    full = relational.join_full_coalesced(left, right, "id")
    assert sorted(r.id for r in full.collect()) == [1, 2, 3, 4, 4, 5, 6]
    assert sorted(r.id for r in left.join(right, "id", "left_semi").collect()) == [3, 4]
    assert sorted(r.id for r in left.join(right, "id", "left_anti").collect()) == [1, 2]


def test_null_safe_theta_and_roles(spark):
    a = spark.createDataFrame([(None, 1), (2, 2)], "k int, v int")
    b = spark.createDataFrame([(None, 9), (3, 8)], "k int, w int")
    assert relational.join_null_safe(a, b, "k").count() == 1
    nation = spark.createDataFrame([(i,) for i in range(5)], "k int")
    theta = relational.join_theta(nation.alias("l"), nation.select(F.col("k").alias("k2")),
                                  lambda l, r: l["k"] != r["k2"])
    assert theta.count() == 20
    matches = spark.createDataFrame([(1, "p1", "p2")], "matchId int, player1 string, player2 string")
    players = spark.createDataFrame([("p1", 1990), ("p2", 1985)], "player string, birthYear int")
    r = relational.join_two_roles(matches, players, "player1", "player2", "player", "birthYear").first()
    assert r.birthYear_difference == 5


def test_lookup_checks_size_and_keys(spark, pair):
    left, right = pair
    with pytest.raises(ValueError):
        relational.join_lookup(left, right, "id")               # right has a repeated key
    dim = right.dropDuplicates(["id"])
    assert relational.join_lookup(left, dim, "id").count() == 4
    with pytest.raises(ValueError):
        relational.join_lookup(left, dim, "id", strict=True)


def test_pivot_unpivot_round_trip(spark):
    visits = spark.createDataFrame([("museum", 12, "mon"), ("museum", 3, "tue"), ("museum", 5, "mon"), ("zoo", 40, "tue")],
                                   "place string, guests int, day string")
    wide = reshape.pivot_sum(visits, "place", "day", "guests", ["mon", "tue"])
    got = {r.place: (r.mon, r.tue) for r in wide.collect()}
    assert got == {"museum": (17, 3), "zoo": (None, 40)}
    long = reshape.unpivot(wide, ["place"], ["mon", "tue"], name="day", value="guests")
    assert long.count() == 3


def test_collect_dedupe_argmax(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "x"), ("b", None)], "name string, book string")
    got = {r.name: r.book_values for r in reshape.collect_values(df, "name", "book", distinct=True).collect()}
    assert got == {"a": ["x", "y"], "b": []}
    sales = spark.createDataFrame([(1, 5.0, "s"), (2, 5.0, "t"), (3, -1.0, "u")], "id int, v double, s string")
    assert reshape.arg_max(sales, "v", "id").first().id == 2
    assert reshape.min_max(sales.where("v < 0"), "v").first() == (-1.0, -1.0)
    d = reshape.dedupe_by(sales, "v", [F.col("id").desc()])
    assert sorted(r.id for r in d.collect()) == [2, 3]


def test_set_operations(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "x int")
    b = spark.createDataFrame([(2,), (None,)], "x int")
    assert sorted(r.x for r in compare.subtract_keep_duplicates(a, b).collect()) == [1, 1]
    assert a.subtract(b).count() == 1 and a.intersect(b).count() == 2
    assert a.union(b).distinct().count() == 3


def test_scalar_functions(spark):
    row = spark.createDataFrame([(-10, 7, 250.0, "2024-02-29", "2025-02-28")],
                                "a int, b int, speed double, dob string, asof string").select(
        cf.abs_mod("a", "b").alias("m"), cf.abs_mod("a", F.lit(0)).alias("m0"),
        cf.speed_class("speed").alias("sc"), cf.speed_class(F.lit(None).cast("double")).alias("sn"),
        df_.age_years(F.col("dob").cast("date"), F.col("asof").cast("date")).alias("age"),
        cf.composite_key(F.lit("t"), F.lit(1)).alias("k"),
        cf.composite_key(F.lit("t"), F.lit(None)).alias("kn")).first()
    assert (row.m, row.m0, row.sc, row.sn, row.age, row.k, row.kn) == (3, 0, "slow", None, 0, "t_1", None)


def test_date_functions(spark):
    r = spark.createDataFrame([("02-28-2026 13 05 09 123", "12:30:00", "20260301")], "a string, b string, c string") \
        .select(df_.parse_timestamp("a", "MM-dd-yyyy HH mm ss SSS").alias("ts"),
                df_.parse_timestamp("b", "HH:mm:ss").alias("t"),
                df_.parse_date("c", "yyyyMMdd").alias("d"),
                df_.parse_date(F.lit("bad"), "yyyyMMdd").alias("bad"),
                df_.align_to_week(F.lit("2025-01-09").cast("date"), datetime.date(2025, 1, 1)).alias("w")).first()
    assert r.ts == datetime.datetime(2026, 2, 28, 13, 5, 9, 123000)
    assert r.t == datetime.datetime(1970, 1, 1, 12, 30)
    assert r.d == datetime.date(2026, 3, 1) and r.bad is None and r.w == datetime.date(2025, 1, 8)


def test_buckets_and_profile(spark):
    df = spark.createDataFrame([("apple",), ("Kiwi",), ("",), ("9x",), (None,)], "name string")
    got = [r.b for r in df.select(partitioning.initial_bucket("name").alias("b")).collect()]
    assert got == [0, 10, 0, 0, 0]
    t = spark.createDataFrame([(None,), (1,), (2,), (5,)], "v int")
    assert [r.b for r in t.select(partitioning.threshold_bucket("v").alias("b")).collect()] == [0, 0, 1, 1]
    prof = partitioning.partition_profile(partitioning.rebalance(t, 2, how="round_robin"))
    assert sum(r.rows for r in prof.collect()) == 4


def test_nested_helpers(spark):
    df = spark.createDataFrame([(("J", "S"), ["a", "b"], 3), (("K", None), None, 4)],
                               "name struct<first:string,last:string>, hobbies array<string>, n int")
    assert cf.flatten_struct(df, "name").columns == ["hobbies", "n", "first", "last"]
    assert cf.explode_array(df, "hobbies").count() == 2
    lab = cf.explode_labelled(spark.createDataFrame([("c", 1, 2, 3)], "city string, Jan int, Feb int, Mar int"),
                              ["Jan", "Feb", "Mar"], ["Jan", "Feb", "Mar"], ["city"])
    assert [(r.label, r.value) for r in lab.collect()] == [("Jan", 1), ("Feb", 2), ("Mar", 3)]
    js = cf.encode_json(df.select("n"), key="n")
    assert cf.decode_json(js, "value", "n int").count() == 2
