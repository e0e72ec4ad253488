import glob

from sluice.llm import shards
from sluice.session import new_run_dir


def make(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, shard int, depth int")


def test_only_buckets_above_the_limit_split(spark, monkeypatch):
    monkeypatch.setattr(shards, "STEP_BITS", 3)  # several passes on few rows
    rows = [(i, "x" * (i % 90), 1, 1) for i in range(3000)] + [(None, None, 1, 1), (None, "no id", 1, 1), (9, None, 2, 2)]
    got = shards.assign_shards(make(spark, rows), max_bytes=2000).collect()
    assert len(got) == len(rows)
    size = {}
    for r in got:
        size[r.shard] = size.get(r.shard, 0) + r.n_bytes
    assert not any(r.oversized for r in got) and max(size.values()) <= 2000
    for shard in size:  # the bucket that was split to make this shard was too large
        assert sum(v for k, v in size.items() if k.startswith(shard[:-1])) > 2000
        assert not any(k != shard and k.startswith(shard) for k in size)


def test_rows_that_cannot_be_parted(spark):
    rows = [(1, "y" * 50, 0, 0)] * 100 + [(2, "z" * 500, 0, 0)] + [(i, "a", 0, 0) for i in range(3, 60)]
    got = shards.assign_shards(make(spark, rows), max_bytes=100).collect()
    assert len(got) == len(rows)
    assert {r.doc_id for r in got if r.oversized} == {1, 2}
    assert {r.doc_id for r in got if r.shard == next(x.shard for x in got if x.doc_id == 1)} == {1}


def test_small_and_empty_tables(spark):
    assert {r.shard for r in shards.assign_shards(make(spark, [(1, "a", 0, 0), (2, "b", 0, 0)])).collect()} == {""}
    assert shards.assign_shards(make(spark, [])).count() == 0


def test_written_shards_read_back(spark):
    docs = make(spark, [(i, "x" * 40, 1, 1) for i in range(100)])
    path = new_run_dir(spark, "shards")
    written = shards.write_shards(docs, path, max_bytes=1500)
    assert len(glob.glob(f"{path}/shard=b*/*.parquet")) == len(glob.glob(f"{path}/shard=b*")) >= 3
    assert sorted(r.doc_id for r in written.collect()) == list(range(100))
    sizes = [r.n for r in written.groupBy("shard").agg({"n_bytes": "sum"}).toDF("shard", "n").collect()]
    assert sum(sizes) == 4000 and max(sizes) <= 1500
    assert shards.write_shards(docs.limit(0), new_run_dir(spark, "no-shards")).count() == 0
