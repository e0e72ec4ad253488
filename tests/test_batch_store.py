import os
import tempfile

from pyspark.sql import functions as F

from sluice.operators.state import BatchStore, Compacted, upsert_newest


def _rows(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v int")


def test_uncommitted_attempts_are_invisible(spark):
    store = BatchStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = store.new_attempt()
    store.write("t", _rows(spark, [1, 2]), 0, first)
    assert store.read("t") is None                      # nothing committed yet
    store.commit(0, first)
    assert sorted(r.v for r in store.read("t").collect()) == [1, 2]
    half = store.new_attempt()
    store.write("t", _rows(spark, [9]), 1, half)        # a batch that failed before its commit
    assert sorted(r.v for r in store.read("t").collect()) == [1, 2]


def test_rerun_supersedes_without_deleting(spark):
    root = tempfile.mkdtemp(prefix="store-")
    store = BatchStore(spark, root)
    a = store.new_attempt()
    store.write("t", _rows(spark, [1, 2]), 0, a)
    store.commit(0, a)
    b = store.new_attempt()
    store.write("t", _rows(spark, [3]), 0, b)           # the same batch run again
    store.commit(0, b)
    assert [r.v for r in store.read("t").collect()] == [3]
    folders = os.listdir(os.path.join(root, "t", "batch_id=0"))
    assert {f"attempt={a}", f"attempt={b}"} <= set(folders)   # the earlier attempt is still on disk


def test_latest_snapshot_and_before(spark):
    store = BatchStore(spark, tempfile.mkdtemp(prefix="store-"))
    for batch, values in enumerate([[1], [2, 3], [4]]):
        att = store.new_attempt()
        store.write("snap", _rows(spark, values), batch, att)
        store.commit(batch, att)
    assert sorted(r.v for r in store.latest("snap").collect()) == [4]
    assert sorted(r.v for r in store.latest("snap", before=2).collect()) == [2, 3]
    assert sorted(r.v for r in store.read("snap", before=2).collect()) == [1, 2, 3]


def test_a_batch_reads_the_base_and_the_changes_since(spark):
    root = tempfile.mkdtemp(prefix="store-")
    newest = lambda rows: upsert_newest(None, rows, ["k"], F.col("v"))
    store, want = BatchStore(spark, root, {"t": Compacted(newest)}, every=20), {}
    for batch in range(50):
        for attempt in [store.new_attempt() for _ in range(2 if batch in (21, 22) else 1)]:  # some batches run twice
            store.write("t", spark.range(1).select(F.lit(batch % 7).alias("k"), F.lit(batch).alias("v")).coalesce(1), batch, attempt)
            store.commit(batch, attempt)
            store.compact()
        want[batch % 7] = batch
    seen = BatchStore(spark, root, {"t": Compacted(newest)}).read("t", before=50)
    assert {r.k: r.v for r in newest(seen.drop("batch_id")).collect()} == want
    assert len(seen.inputFiles()) < 22 and all("/_base-" in f for f in seen.inputFiles())
    assert store.committed().count() == 50


def test_a_partitioned_table_is_compacted_whole(spark):
    store = BatchStore(spark, tempfile.mkdtemp(prefix="store-"), {"days": Compacted(partition_by=("day",))}, every=2)
    for batch in range(5):
        attempt = store.new_attempt()
        store.write("days", spark.range(batch, batch + 1).withColumn("day", F.lit(batch % 2)), batch, attempt, extra_partitions=("day",))
        store.commit(batch, attempt)
        store.compact()
    assert sorted((r.id, r.day) for r in store.read("days").collect()) == [(n, n % 2) for n in range(5)]
