"""Write-once state for incremental and streaming jobs.

A ``BatchStore`` keeps the outputs of every micro-batch under one folder. Each
attempt at a batch appends its rows under ``batch_id=<n>/attempt=<id>`` and,
after all of the batch's outputs are written, appends one row to the store's
commit log. Readers see, for every batch, only the newest committed attempt.
So a batch that is run again after a failure (``foreachBatch`` is at least
once) replaces its earlier output for every reader without anything being
deleted, and a half-written attempt is never visible.

Tables that later batches look up can be compacted: from time to time all their
committed rows but the last batch's are merged into a base, and a new log of changes
starts beside it. A batch then reads the base and the changes since, and lists no
folder of an earlier batch. The last batch stays out of the base because a restart may
run it again. Upserts write only what a batch changes; ``merge`` keeps the rows that count.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


COMMIT = "batch_id bigint, attempt string, committed_ns bigint"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@contextmanager
def kept_rows() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that persists what several steps of a block use, until the block ends."""
    kept = []

    def keep(rows: DataFrame) -> DataFrame:
        kept.append(rows.persist())
        return kept[-1]

    try:
        yield keep
    finally:
        for rows in kept:
            rows.unpersist()


@dataclass(frozen=True)
class Compacted:
    """How a table's rows become its base: ``merge`` takes and returns rows without batch_id."""

    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


class BatchStore:
    """Per-batch outputs of one job, with a commit log (see module docstring).

    ``compacted`` names the tables to compact once ``every`` batches have been added to them."""

    def __init__(self, spark: SparkSession, root: str, compacted: dict[str, Compacted] | None = None, every: int = 20):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compacted = compacted or {}
        self.every = every
        self._formats: dict[str, str] = {}
        self._base: tuple[str, int] | None = None  # folder, last batch in it
        if self.compacted and path_exists(spark, f"{self.root}/_bases"):
            newest = spark.read.parquet(f"{self.root}/_bases").orderBy(F.desc("up_to")).first()
            self._base = (newest.folder, newest.up_to)

    def _folder(self, table: str) -> str:
        """Where the changes of ``table`` and their commit log are."""
        return f"{self.root}/{self._base[0]}" if self._base and table in self.compacted else self.root

    def path(self, table: str) -> str:
        return f"{self._folder(table)}/{table}"

    @staticmethod
    def new_attempt() -> str:
        return "a" + uuid.uuid4().hex[:16]

    def write(self, table: str, df: DataFrame, batch_id: int, attempt: str,
              extra_partitions=(), fmt: str = "parquet", sort_by=()) -> None:
        """Append this attempt's rows of ``table`` for ``batch_id``.

        ``sort_by`` clusters rows inside each file so that Parquet row-group
        statistics let later filters on those columns skip data."""
        self._formats[table] = fmt
        if extra_partitions:
            df = df.hint("rebalance", *extra_partitions)
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        (df.withColumn("batch_id", F.lit(batch_id).cast("bigint")).withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy(*extra_partitions, "batch_id", "attempt").format(fmt)
         .save(self.path(table)))

    def write_all(self, table: str, df: DataFrame, attempt: str, extra_partitions=(), sort_by=()) -> None:
        """Append rows that already carry their ``batch_id`` (several batches at once).

        A rebalance on the partition columns lets adaptive execution write a
        few right-sized files per folder, splitting a hot folder over several
        tasks instead of funnelling it through one."""
        df = df.hint("rebalance", *extra_partitions, "batch_id")
        if sort_by:
            df = df.sortWithinPartitions(*sort_by)
        (df.withColumn("attempt", F.lit(attempt))
         .write.mode("append").partitionBy(*extra_partitions, "batch_id", "attempt").parquet(self.path(table)))

    def commit(self, batch_ids, attempt: str) -> None:
        """Make ``attempt`` the visible output of the given batches."""
        ids = [batch_ids] if isinstance(batch_ids, int) else list(batch_ids)
        stamp = time.time_ns()
        rows = [(int(b), attempt, stamp) for b in ids]
        log = self.spark.createDataFrame(rows, COMMIT).coalesce(1)
        for folder in dict.fromkeys([self.root, *map(self._folder, self.compacted)]):
            log.write.mode("append").parquet(f"{folder}/_commits")

    def committed(self, table: str = "") -> DataFrame | None:
        """(batch_id, attempt): the newest committed attempt of every batch, or for a
        compacted table of the batches since its base."""
        path = f"{self._folder(table)}/_commits"
        if not path_exists(self.spark, path):
            return None
        log = self.spark.read.parquet(path)
        return log.groupBy("batch_id").agg(F.max_by("attempt", "committed_ns").alias("attempt"))

    def _raw(self, table: str) -> DataFrame | None:
        if not path_exists(self.spark, self.path(table)):
            return None
        try:
            return self.spark.read.format(self._formats.get(table, "parquet")).load(self.path(table))
        except AnalysisException:  # an existing but still empty folder
            return None

    def read(self, table: str, before: int | None = None) -> DataFrame | None:
        """Committed rows of ``table`` (optionally only of batches before one)."""
        raw, done = self._raw(table), self.committed(table)
        changes = None
        if raw is not None and done is not None:
            raw = raw.withColumn("attempt", F.col("attempt").cast("string"))
            if before is not None:
                raw = raw.where(F.col("batch_id") < before)
                done = done.where(F.col("batch_id") < before)
            changes = raw.join(done, ["batch_id", "attempt"], "left_semi").drop("attempt")
        if not self._base or table not in self.compacted or not path_exists(self.spark, f"{self.path(table)}_base"):
            return changes
        if before is not None and before <= self._base[1]:
            raise ValueError(f"batch {before} is already part of the base of {table}")
        base = self.spark.read.parquet(f"{self.path(table)}_base").withColumn("batch_id", F.lit(self._base[1]).cast("bigint"))
        return base if changes is None else base.unionByName(changes)

    def compact(self) -> bool:
        """Start a new base if ``every`` batches have been added since the last; tells whether it did.

        Nothing is deleted: readers follow the newest base, which is listed after all its tables are written."""
        done = self.committed(next(iter(self.compacted), ""))
        batches = sorted(map(tuple, done.collect())) if self.compacted and done is not None else []  # ``every`` rows or few more
        if len(batches) <= self.every:
            return False
        (up_to, _), (last, attempt) = batches[-2:]
        folder = f"_base-{up_to}-{uuid.uuid4().hex[:12]}"
        for table, how in self.compacted.items():
            rows = self.read(table, before=last)
            if rows is None:
                continue
            merged = how.merge(rows.drop("batch_id")).hint("rebalance", *how.partition_by)
            if how.sort_by:
                merged = merged.sortWithinPartitions(*how.sort_by)
            merged.write.partitionBy(*how.partition_by).parquet(f"{self.root}/{folder}/{table}_base")
            newest = self._raw(table)
            if newest is None:
                continue
            newest = newest.where((F.col("batch_id") == last) & (F.col("attempt").cast("string") == attempt))
            newest.write.partitionBy(*how.partition_by, "batch_id", "attempt").parquet(f"{self.root}/{folder}/{table}")
        self.spark.createDataFrame([(last, attempt, time.time_ns())], COMMIT).coalesce(1).write.parquet(f"{self.root}/{folder}/_commits")
        self.spark.createDataFrame([(folder, up_to)], "folder string, up_to bigint").coalesce(1).write.mode("append").parquet(f"{self.root}/_bases")
        self._base = (folder, up_to)
        return True

    def read_attempt(self, table: str, batch_id: int, attempt: str) -> DataFrame:
        """This attempt's own rows of ``table`` (before it is committed)."""
        own = f"{self.path(table)}/batch_id={batch_id}/attempt={attempt}"
        if path_exists(self.spark, own):  # else the table has more partitions, or the attempt has no rows
            return self.spark.read.format(self._formats.get(table, "parquet")).load(own)
        raw = self._raw(table)
        return raw.where((F.col("batch_id") == batch_id) & (F.col("attempt").cast("string") == attempt)) \
            .drop("batch_id", "attempt")

    def latest(self, table: str, before: int | None = None) -> DataFrame | None:
        """The committed snapshot of the newest batch (optionally before one)."""
        rows = self.read(table, before)
        if rows is None:
            return None
        last = rows.agg(F.max("batch_id")).first()[0]
        if last is None:
            return None
        return rows.where(F.col("batch_id") == last).drop("batch_id")


def not_seen_before(fresh: DataFrame, seen: DataFrame | None, columns) -> DataFrame:
    """Rows of ``fresh`` absent from ``seen``, comparing NULLs as equal."""
    if seen is None:
        return fresh
    seen = seen.select(*columns)
    cond = [fresh[c].eqNullSafe(seen[c]) for c in columns]
    return fresh.join(seen, cond, "left_anti")


def seen_in_partitions(store: BatchStore, table: str, batch_id: int, fresh: DataFrame,
                       part_col: str, part_expr: Column) -> DataFrame | None:
    """Committed rows of earlier batches restricted to the partitions
    ``fresh`` can match (for example its event days), so checking a batch
    against history reads only those partitions. The list of partition values
    in one batch is small and is the only thing collected."""
    seen = store.read(table, before=batch_id)
    if seen is None:
        return None
    values = [r[0] for r in fresh.select(part_expr.alias("_p")).distinct().collect()]
    keep = F.col(part_col).cast("string").isin([str(v) for v in values if v is not None])
    if any(v is None for v in values):
        keep = keep | F.col(part_col).isNull()
    return seen.where(keep)


def upsert_newest(current: DataFrame | None, updates: DataFrame, keys, order: Column) -> DataFrame:
    """Keyed upsert: per key keep the row with the greatest ``order`` value
    (a struct for tie-breaks) among the stored row and the updates."""
    rows = updates if current is None else current.unionByName(updates)
    cols = rows.columns
    return rows.withColumn("_order", order).groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.col("_order")).alias("_r")).select("_r.*")


def upsert_keep_ties(current: DataFrame | None, updates: DataFrame, keys, order_col: str) -> DataFrame:
    """Keyed upsert that keeps every row at the greatest ``order_col`` of its
    key (ties kept), over the stored rows and the updates. Spark applies the
    rank in every task before the shuffle, so a hot key sends on a few rows."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rows = updates if current is None else current.unionByName(updates)
    newest_first = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return rows.withColumn("_rank", F.rank().over(newest_first)).where("_rank = 1").select(*updates.columns).distinct()


def upsert_snapshot(store: BatchStore, table: str, updates: DataFrame, merge) -> DataFrame:
    """Merge ``updates`` into the newest committed snapshot of ``table`` with
    ``merge(previous_or_None, updates)`` and commit the result as the next
    snapshot; returns the new snapshot."""
    done = store.committed()
    last = None if done is None else done.agg(F.max("batch_id")).first()[0]
    batch_id = 0 if last is None else int(last) + 1
    previous = store.latest(table)
    attempt = store.new_attempt()
    store.write(table, merge(previous, updates), batch_id, attempt)
    store.commit(batch_id, attempt)
    return store.read_attempt(table, batch_id, attempt)


def materialize(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once under the shared work folder and read it back, so a
    result used by several branches of a plan is computed once and its
    lineage is cut (it survives the loss of the executors that made it)."""
    from sluice.session import new_run_dir
    out = path or new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
