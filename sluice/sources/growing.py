"""Take whole text files from a folder that grows, each once per version.

A ledger lists the files taken, by name, change time and size; folders within the folder are not entered. A run reads only files that
the ledger does not know in their present version. The ledger's rows are written after the
lines of a run, so a run that fails in between takes its files again. Readers see, for every
file, what the newest run took from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.state import path_exists

VERSION = ["file_name", "changed_at", "size"]


def _name(path) -> Column:
    return F.substring_index(path, "/", -1).alias("file_name")


class GrowingFolder:
    """What has been taken from ``folder``, kept under ``state``."""

    def __init__(self, spark: SparkSession, folder: str, state: str):
        self.spark, self.folder, self.state = spark, folder, state.rstrip("/")

    def listed(self) -> DataFrame:
        """The files of the folder; their contents are not read."""
        reader = self.spark.read.format("binaryFile").load(self.folder)
        held = reader.select("path", _name("_metadata.file_path"), F.col("_metadata.file_modification_time").alias("changed_at"), F.col("length").alias("size"))
        # Scans pass over empty files, so these come from the list of names, which Spark keeps in the driver.
        names = self.spark.createDataFrame([(f,) for f in reader.inputFiles()], "path string").select(_name("path"))
        return names.join(held, "file_name", "left").select(
            "path", "file_name", F.coalesce("changed_at", F.timestamp_seconds(F.lit(0))).alias("changed_at"), F.coalesce("size", F.lit(0)).alias("size"))

    def ledger(self) -> DataFrame | None:
        """Every version of every file taken, with the number of its run."""
        return self.spark.read.parquet(f"{self.state}/ledger") if path_exists(self.spark, f"{self.state}/ledger") else None

    def take(self) -> int:
        """Take all new and changed files; returns their number."""
        known, found = self.ledger(), self.listed()
        run = 1
        if known is not None:
            run += known.agg(F.max("run")).first()[0]
            found = found.join(known, VERSION, "left_anti")
        new = found.toArrow()
        if not new.num_rows:
            return 0
        paths = new["path"].drop_null().to_pylist()
        lines = (self.spark.read.text(paths).select(_name("_metadata.file_path"), "value") if paths
                 else self.spark.createDataFrame([], "file_name string, value string"))
        attempt = f"{self.state}/lines-{run}-{self.spark.sql('SELECT uuid()').first()[0]}"
        lines.write.parquet(attempt)
        (self.spark.createDataFrame(new).select(*VERSION, F.lit(run).alias("run"), F.lit(attempt).alias("lines"))
         .coalesce(1).write.mode("append").parquet(f"{self.state}/ledger"))
        return new.num_rows

    def files(self) -> DataFrame:
        """One row per file: the newest version taken."""
        newest = F.max_by(F.struct("run", "lines"), "run")
        return self.ledger().groupBy("file_name").agg(newest.alias("newest")).select("file_name", "newest.*")

    def lines(self) -> DataFrame:
        """The lines of all files, each file in the newest version taken."""
        files = self.files()
        folders = [r[0] for r in files.select("lines").distinct().collect()]  # one per run
        stored = [self.spark.read.parquet(f).withColumn("lines", F.lit(f)) for f in folders]
        every = stored[0]
        for more in stored[1:]:
            every = every.union(more)
        return every.join(files, ["file_name", "lines"]).select("file_name", "run", "value")
