"""Streaming jobs over note texts: running token counts and an upper-casing
transform written to two outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.plans import notes as nt
from sluice.session import new_run_dir
from sluice.sources.streams import table_stream
from sluice.sources.tables import read_table
from sluice.streaming.runner import running_counts_job


def _stream(spark: SparkSession, root: str, source_dir, max_files_per_trigger, glob) -> DataFrame:
    schema = read_table(spark, root, "note_texts").schema
    return table_stream(spark, source_dir or root, "note_texts", schema, max_files_per_trigger, glob)


def stream_word_count_job(spark: SparkSession, root: str, out_dir: str | None = None,
                          source_dir: str | None = None, max_files_per_trigger: int | None = None,
                          glob: str | None = None) -> DataFrame:
    """Running token counts, complete after every batch."""
    out = out_dir or new_run_dir(spark, "stream_word_count")
    stream = _stream(spark, root, source_dir, max_files_per_trigger, glob)
    return running_counts_job(spark, nt.tokens(stream), ["word"], out, "count")


def stream_word_count_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_word_count_job(spark, root)


def stream_map_values_job(spark: SparkSession, root: str, out_dir: str | None = None,
                          source_dir: str | None = None, max_files_per_trigger: int | None = None,
                          glob: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Two append outputs from one source: (id, original, upper) and (id, upper).

    Each output is a file sink with its own checkpoint, so each covers every
    row exactly once across stops and restarts.
    """
    out = out_dir or new_run_dir(spark, "stream_map_values")
    pairs = nt.upper_pairs(_stream(spark, root, source_dir, max_files_per_trigger, glob))
    outputs = {"pairs": pairs, "upper": pairs.select("inst_note_ver_id", "upper")}
    for name, df in outputs.items():
        (df.writeStream.format("parquet").outputMode("append")
         .option("path", f"{out}/{name}").option("checkpointLocation", f"{out}/_checkpoint_{name}")
         .trigger(availableNow=True).start().awaitTermination())
    return spark.read.parquet(f"{out}/pairs"), spark.read.parquet(f"{out}/upper")


def stream_map_values_query(spark: SparkSession, root: str) -> DataFrame:
    return stream_map_values_job(spark, root)[0]
