"""Remove passages that occur more than once in a corpus, by a depth-limited radix sort.

Suffixes are ordered only through their first ``DEPTH`` bytes, most significant digits
first, and only groups that still hold more than one suffix go on to the next digit:

1. The first digit of a suffix is the smallest hash of a 256-byte string within its first
   400 bytes. Neighbouring suffixes mostly share it, so a run of them is one row.
2. Runs with a digit of their own are unique. Of the others, runs that agree in all bytes
   that their suffixes cover are repeated as a whole.
3. Only runs that agree in the first digit and differ further on are opened, with one run
   for each that is repeated as a whole, and their suffixes are grouped by all 400 bytes.

The groups of two or more are exactly the repeated windows. Every byte that one of them
covers is removed, in the first occurrence too; matches never cross documents.

Defined cases: a null text is an empty one; texts under 400 bytes stay; of repeated rows
and equal texts all long ones go; an empty table gives an empty result; other columns are
ignored. Long texts are hashed in blocks of ``block`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.text_hashes import mix
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

DEPTH, DIGIT = 400, 256
#: Two windows this far apart at most cover all bytes between them.
LONGEST_RUN = 256
#: Suffixes hashed at a time, at some 60 bytes of memory each.
BLOCK = 1 << 20
#: Shuffle files of a finished write go at once, not when the JVM next collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ROW = ["row_a", "row_b"]
_PAIRS = mix(np.arange(1, (1 << 16) + 1, dtype=np.uint64))


def digit_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ``DIGIT`` bytes from every position, made by joining neighbours of half the size."""
    h, size = _PAIRS[data[:-1].astype(np.uint16) << 8 | data[1:]], 2
    while size < DIGIT:
        right = h[size:] >> np.uint64(29)
        right ^= h[size:]
        h = h[:-size] * np.uint64(0x9E3779B97F4A7C15)
        h += right
        h ^= np.right_shift(h, np.uint64(32), out=right)
        size *= 2
    return h


def window_hashes(digits: np.ndarray) -> np.ndarray:
    """The hash of the ``DEPTH`` bytes from every position."""
    return mix(digits[:len(digits) - (DEPTH - DIGIT)] + mix(digits[DEPTH - DIGIT:]))


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest (``best``) of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


def runs(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with the same first digit: the digit, a hash of all covered bytes, the first suffix and their number."""
    digits = digit_hashes(data)
    windows, width = window_hashes(digits), DEPTH - DIGIT + 1
    least = sliding(np.minimum, digits, width)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    sizes = np.diff(first, append=len(least))
    # In periodic text a run can hold equal suffixes. It then has its digit at two places and is cut into single suffixes.
    edge = np.zeros(width - 1, np.uint64)
    places = digits[digits == sliding(np.maximum, np.concatenate([edge, least, edge]), width)]
    periodic = np.isin(least[first], places[1:][places[1:] == places[:-1]])
    longest = np.where(periodic, 1, LONGEST_RUN)
    if (sizes > longest).any():
        parts = -(-sizes // longest)
        first = np.repeat(first, parts) + np.repeat(longest, parts) * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
        sizes = np.diff(first, append=len(least))
    last = first + sizes - 1
    return least[first].view(np.int64), mix(windows[first] + mix(windows[last] + sizes.astype(np.uint64))).view(np.int64), first, sizes


def removed_spans(first: np.ndarray, size: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the windows of the ranges cover, each ``size`` windows from ``first`` on."""
    if not len(first):
        return []
    order = np.argsort(first)
    starts = first[order].astype(np.int64)
    ends = np.maximum.accumulate(starts + size[order] - 1 + DEPTH)
    apart = starts[1:] > ends[:-1]
    return list(zip(starts[np.append(True, apart)].tolist(), ends[np.append(apart, True)].tolist(), strict=True))


def _write(df: DataFrame, name: str) -> DataFrame:
    spark = df.sparkSession
    path, before = new_run_dir(spark, name), spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.parquet(path)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray]]:
    """The small columns and the bytes of every row; ``ranges`` becomes two arrays, first and size."""
    for batch in batches:
        at = batch.schema.get_field_index("text")
        for i in range(batch.num_rows):
            text = batch.column(at)[i].as_buffer()
            row = {n: batch[n][i].as_py() for n in batch.schema.names if n not in ("text", "ranges")}
            if "ranges" in batch.schema.names:
                held = batch["ranges"][i].values
                row["ranges"] = [x.to_numpy() for x in held.flatten()] if held else [np.zeros(0, np.int32)] * 2
            yield row, np.frombuffer(text, np.uint8) if text else np.zeros(0, np.uint8)


def _find_runs(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    for row, data in _texts(batches):
        for start in range(0, len(data) - DEPTH + 1, block):
            digit, whole, first, sizes = runs(data[start:start + block + DEPTH - 1])
            first += start
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first), row["row_a"])), pa.array(np.full(len(first), row["row_b"], np.int32)), pa.array(digit), pa.array(whole),
                 pa.array(first.astype(np.int32)), pa.array(sizes.astype(np.int16))], names=[*ROW, "digit", "whole", "first", "size"])


def _open_runs(batches: Iterator[pa.RecordBatch], block: int) -> Iterator[pa.RecordBatch]:
    for row, data in _texts(batches):
        first, size = row["ranges"]
        before = np.cumsum(size, dtype=np.int64) - size
        places = np.unique(np.repeat(first - before, size) + np.arange(size.sum())).astype(np.int32)
        for start in range(0, len(data) - DEPTH + 1, block):
            at = places[slice(*np.searchsorted(places, [start, start + block]))]
            if len(at):
                windows = window_hashes(digit_hashes(data[start:start + block + DEPTH - 1]))[at - start]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), row["row_a"])), pa.array(np.full(len(at), row["row_b"], np.int32)),
                                                  pa.array(windows.view(np.int64)), pa.array(at)], names=[*ROW, "window", "first"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for row, data in _texts(iter([batch])):
            spans = removed_spans(*row["ranges"])
            kept, at = sha256(), 0
            for start, end in spans:
                kept.update(data[at:start])
                at = end
            kept.update(data[at:])
            out.append({"doc_id": row["doc_id"], "n_bytes": len(data), "n_removed": sum(b - a for a, b in spans), "n_spans": len(spans),
                        "kept_sha256": kept.hexdigest(), "spans": [{"start": a, "end": b} for a, b in spans]})
        yield pa.RecordBatch.from_pylist(out, schema=CUT_ARROW)


CUT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, spans array<struct<start:bigint,end:bigint>>"
CUT_ARROW = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string()),
                       ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, n_spans, kept_sha256 (of the bytes that stay) and the removed byte spans."""
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), text.alias("text")).select(
        "*", F.coalesce("doc_id", F.lit(-1)).alias("row_a"), F.hash("text").alias("row_b"))
    found = _write(docs.select(*ROW, "text").mapInArrow(lambda batches: _find_runs(batches, block), "row_a bigint, row_b int, digit bigint, whole bigint, first int, size smallint"), "repeat-runs")

    place = F.xxhash64(*ROW, "first")
    wholes = found.groupBy("digit", "whole").agg(F.count("*").alias("n"), F.min(place).alias("chosen"))
    digits = wholes.groupBy("digit").agg(F.sum("n").alias("suffixes"), (F.min("n") == 1).alias("differ")).where("suffixes > 1").drop("suffixes")
    again, opens = F.col("n") > 1, F.col("differ") & ((F.col("n") == 1) | (F.col("chosen") == place))
    shared = _write(found.join(wholes.join(digits, "digit"), ["digit", "whole"]).where(again | opens)
                    .select(*ROW, "first", "size", again.alias("again"), opens.alias("opens")), "repeat-shared")
    opened = shared.where("opens")
    ranges = F.collect_list(F.struct("first", "size")).alias("ranges")  # bounded by the length of one text
    windows = _write(docs.select(*ROW, "text").join(opened.groupBy(*ROW).agg(ranges), ROW)
                     .mapInArrow(lambda batches: _open_runs(batches, block), "row_a bigint, row_b int, window bigint, first int"), "repeat-windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    single = windows.join(twice, "window", "left_semi").select(*ROW, "first", F.lit(1).cast("smallint").alias("size"))
    spans = shared.where("again").select(*ROW, "first", "size").union(single).groupBy(*ROW).agg(ranges)
    return docs.join(spans, ROW, "left").select("doc_id", "text", "ranges").mapInArrow(_cut, CUT)


def repeats_query(spark: SparkSession, root: str) -> DataFrame:
    """What stays of every document without its repeated 400-byte strings."""
    return repeated_spans(read_table(spark, root, "documents")).drop("spans")
