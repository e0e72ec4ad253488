"""Scalar column functions: strings, keys, nested data, JSON and small rules.

Each returns built-in Spark expressions (no Python per row).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_to_columns(df: DataFrame, col: str, sep: str, names) -> DataFrame:
    """Split a text column into named columns, untrimmed; missing parts are NULL."""
    parts = F.split(_col(col), re.escape(sep), -1)
    return df.select("*", *[F.get(parts, i).alias(n) for i, n in enumerate(names)])


def composite_key(*cols, sep: str = "_") -> Column:
    """Concatenated key; a NULL part makes the key NULL."""
    pieces = []
    for i, c in enumerate(cols):
        if i:
            pieces.append(F.lit(sep))
        pieces.append(_col(c).cast("string"))
    return F.concat(*pieces)


def string_basics(c) -> list[Column]:
    x = _col(c)
    return [F.length(x).alias("length"), F.lower(x).alias("lower"), F.trim(x).alias("trimmed"),
            F.regexp_replace(x, "[^A-Za-z]", "").alias("letters"), F.substring(x, 1, 3).alias("prefix")]


def flatten_struct(df: DataFrame, col: str, prefix: str | None = None) -> DataFrame:
    """Replace a struct column by its fields (optionally prefixed)."""
    fields = df.schema[col].dataType.fieldNames()
    others = [c for c in df.columns if c != col]
    return df.select(*others, *[F.col(col).getField(f).alias(f"{prefix}{f}" if prefix else f) for f in fields])


def explode_array(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """One row per element; a NULL or empty array gives no row."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.explode(col).alias(out or col))


def explode_labelled(df: DataFrame, cols, labels, keep) -> DataFrame:
    """Pack columns into an array and explode with position and a label per element."""
    arr = F.array(*[_col(c) for c in cols])
    lab = F.array(*[F.lit(x) for x in labels])
    return df.select(*keep, F.posexplode(arr).alias("pos", "value")) \
        .withColumn("label", F.get(lab, F.col("pos")))


def array_has(c, value) -> Column:
    """Membership flag; a NULL array gives NULL."""
    return F.array_contains(_col(c), value)


def encode_json(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as a JSON string, optionally with a key column."""
    value = F.to_json(F.struct(*df.columns)).alias("value")
    return df.select(F.col(key).cast("string").alias("key"), value) if key else df.select(value)


def decode_json(df: DataFrame, col: str, schema) -> DataFrame:
    """Bytes or text JSON to typed columns."""
    return df.select(F.from_json(_col(col).cast("string"), schema).alias("_data")).select("_data.*")


def speed_class(c, threshold: float = 300) -> Column:
    """'slow' below the threshold, 'high speed' otherwise; NULL stays NULL."""
    x = _col(c)
    return F.when(x < threshold, F.lit("slow")).when(x >= threshold, F.lit("high speed"))


def net_of_tax(c, rate: float = 0.2) -> list[Column]:
    x = _col(c)
    return [(x * F.lit(rate)).alias("tax"), (x - x * F.lit(rate)).alias("net")]


def abs_mod(a, b) -> Column:
    """abs(a % b), or 0 when b <= 0 (so (-10, 7) gives 3, unlike pmod's 4)."""
    return F.when(_col(b) <= 0, F.lit(0)).otherwise(F.abs(_col(a) % _col(b)))
