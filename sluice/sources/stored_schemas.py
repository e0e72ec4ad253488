"""JSON lines typed under schemas that are stored as files.

Each generation of a feed has a schema file. The files are merged into one schema that has
every field of any of them, so lines of all generations are read in one pass. Lines that are
not one well-formed JSON object, or that hold a value of another type, are kept apart.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.messages import parse_payload, type_mismatch, well_formed_object


def merged_type(a: T.DataType, b: T.DataType, name: str = "schema") -> T.DataType:
    """The type with every field of either; a field of two different plain types is an error."""
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fields = {f.name: f.dataType for f in a.fields}
        for f in b.fields:
            fields[f.name] = merged_type(fields[f.name], f.dataType, f"{name}.{f.name}") if f.name in fields else f.dataType
        return T.StructType([T.StructField(n, t) for n, t in fields.items()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(merged_type(a.elementType, b.elementType, f"{name}[]"))
    if a != b:
        raise ValueError(f"{name} is {a.simpleString()} in one schema file and {b.simpleString()} in another")
    return a


def load_schemas(spark: SparkSession, folder: str) -> T.StructType:
    """The merged schema of all schema files in ``folder``, in the order of their names."""
    files = spark.read.text(folder, wholetext=True).select(F.col("_metadata.file_name").alias("name"), "value").orderBy("name").collect()
    return reduce(merged_type, [T.StructType.fromJson(json.loads(f.value)) for f in files])


def type_lines(lines: DataFrame, schema: T.StructType, col: str = "value") -> DataFrame:
    """Per line: the text as ``line``, its fields as ``record`` (null if bad) and ``is_bad``."""
    parsed = F.col("parsed")
    good = well_formed_object("line", parsed) & ~type_mismatch(parsed)
    fields = F.struct(*[parsed[f.name].alias(f.name) for f in schema.fields])
    return (lines.select(F.col(col).alias("line")).withColumn("parsed", parse_payload("line", schema))
            .select("line", F.when(good, fields).alias("record"), (~good).alias("is_bad")))


def ingest_lines(spark: SparkSession, lines_path: str, schemas_path: str, out: str) -> DataFrame:
    """Store the lines under ``lines_path`` typed, the bad ones in the folder ``is_bad=true``
    as a quarantine, and return all."""
    typed = type_lines(spark.read.text(lines_path), load_schemas(spark, schemas_path))
    typed.write.partitionBy("is_bad").parquet(out)
    return spark.read.schema(typed.schema).parquet(out)
