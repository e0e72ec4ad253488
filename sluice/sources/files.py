"""File, database and message-log sources.

Every reader takes its paths as arguments and returns a DataFrame; schemas are
declared wherever the caller knows them, and inference is opt-in.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
CORRUPT_COLUMN = "_corrupt_record"


def read_text(spark: SparkSession, paths) -> DataFrame:
    """One row per line of the files or folders (column ``value``)."""
    return spark.read.text(paths)


def read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its path and whole content."""
    return spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value"))


def read_delimited(spark: SparkSession, path: str, sep: str = ",", header: bool = False,
                   infer: bool = False, names=None) -> DataFrame:
    """Comma, tab or pipe input; types inferred only when asked; optional names."""
    df = spark.read.option("sep", sep).option("header", header).option("inferSchema", infer).csv(path)
    return df.toDF(*names) if names else df


def read_delimited_typed(spark: SparkSession, path: str, schema, sep: str = ",", header: bool = True) -> DataFrame:
    """Declared types; the header line (in every file) is skipped."""
    return spark.read.schema(schema).option("sep", sep).option("header", header).csv(path)


def read_whitespace(spark: SparkSession, path: str, positions, names, default: float = -1.0) -> DataFrame:
    """Trim each line, split on runs of spaces and keep the given fields as
    doubles; a missing or non-numeric field becomes ``default``."""
    fields = F.split(F.trim(F.col("value")), " +")
    cols = [F.coalesce(F.get(fields, p).try_cast("double"), F.lit(default)).alias(n)
            for p, n in zip(positions, names)]
    return spark.read.text(path).where(F.length(F.trim("value")) > 0).select(*cols)


def read_json_lines(spark: SparkSession, paths, schema=None) -> DataFrame:
    """JSON lines from a file, a list or a folder; inferred or declared schema."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.json(paths)


def read_json_multiline(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Pretty-printed documents or a top-level array."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.option("multiLine", True).json(path)


def load_schema_file(spark: SparkSession, schema_path: str) -> T.StructType:
    """A Spark JSON schema stored as a (small) text file."""
    text = "".join(r.value for r in spark.read.text(schema_path, wholetext=True).collect())
    return T.StructType.fromJson(json.loads(text))


def read_json_checked(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(good, quarantine): lines parsed under the schema, and the lines that do
    not fit it, kept raw. Text is read first and parsed with ``from_json`` so a
    corrupt line never hides the others."""
    full = T.StructType(list(schema.fields) + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    parsed = spark.read.text(path).select(
        F.col("value"), F.from_json("value", full, {"columnNameOfCorruptRecord": CORRUPT_COLUMN}).alias("r"))
    bad = F.col("r").isNull() | F.col(f"r.{CORRUPT_COLUMN}").isNotNull()
    good = parsed.where(~bad).select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields])
    return good, parsed.where(bad).select(F.col("value").alias("raw"))


def file_view(spark: SparkSession, name: str, fmt: str, path: str) -> DataFrame:
    """Expose a file to SQL as a temporary view and return it."""
    spark.read.format(fmt).load(path).createOrReplaceTempView(name)
    return spark.table(name)


def read_xml(spark: SparkSession, path: str, row_tag: str, schema=None) -> DataFrame:
    """One nested row per element; attributes as ``_name``, text as ``_VALUE``."""
    reader = spark.read.option("rowTag", row_tag)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.xml(path)


def tag_value(record: Column, tag: str) -> Column:
    """Text from <tag> to its first closing tag, </tag> or <\\tag>, with line breaks as spaces.
    NULL when the tag is missing."""
    whole = rf"(?s)<{tag}>(.*?)<[/\\]+{tag}>"
    return F.when(record.rlike(whole), F.regexp_replace(F.regexp_extract(record, whole, 1), r"\r\n|\r|\n", " "))


def read_tagged_records(spark: SparkSession, path: str, end_tag: str, fields) -> DataFrame:
    """Cut text into records ending at ``end_tag`` and extract the listed tags as columns.
    Records may run over many lines; large files are still split between tasks."""
    raw = spark.read.option("lineSep", end_tag).text(path)
    return raw.where(F.col("value").rlike(r"\S")).select(*[tag_value(F.col("value"), t).alias(t) for t in fields])


def read_avro(spark: SparkSession, path: str, avro_schema: str | None = None) -> DataFrame:
    """Avro container files under their embedded (or a given) schema."""
    reader = spark.read.format(AVRO_FORMAT)
    if avro_schema:
        reader = reader.option("avroSchema", avro_schema)
    return reader.load(path)


def write_avro(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).format(AVRO_FORMAT).save(path)


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """A database table, read in parallel ranges of a numeric column when given.
    Column selections and filters on the result are pushed into the query."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def copy_jdbc_table(spark: SparkSession, src_url: str, dst_url: str, table: str,
                    src_props: dict | None = None, dst_props: dict | None = None,
                    target_table: str | None = None, **partitioning) -> DataFrame:
    """Copy a table between databases, overwriting the target."""
    df = read_jdbc(spark, src_url, table, src_props, **partitioning)
    df.write.mode("overwrite").jdbc(dst_url, target_table or table, properties=dict(dst_props or {}))
    return df


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
               end: str = "latest") -> DataFrame:
    """A bounded read of a message topic with key and value as strings.
    Needs the Kafka source on the classpath."""
    return spark.read.format("kafka").option("kafka.bootstrap.servers", servers) \
        .option("subscribe", topic).option("startingOffsets", start).option("endingOffsets", end).load() \
        .selectExpr("topic", "partition AS kafka_partition", "offset AS msg_offset",
                    "CAST(key AS STRING) AS msg_key", "CAST(value AS STRING) AS msg_value", "timestamp AS ingest_ts")


def from_rows(spark: SparkSession, rows, schema) -> DataFrame:
    """A table from a local collection (possibly empty) under a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def run_sql(spark: SparkSession, query: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """SQL over the given DataFrames (registered as temp views) and catalog tables."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=args) if args else spark.sql(query)
