"""Device registry: wide-column cells, account device maps.

The wide-column layout stores each non-NULL value as a text cell (row key,
family, qualifier, value); a column catalog maps qualifiers back to typed
columns. The write unpivots with one ``inline`` over an array of structs and
the read pivots with one grouped aggregate, so both are a single shuffle-free
pass and one shuffle respectively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.text import double_text
from sluice.session import new_run_dir
from sluice.sources.tables import read_table

# Catalog of the registry in wide-column form: table name, row key, family and
# the typed columns stored as cells.
DEVICE_CATALOG = {
    "table": "devices",
    "rowkey": ("device_id", "bigint"),
    "family": "d",
    "columns": {"account_id": "bigint", "device_token": "string", "gmt_offset": "double",
                "dst_offset": "double", "active_flag": "int"},
}


def cell_text(col: str, dtype: str):
    if dtype in ("double", "float"):
        return double_text(col)
    return F.col(col).cast("string")


def to_cells(df: DataFrame, catalog: dict = DEVICE_CATALOG) -> DataFrame:
    """One (row_key, family, qualifier, value) row per non-NULL cell."""
    key_col, key_type = catalog["rowkey"]
    cells = F.array(*[F.struct(F.lit(name).alias("qualifier"), cell_text(name, t).alias("value"))
                      for name, t in catalog["columns"].items()])
    return df.select(cell_text(key_col, key_type).alias("row_key"), F.lit(catalog["family"]).alias("family"),
                     F.inline(cells)).where(F.col("value").isNotNull())


def from_cells(cells: DataFrame, catalog: dict = DEVICE_CATALOG) -> DataFrame:
    """Typed rows back from cells; a missing cell gives NULL."""
    key_col, key_type = catalog["rowkey"]
    fam = cells.where(F.col("family") == catalog["family"])
    cols = [F.max(F.when(F.col("qualifier") == name, F.col("value"))).cast(t).alias(name)
            for name, t in catalog["columns"].items()]
    return fam.groupBy("row_key").agg(*cols) \
        .select(F.col("row_key").cast(key_type).alias(key_col), *catalog["columns"].keys())


def write_cells(cells: DataFrame, store_root: str, catalog: dict = DEVICE_CATALOG) -> str:
    """Write cells into the wide-column table the catalog names (Parquet,
    partitioned by family)."""
    path = f"{store_root}/{catalog['table']}"
    cells.write.mode("errorifexists").partitionBy("family").parquet(path)
    return path


def read_cells(spark: SparkSession, store_root: str, catalog: dict = DEVICE_CATALOG) -> DataFrame:
    return spark.read.parquet(f"{store_root}/{catalog['table']}").select("row_key", "family", "qualifier", "value")


def account_device_map(devices: DataFrame) -> DataFrame:
    """Per account, a map token -> device id (greatest id for a repeated token)."""
    per_token = devices.groupBy("account_id", "device_token").agg(F.max("device_id").alias("device_id"))
    entry = F.when(F.col("device_token").isNotNull(), F.struct("device_token", "device_id"))  # NULL is not collected
    return per_token.groupBy("account_id").agg(F.map_from_entries(F.collect_list(entry)).alias("devices")) \
        .withColumn("n_devices", F.size("devices").cast("bigint"))


# ---------------------------------------------------------------- queries

def wide_column_cells_job(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    store = store_root or new_run_dir(spark, "wide_column")
    write_cells(to_cells(read_table(spark, root, "air_devices")), store)
    return read_cells(spark, store)


def wide_column_cells_query(spark: SparkSession, root: str) -> DataFrame:
    return wide_column_cells_job(spark, root)


def wide_column_read_query(spark: SparkSession, root: str) -> DataFrame:
    store = new_run_dir(spark, "wide_column")
    write_cells(to_cells(read_table(spark, root, "air_devices")), store)
    return from_cells(read_cells(spark, store))


def account_device_map_query(spark: SparkSession, root: str) -> DataFrame:
    return account_device_map(read_table(spark, root, "air_devices"))


# ------------------------------ the same results in SQL (DuckDB), for tests

WIDE_COLUMN_CELLS_SQL = """
SELECT row_key, family, qualifier, value FROM (
  SELECT CAST(device_id AS VARCHAR) AS row_key, 'd' AS family, 'account_id' AS qualifier,
         CAST(account_id AS VARCHAR) AS value FROM air_devices
  UNION ALL SELECT CAST(device_id AS VARCHAR), 'd', 'device_token', device_token FROM air_devices
  UNION ALL SELECT CAST(device_id AS VARCHAR), 'd', 'gmt_offset', CAST(gmt_offset AS VARCHAR) FROM air_devices
  UNION ALL SELECT CAST(device_id AS VARCHAR), 'd', 'dst_offset', CAST(dst_offset AS VARCHAR) FROM air_devices
  UNION ALL SELECT CAST(device_id AS VARCHAR), 'd', 'active_flag', CAST(active_flag AS VARCHAR) FROM air_devices)
WHERE value IS NOT NULL"""

WIDE_COLUMN_READ_SQL = """
SELECT device_id, account_id, device_token, gmt_offset, dst_offset, active_flag FROM air_devices"""
