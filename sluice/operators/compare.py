"""Comparing two versions of a table.

All comparisons are NULL-safe: NULL against NULL is equal, NULL against a
value differs. Keyed comparisons use one full outer join on the key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEFT_ONLY = "New row in DataFrame 1"
RIGHT_ONLY = "New row in DataFrame 2"


def _keys(key):
    return [key] if isinstance(key, str) else list(key)


def _paired(a: DataFrame, b: DataFrame, key) -> tuple[DataFrame, list[str], list[str]]:
    keys = _keys(key)
    values = [c for c in a.columns if c not in keys]
    la = a.select(*keys, *[F.col(c).alias(f"_a_{c}") for c in values], F.lit(True).alias("_in_a"))
    rb = b.select(*keys, *[F.col(c).alias(f"_b_{c}") for c in values], F.lit(True).alias("_in_b"))
    return la.join(rb, keys, "full"), keys, values


def table_diff(a: DataFrame, b: DataFrame, key) -> DataFrame:
    """One row per key whose rows differ. ``diff`` names the side a key exists
    on, or the differing columns in table order separated by single spaces.
    Values come from ``a``, or from ``b`` for keys only in ``b``."""
    j, keys, values = _paired(a, b, key)
    in_a, in_b = F.col("_in_a").isNotNull(), F.col("_in_b").isNotNull()
    changed = [F.when(~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in values]
    diff = (F.when(in_a & ~in_b, F.lit(LEFT_ONLY))
            .when(in_b & ~in_a, F.lit(RIGHT_ONLY))
            .otherwise(F.concat_ws(" ", *changed)))
    out = j.select(*keys, *[F.when(in_a, F.col(f"_a_{c}")).otherwise(F.col(f"_b_{c}")).alias(c) for c in values],
                   diff.alias("diff"))
    return out.where(F.col("diff") != "").select(*a.columns, "diff")


def change_flags(a: DataFrame, b: DataFrame, key) -> DataFrame:
    """For keys in both tables whose rows differ: a 'Yes'/'No' flag per column."""
    j, keys, values = _paired(a, b, key)
    both = j.where(F.col("_in_a").isNotNull() & F.col("_in_b").isNotNull())
    flags = [F.when(F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")), F.lit("No")).otherwise(F.lit("Yes"))
             .alias(f"{c}_changed") for c in values]
    any_change = reduce(lambda x, y: x | y, [~F.col(f"_a_{c}").eqNullSafe(F.col(f"_b_{c}")) for c in values])
    return both.where(any_change).select(*keys, *flags)


def symmetric_difference(a: DataFrame, b: DataFrame, side_col: str = "side") -> DataFrame:
    """Distinct whole rows present in exactly one table, with the side ('a'/'b')."""
    return a.subtract(b).withColumn(side_col, F.lit("a")) \
        .unionByName(b.subtract(a).withColumn(side_col, F.lit("b")))


def subtract_keep_duplicates(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` with no equal row in ``b`` (NULL-safe); duplicates of the
    remaining rows are kept."""
    cond = [a[c].eqNullSafe(b[c]) for c in a.columns]
    return a.join(b, cond, "left_anti")


def bag_counts(original: DataFrame, copy: DataFrame) -> DataFrame:
    """Every distinct row of either table, with how often it stands in each (``n_original``,
    ``n_copy``). NULLs equal each other. Both tables are counted in one shuffle of whole rows,
    after each task has counted its own."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = original.select("*", one.alias("n_original"), none.alias("n_copy")) \
        .unionByName(copy.select("*", none.alias("n_original"), one.alias("n_copy")))
    return both.groupBy(*original.columns).agg(F.sum("n_original").alias("n_original"), F.sum("n_copy").alias("n_copy"))


def repeat_rows(df: DataFrame, times) -> DataFrame:
    """Every row ``times`` times (a column or its name); 0 and less give no row."""
    return df.withColumn("_times", F.explode(F.array_repeat(F.lit(0), F.greatest(times, F.lit(0)).cast("int")))).drop("_times")


def common_rows(counts: DataFrame) -> DataFrame:
    """From ``bag_counts``: the rows of both tables, each as often as both have it."""
    return repeat_rows(counts, F.least("n_original", "n_copy")).drop("n_original", "n_copy")


def left_over_rows(counts: DataFrame) -> DataFrame:
    """From ``bag_counts``: the original without as many of each row as the copy has."""
    return repeat_rows(counts, F.col("n_original") - F.col("n_copy")).drop("n_original", "n_copy")
