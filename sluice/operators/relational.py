"""Filters, validation and joins that need more than one Spark call.

Single-call operations (select, where, join by key, union, distinct, orderBy,
limit) are used directly; the functions here add the extra rule each one
needs: a NULL-safe comparison, a size check before a broadcast, a tie-break.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension (in rows) that is ever broadcast to every task.
BROADCAST_ROW_LIMIT = 1_000_000


def filter_text(df: DataFrame, col: str, pattern: str, how: str = "equals_ci") -> DataFrame:
    """Case-insensitive equality, whole-string regex, or prefix."""
    c = F.col(col)
    if how == "equals_ci":
        return df.where(F.lower(c) == pattern.lower())
    if how == "regex":
        return df.where(c.rlike(f"^(?:{pattern})$"))
    if how == "prefix":
        return df.where(c.startswith(pattern))
    raise ValueError(f"unknown text filter {how!r}")


def filter_range(df: DataFrame, key: str, lo, hi) -> DataFrame:
    """Both ends included."""
    return df.where(F.col(key).between(lo, hi))


def conform(df: DataFrame, schema) -> DataFrame:
    """Name and cast columns to a record type; values that do not fit become NULL."""
    st = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in st.fields])


def case_when(branches, default=None) -> Column:
    """First matching (condition, value) branch wins."""
    expr = None
    for cond, value in branches:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr


def fill_nulls(df: DataFrame, defaults: dict) -> DataFrame:
    return df.na.fill(defaults)


def bounded_rows(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows (reads at most limit + 1)."""
    return df.limit(limit + 1).count() <= limit


def join_lookup(fact: DataFrame, dim: DataFrame, on, how: str = "left", strict: bool = False,
                max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Map-side lookup of dimension attributes when the dimension is proven
    small; otherwise a shuffled join. Dimension keys must be unique; with
    ``strict`` a fact key missing from the dimension raises."""
    keys = [on] if isinstance(on, str) else list(on)
    dupes = dim.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError("lookup keys are not unique in the dimension")
    side = F.broadcast(dim) if bounded_rows(dim, max_broadcast_rows) else dim
    joined = fact.join(side, keys, how)
    if strict:
        missing = fact.join(dim.select(*keys), keys, "left_anti").limit(1).count()
        if missing:
            raise ValueError("fact rows reference keys missing from the dimension")
    return joined


def join_dimension(fact: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_broadcast_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a dimension that may repeat keys: broadcast it when a row count
    proves it small, otherwise use a shuffled join, where adaptive execution
    splits a skewed key (such as one very busy device) over several tasks."""
    keys = [on] if isinstance(on, str) else list(on)
    side = F.broadcast(dim) if bounded_rows(dim, max_broadcast_rows) else dim
    return fact.join(side, keys, how)


def join_full_coalesced(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join with one coalesced key column."""
    return left.join(right, key, "full")


def join_null_safe(left: DataFrame, right: DataFrame, on) -> DataFrame:
    """Inner join where NULL keys match each other."""
    keys = [on] if isinstance(on, str) else list(on)
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])
    return left.join(right, cond, "inner")


def join_theta(left: DataFrame, right: DataFrame, cond_fn, max_right_rows: int = 10_000) -> DataFrame:
    """Non-equi join (a nested loop). Allowed only against a right side proven
    small, which is broadcast; every left row is compared with it."""
    if not bounded_rows(right, max_right_rows):
        raise ValueError("the right side of a non-equi join must be small")
    r = F.broadcast(right)
    return left.join(r, cond_fn(left, r), "inner")


def join_two_roles(pairs: DataFrame, dim: DataFrame, a: str, b: str, key: str, attr: str) -> DataFrame:
    """Join one dimension twice (as ``a`` and as ``b``) and add the absolute
    difference of the attribute between the two roles."""
    da = dim.select(F.col(key).alias(a), F.col(attr).alias(f"{a}_{attr}"))
    db = dim.select(F.col(key).alias(b), F.col(attr).alias(f"{b}_{attr}"))
    return pairs.join(da, a).join(db, b) \
        .withColumn(f"{attr}_difference", F.abs(F.col(f"{a}_{attr}") - F.col(f"{b}_{attr}")))
