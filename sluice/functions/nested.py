"""Flat columns from nested data of any depth."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


Read = Callable[[Column], Column]


def _field(read: Read, name: str) -> Read:
    return lambda c: read(c)[name]


def _each(read: Read, value: Read) -> Read:
    return lambda c: F.transform(read(c), lambda e: value(e))


def _holds_struct(kind: T.DataType) -> bool:
    return isinstance(kind, T.StructType) or (isinstance(kind, T.ArrayType) and _holds_struct(kind.elementType))


def _leaves(kind: T.DataType, read: Read, path: tuple[str, ...]) -> Iterator[tuple[tuple[str, ...], Read]]:
    """The path of every value that holds no struct, and how to read it from the column."""
    if isinstance(kind, T.StructType):
        for f in kind.fields:
            yield from _leaves(f.dataType, _field(read, f.name), (*path, f.name))
    elif _holds_struct(kind):
        for inner, value in _leaves(kind.elementType, lambda e: e, path):
            yield inner, _each(read, value)
    else:
        yield path, read


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """``df`` without structs: one column per innermost field, named by its path.

    A field inside an array becomes an array of its values, in the same order, so no row is
    repeated. Of columns that would share a name, later ones get a number."""
    columns, used = [], set()
    for f in df.schema.fields:
        for path, read in _leaves(f.dataType, lambda c: c, (f.name,)):
            own = sep.join(path)
            kept = () if len(path) == 1 else df.columns  # flat columns keep their names
            name = next(n for n in chain([own], (f"{own}{sep}{i}" for i in count(1))) if n not in used and n not in kept)
            used.add(name)
            columns.append(read(F.col(f"`{f.name}`")).alias(name))
    return df.select(*columns)
