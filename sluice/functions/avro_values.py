"""Avro message values: the plain binary encoding of one flat record, without a file header.

Encoding is a Spark SQL expression. Decoding walks the fields of a whole Arrow batch at
once, since each field begins where the one before it ends.

Fields are int, long, string, bytes or boolean, or a union of one of these and null. A
value counts as unreadable if it is cut off, has bytes left over, names a branch that its
union lacks, or holds an int beyond 32 bits or text that is not UTF-8.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPARK_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "string": T.StringType(), "bytes": T.BinaryType(), "boolean": T.BooleanType()}
ARROW_TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "bytes": pa.binary(), "boolean": pa.bool_()}


class Field(NamedTuple):
    name: str
    kind: str
    #: Place of the value's type in the union, or None if the field is no union.
    branch: int | None


def record_fields(avro_schema: str) -> list[Field]:
    """The fields of a record schema given as JSON text."""
    fields = []
    for field in json.loads(avro_schema)["fields"]:
        kinds = field["type"] if isinstance(field["type"], list) else [field["type"]]
        valued = [k for k in kinds if k != "null"]
        if len(valued) != 1 or len(kinds) > 2 or not isinstance(valued[0], str) or valued[0] not in SPARK_TYPES:
            raise ValueError(f"field {field['name']} has the unsupported type {field['type']}")
        fields.append(Field(field["name"], valued[0], kinds.index(valued[0]) if isinstance(field["type"], list) else None))
    return fields


def spark_schema(avro_schema: str) -> T.StructType:
    return T.StructType([T.StructField(f.name, SPARK_TYPES[f.kind]) for f in record_fields(avro_schema)])


def _varint(number: Column) -> Column:
    """Seven bits a byte, lowest first, the sign in the lowest bit."""
    number = number.cast("bigint")
    folded = F.shiftleft(number, 1).bitwiseXOR(F.shiftright(number, 63))
    last = F.floor((F.length(F.bin(folded)) - 1) / 7).cast("int")
    group = lambda k: F.call_function("shiftrightunsigned", folded, k * 7).bitwiseAND(F.lit(127)) + F.when(k < last, 128).otherwise(0)
    return F.unhex(F.array_join(F.transform(F.sequence(F.lit(0), last), lambda k: F.lpad(F.hex(group(k)), 2, "0")), ""))


def encode_record(record: Column, avro_schema: str) -> Column:
    """The Avro value of a struct; null if the struct, or a field that may not be null, is null."""
    parts = []
    for field in record_fields(avro_schema):
        value = record[field.name]
        if field.kind == "boolean":
            coded = F.when(value, F.lit(b"\x01")).when(~value, F.lit(b"\x00"))
        elif field.kind in ("string", "bytes"):
            coded = F.concat(_varint(F.octet_length(value)), value.cast("binary"))
        else:
            coded = _varint(value)
        if field.branch is not None:
            coded = F.when(value.isNull(), F.lit(bytes([2 - 2 * field.branch]))).otherwise(F.concat(F.lit(bytes([2 * field.branch])), coded))
        parts.append(coded)
    return F.when(record.isNotNull(), F.concat(*parts))


class _Values:
    """A batch of values with a reading position in each; rows that turn out unreadable lose ``ok``."""

    def __init__(self, values: pa.Array):
        sizes = pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        self.data = np.frombuffer(b"".join(v for v in values.to_pylist() if v), np.uint8)
        self.end = np.cumsum(sizes)
        self.at = self.end - sizes
        self.ok = values.is_valid().to_numpy(zero_copy_only=False).copy()

    def numbers(self, wanted: np.ndarray) -> np.ndarray:
        """The next number of each wanted row, 0 elsewhere."""
        folded, rows = np.zeros(len(self.at), np.uint64), np.flatnonzero(wanted & self.ok)
        for k in range(10):
            inside = self.at[rows] < self.end[rows]
            self.ok[rows[~inside]] = False
            rows = rows[inside]
            byte = self.data[self.at[rows]]
            self.at[rows] += 1
            folded[rows] |= (byte & 127).astype(np.uint64) << np.uint64(7 * k)
            rows = rows[byte > 127]
        self.ok[rows] = False
        return (folded >> np.uint64(1)).view(np.int64) ^ -(folded & np.uint64(1)).view(np.int64)

    def flags(self, wanted: np.ndarray) -> np.ndarray:
        """The next byte of each wanted row, which must be 0 or 1."""
        self.ok &= ~wanted | (self.at < self.end)
        rows, found = np.flatnonzero(wanted & self.ok), np.zeros(len(self.at), np.int64)
        found[rows] = self.data[self.at[rows]]
        self.at[rows] += 1
        self.ok &= found < 2
        return found

    def strings(self, wanted: np.ndarray) -> pa.Array:
        sizes = self.numbers(wanted)
        self.ok &= (sizes >= 0) & (sizes <= self.end - self.at)
        wanted = wanted & self.ok
        sizes = np.where(wanted, sizes, 0)
        ends = np.cumsum(sizes)
        places = np.repeat(self.at - ends + sizes, sizes) + np.arange(sizes.sum())
        self.at += sizes
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        found = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(self.data[places])])
        return pc.if_else(pa.array(wanted), found, pa.scalar(None, pa.binary()))

    def texts(self, wanted: np.ndarray) -> pa.Array:
        found = self.strings(wanted)
        try:
            return found.cast(pa.string())
        except pa.ArrowInvalid:  # look for the rows that are no UTF-8
            texts = [None if v is None else v.decode("utf-8", "replace") for v in found.to_pylist()]
            self.ok &= [v is None or t.encode() == v for v, t in zip(found.to_pylist(), texts, strict=True)]
            return pa.array(texts, pa.string())


def decode_values(values: pa.Array, fields: list[Field]) -> tuple[list[pa.Array], np.ndarray]:
    """One array per field, and which rows could be read; the others are null in every field."""
    source, columns = _Values(values), []
    for field in fields:
        wanted = np.ones(len(values), dtype=bool)
        if field.branch is not None:
            branch = source.numbers(wanted)
            source.ok &= (branch == 0) | (branch == 1)
            wanted = branch == field.branch
        if field.kind == "string":
            columns.append(source.texts(wanted))
        elif field.kind == "bytes":
            columns.append(source.strings(wanted))
        else:
            numbers = source.flags(wanted) if field.kind == "boolean" else source.numbers(wanted)
            if field.kind == "int":
                source.ok &= numbers == numbers.astype(np.int32)
            numbers = np.where(source.ok, numbers, 0)
            columns.append(pa.array(numbers, mask=~wanted).cast(ARROW_TYPES[field.kind]))
    source.ok &= source.at == source.end
    readable = pa.array(source.ok)
    return [pc.if_else(readable, c, pa.scalar(None, c.type)) for c in columns], source.ok


def decode_messages(messages: DataFrame, avro_schema: str, value_col: str = "msg_value") -> DataFrame:
    """``messages`` with the fields of their values as columns, for tables and streams alike.

    ``value_col`` stays only where the value is unreadable, so that nothing is lost, and
    ``status`` is ``read``, ``empty`` (a null value) or ``unreadable``.
    """
    fields = record_fields(avro_schema)
    taken = {f.name for f in fields} | {"status"}
    if clash := taken & set(messages.columns):
        raise ValueError(f"messages already have the columns {sorted(clash)}")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch[value_col]
            columns, ok = decode_values(values, fields)
            status = np.where(ok, "read", np.where(values.is_valid().to_numpy(zero_copy_only=False), "unreadable", "empty"))
            left = pc.if_else(pa.array(ok), pa.scalar(None, values.type), values)
            others = [left if n == value_col else c for n, c in zip(batch.schema.names, batch.columns, strict=True)]
            yield pa.RecordBatch.from_arrays([*others, *columns, pa.array(status.tolist(), pa.string())],
                                             names=[*batch.schema.names, *(f.name for f in fields), "status"])

    schema = T.StructType([*messages.schema, *spark_schema(avro_schema), T.StructField("status", T.StringType())])
    return messages.mapInArrow(decode, schema)
