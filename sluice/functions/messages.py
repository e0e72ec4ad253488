"""Exact parsing of JSON payloads against fixed schemas, in one pass.

Spark's JSON parser stops after the first value and so accepts trailing text. Payloads are
therefore parsed inside a small envelope, ``{"m":payload,"end":1}``: only if the payload is
one well-formed value does the parser reach ``end``. A set corrupt-record field then means
that a value does not fit its declared type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_FIELD = "_corrupt_record"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


STRICT = {"columnNameOfCorruptRecord": CORRUPT_FIELD, "mode": "PERMISSIVE",
          "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _enveloped(payload, schema: T.DataType) -> Column:
    envelope = T.StructType([T.StructField("m", schema), T.StructField("end", T.IntegerType()),
                             T.StructField(CORRUPT_FIELD, T.StringType())])
    return F.from_json(F.concat(F.lit('{"m":'), _col(payload), F.lit(',"end":1}')), envelope, STRICT)


def _begins_with(payload, bracket: str) -> Column:
    return _col(payload).rlike(r"^[ \t\r\n]*" + re.escape(bracket))


def parse_payload(payload, schema: T.StructType) -> Column:
    """The fields of a JSON object, with ``_end`` (1 if the payload is one well-formed value)
    and ``_corrupt_record`` (set if it is not, or if a value does not fit its type)."""
    fields = lambda e: F.struct(*[e["m"][f.name].alias(f.name) for f in schema.fields],
                                e["end"].alias("_end"), e[CORRUPT_FIELD].alias(CORRUPT_FIELD))
    return F.get(F.transform(F.array(_enveloped(payload, schema)), fields), F.lit(0))


def parse_array(payload, schema: str) -> Column:
    """A JSON array of a type in DDL form; NULL for anything that is not exactly one well-formed array."""
    read = F.transform(F.array(_enveloped(payload, T.DataType.fromDDL(schema))), lambda e: F.when(e["end"] == 1, e["m"]))
    return F.when(_begins_with(payload, "["), F.get(read, F.lit(0)))


def well_formed_object(payload, parsed: Column) -> Column:
    """True when the payload is exactly one well-formed JSON object."""
    return F.coalesce((parsed["_end"] == 1) & _begins_with(payload, "{"), F.lit(False))


def type_mismatch(parsed: Column) -> Column:
    """For a well-formed payload: some value did not fit its declared type."""
    return parsed[CORRUPT_FIELD].isNotNull()


def non_text_value(payload, field: str) -> Column:
    """True when a well-formed object gives its own ``field`` a value that is not a JSON
    string. Spark would read it into a string column as text. Only payloads in which the
    name stands before such a value anywhere are parsed for this."""
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(_col(payload)), f"$.{field}", "variant"))
    suspect = _col(payload).rlike(f'"{field}"\\s*:\\s*[-0-9tf\\[{{]')
    return suspect & ~F.coalesce(kind.isin("STRING", "VOID"), F.lit(True))


def malformed_reason(payload, parsed: Column) -> Column:
    """Why a payload is not one well-formed JSON object (NULL when it is)."""
    return (F.when(_col(payload).isNull(), F.lit("payload is null"))
            .when(~_begins_with(payload, "{"), F.lit("payload is not a single JSON object"))
            .when(~well_formed_object(payload, parsed), F.lit("payload is not well-formed JSON")))
