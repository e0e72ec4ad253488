"""Epoch-second helpers that give UTC calendar text without depending on the
session time zone: integer arithmetic on the epoch, then a date value, which
formats the same in every zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last second of 9999-12-31 UTC; later epochs (such as millisecond values) have
# no four-digit calendar year.
MAX_EPOCH = 253402300799
MIN_EPOCH = -62135596800  # 0001-01-01T00:00:00Z


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _in_range(e: Column) -> Column:
    return e.isNotNull() & (e <= F.lit(MAX_EPOCH)) & (e >= F.lit(MIN_EPOCH))


def utc_timestamp(epoch) -> Column:
    """Timestamp of an epoch second; NULL outside years 1-9999."""
    e = _col(epoch)
    return F.when(_in_range(e), F.timestamp_seconds(e))


def utc_date(epoch) -> Column:
    """DateType of an epoch second in UTC; NULL outside years 1-9999."""
    e = _col(epoch)
    return F.when(_in_range(e), F.date_from_unix_date(F.floor(e / F.lit(86400)).cast("int")))


def utc_date_text(epoch, fmt: str = "yyyyMMdd") -> Column:
    return F.date_format(utc_date(epoch), fmt)


def utc_hour_text(epoch) -> Column:
    """Two-digit UTC hour of an epoch second; NULL outside years 1-9999."""
    e = _col(epoch)
    return F.when(_in_range(e), F.lpad(F.pmod(F.floor(e / F.lit(3600)), F.lit(24)).cast("string"), 2, "0"))


def utc_year_text(epoch) -> Column:
    return utc_date_text(epoch, "yyyy")


def utc_hour_key(epoch) -> Column:
    """'yyyyMMddHH' in UTC."""
    return F.concat(utc_date_text(epoch), utc_hour_text(epoch))


def instant_date(ts) -> Column:
    """UTC date of a timestamp (instant), whatever the session zone."""
    return utc_date(F.unix_seconds(_col(ts)))


def whole_seconds(c) -> Column:
    """A numeric epoch with any fraction dropped, as bigint; NULL if it does not fit."""
    return _col(c).try_cast("bigint")
