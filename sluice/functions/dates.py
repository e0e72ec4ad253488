"""Date and time column functions. All parse with explicit patterns and the
``try_`` forms, so a bad value gives NULL instead of failing the job."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.epoch import utc_date, utc_hour_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c, fmt: str | None = None) -> Column:
    """Text to timestamp under a pattern such as 'MM-dd-yyyy HH mm ss SSS' or
    'HH:mm:ss' (a time alone lands on 1970-01-01); NULL when it does not fit.
    Without a pattern the ISO form is expected."""
    return F.try_to_timestamp(_col(c), F.lit(fmt)) if fmt else F.try_to_timestamp(_col(c))


def parse_date(c, fmt: str | None = None) -> Column:
    """Text to date ('MM-dd-yyyy', 'yyyyMMdd', ...) or a plain ISO cast."""
    return parse_timestamp(c, fmt).cast("date") if fmt else _col(c).try_cast("date")


def format_timestamp(c, fmt: str) -> Column:
    """Numeric, month-name ('MMM', 'MMMM') and weekday ('E', 'EEEE') patterns."""
    return F.date_format(_col(c), fmt)


def date_parts(c) -> list[Column]:
    x = _col(c)
    return [F.year(x).alias("year"), F.quarter(x).alias("quarter"), F.month(x).alias("month"),
            F.dayofmonth(x).alias("day"), F.minute(x).alias("minute"), F.second(x).alias("second")]


def days_between(end, start) -> Column:
    return F.datediff(_col(end), _col(start))


def years_between_truncated(end, start) -> Column:
    """Whole years as days / 365, truncated."""
    return (F.datediff(_col(end), _col(start)) / F.lit(365)).cast("int")


def shift_days(c, n) -> Column:
    """Add (or, with a negative count, subtract) a constant or per-row number of days."""
    return F.date_add(_col(c), n if isinstance(n, Column) else F.lit(n))


def age_fractional(dob, as_of) -> Column:
    """Months between divided by 12."""
    return F.months_between(_col(as_of), _col(dob)) / F.lit(12)


def age_years(dob, as_of) -> Column:
    """Completed calendar years (Feb 29 to Feb 28 is not a full year); NULL stays NULL."""
    return F.timestamp_diff("YEAR", _col(dob), _col(as_of))


def align_to_week(c, anchor, end=None) -> Column:
    """Start of the 7-day period counted from ``anchor``; NULL outside [anchor, end]."""
    d, a = _col(c), F.lit(anchor).cast("date") if not isinstance(anchor, Column) else anchor
    start = F.date_sub(d, F.pmod(F.datediff(d, a), F.lit(7)).cast("int"))
    ok = d >= a
    if end is not None:
        ok = ok & (d <= (F.lit(end).cast("date") if not isinstance(end, Column) else end))
    return F.when(ok, start)


def to_epoch(c) -> Column:
    """Timestamp to whole epoch seconds (fractions are dropped)."""
    return F.unix_seconds(_col(c))


def from_epoch(c) -> Column:
    return F.timestamp_seconds(_col(c))


def within_last(c, as_of, hours: float = 1.0) -> Column:
    """Inclusive trailing window: as_of - hours <= c <= as_of."""
    a = _col(as_of) if not isinstance(as_of, str) else F.col(as_of)
    return _col(c).between(a - F.make_interval(secs=F.lit(hours * 3600.0)), a)


def fixed_offset_local(epoch, hours: float = -4.0) -> list[Column]:
    """Local timestamp, date and two-digit hour at a fixed offset from UTC."""
    shifted = _col(epoch) + F.lit(int(hours * 3600))
    return [F.timestamp_seconds(shifted).alias("local_ts"), utc_date(shifted).alias("local_date"),
            utc_hour_text(shifted).alias("local_hour")]


def matching_format(c, formats: Sequence[str]) -> Column:
    """The first of ``formats`` whose digits and separators the whole text has; NULL if none."""
    shape = lambda fmt: "^" + "".join("[0-9]" if x.isalpha() else re.escape(x) for x in fmt) + r"\z"
    return F.coalesce(*[F.when(_col(c).rlike(shape(fmt)), F.lit(fmt)) for fmt in formats])


def parse_mixed(texts: DataFrame, c: str, formats: Sequence[str]) -> DataFrame:
    """``texts`` with ``format`` and ``parsed``, NULL where the text names no real moment.

    The numbers of readable and unreadable texts per format are observed in the same pass
    (observation ``date_texts``), as arrays in the order of ``formats``."""
    fmt = F.col("format")
    parsed = F.coalesce(*[F.when(fmt == f, parse_timestamp(c, f)) for f in formats])
    count = lambda ok: F.array(*[F.count_if((fmt == f) & ok) for f in formats])
    return (texts.withColumn("format", matching_format(c, formats)).withColumn("parsed", parsed)
            .observe("date_texts", count(F.col("parsed").isNotNull()).alias("readable"), count(F.col("parsed").isNull()).alias("unreadable"),
                     F.count_if(fmt.isNull()).alias("other")))
