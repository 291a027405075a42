"""Calendar fields as native column expressions.

Dates in the inputs come as ``yyyy/MM/dd`` text, as ``TIMESTAMP_NTZ`` values
or as Unix seconds. Everything here stays inside whole-stage code generation
and never fails a job on a malformed value: such values give null.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter weekday abbreviations in the order of Spark's
# dayofweek(): 1 = Sunday ... 7 = Saturday.
WEEKDAY_ABBREVIATIONS = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_of_number(dow: str | Column) -> Column:
    """'Sun' ... 'Sat' from a ``dayofweek`` number (1 = Sunday); null stays null."""
    d = _col(dow)
    return F.when(d.isNotNull(),
                  F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_ABBREVIATIONS]), d))


def weekday_abbrev(ts: str | Column) -> Column:
    """English three-letter weekday of a date or timestamp ('Mon')."""
    return weekday_of_number(F.dayofweek(_col(ts)))


def year_of_text(date_text: str | Column, sep: str = "/") -> Column:
    """The integer before the first ``sep`` of a date text; null if it is not one."""
    return F.substring_index(_col(date_text), sep, 1).try_cast("int")


def date_of_text(date_text: str | Column) -> Column:
    """``DATE`` from ``yyyy/MM/dd`` text; null when the text is not a date."""
    text = _col(date_text)
    return F.when(text.rlike(r"^\d{4}/\d{2}/\d{2}$"), F.replace(text, F.lit("/"), F.lit("-"))).try_cast("date")


def hour_of_text(time_text: str | Column) -> Column:
    """The integer before the first ':' of an ``HH:mm`` time text."""
    return F.substring_index(_col(time_text), ":", 1).try_cast("int")


def timestamp_of_texts(date_text: str | Column, time_text: str | Column) -> Column:
    """``TIMESTAMP_NTZ`` from ``yyyy/MM/dd`` and ``HH:mm`` texts; null when
    either does not parse."""
    time = F.when(_col(time_text).rlike(r"^\d{2}:\d{2}$"), _col(time_text))
    return F.concat(date_of_text(date_text).cast("string"), F.lit(" "), time).try_cast("timestamp_ntz")


def utc_date_of_epoch(seconds: str | Column) -> Column:
    """Calendar date in UTC of Unix seconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def utc_year_of_epoch(seconds: str | Column) -> Column:
    return F.year(utc_date_of_epoch(seconds))


def epoch_seconds(year: int, month: int = 1, day: int = 1) -> int:
    """Unix seconds of midnight UTC on a date (for range filters on epoch columns)."""
    return int(datetime(year, month, day, tzinfo=timezone.utc).timestamp())


def ntz_literal(year: int, month: int = 1, day: int = 1) -> Column:
    """A ``TIMESTAMP_NTZ`` literal at midnight of a date, for range filters that
    reach the Parquet scan."""
    return F.lit(date(year, month, day).isoformat() + " 00:00:00").cast("timestamp_ntz")


def in_year_ntz(ts: str | Column, year: int) -> Column:
    """``ts`` within calendar ``year``, written as a half-open range so the
    predicate is pushed down to the scan."""
    c = _col(ts)
    return (c >= ntz_literal(year)) & (c < ntz_literal(year + 1))


def in_years_epoch(seconds: str | Column, first: int, last: int) -> Column:
    """Unix seconds within UTC years ``first`` through ``last`` (range form)."""
    c = _col(seconds)
    return (c >= F.lit(epoch_seconds(first))) & (c < F.lit(epoch_seconds(last + 1)))


def utc_event_time(ts_ntz: str | Column) -> Column:
    """Event-time ``TIMESTAMP`` for watermarks and windows from a wall-clock
    ``TIMESTAMP_NTZ`` read as UTC (whole seconds; windows here are whole
    seconds long, so the fraction never changes a window)."""
    return F.timestamp_seconds(F.unix_timestamp(_col(ts_ntz)))


def ntz_of_instant(ts: str | Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` in UTC of an instant, zone-independent."""
    secs = F.unix_seconds(_col(ts))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), secs))


def ntz_of_epoch(seconds: str | Column) -> Column:
    """Wall-clock ``TIMESTAMP_NTZ`` in UTC of Unix seconds, zone-independent."""
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _col(seconds)))
