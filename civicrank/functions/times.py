"""Timestamps in UTC, whatever the session's time zone is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

_US_TIME = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4} (?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AP]M\z"


def utc_micros(df: DataFrame, name: str) -> Column:
    """Microseconds since 1970 of a timestamp column.  A value without a zone
    is UTC, whatever the session's time zone is."""
    t = F.col(name)
    if df.schema[name].dataType.typeName() != "timestamp_ntz":
        return F.unix_micros(t)
    seconds = F.unix_date(F.to_date(t)).cast("long") * 86_400 + F.hour(t) * 3_600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def utc_time(micros: Column, kind: DataType) -> Column:
    """The timestamp of type ``kind`` that ``utc_micros`` reads as ``micros``."""
    if kind.typeName() != "timestamp_ntz":
        return F.timestamp_micros(micros)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))


def us_time(c: Column) -> Column:
    """A text like ``MM/DD/YYYY hh:mm:ss AM`` as a timestamp without a zone;
    null when it doesn't read as one or names no real day."""
    part = lambda start, length: F.substring(c, start, length).try_cast("int")
    hour = part(12, 2) % 12 + F.when(F.substring(c, 21, 1) == "P", 12).otherwise(0)
    second = part(18, 2).cast("decimal(16,6)")
    return F.when(c.rlike(_US_TIME), F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), hour, part(15, 2), second))


def utc_now() -> Column:
    """The time at which the query runs, in UTC and without a zone."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
