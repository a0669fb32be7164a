"""Date and time column functions used by loads, dimensions and layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def feed_key(ts: Column) -> Column:
    """A 14-digit batch key: the timestamp's parts zero-padded as yyyyMMddHHmmss."""
    return F.date_format(ts, "yyyyMMddHHmmss")


def epoch_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, from whole days since 1970-01-01 (no session time zone)."""
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def epoch_month(seconds: Column) -> Column:
    """UTC calendar month (1-12) of epoch seconds."""
    return F.month(epoch_date(seconds))


def epoch_year(seconds: Column) -> Column:
    """UTC calendar year of epoch seconds."""
    return F.year(epoch_date(seconds))


def utc_wall_clock(ts: Column) -> Column:
    """A zoned timestamp (an instant) as the zoneless UTC timestamp of the same instant."""
    return F.to_utc_timestamp(ts, F.current_timezone()).cast("timestamp_ntz")


def utc_instant(text: Column, pattern: str = "yyyy-MM-dd HH:mm:ss.SSS xx") -> Column:
    """Text with a zone offset, such as ``2024-05-25 02:00:00.000 +0200``, as the zoneless UTC timestamp
    of that instant, whatever the session's time zone."""
    return utc_wall_clock(F.to_timestamp(text, pattern))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Seconds from one zoneless timestamp to another, exact to the microsecond."""
    return (end - start).cast("interval second").cast("decimal(18,6)")


def utc_now() -> Column:
    """The statement clock as a zoneless UTC timestamp (one value for the whole query)."""
    return F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())
