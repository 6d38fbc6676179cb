"""Epoch-second conversions shared by the flatteners.

All times of the landed data are UTC. These helpers never depend on the session time zone:
dates come from whole days since the epoch and text stamps are assembled from the instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z, the range Spark timestamps hold.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799
DAY = 86400


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> dt.datetime:
    """A UTC instant for literals (naive datetimes would be read in the machine's zone)."""
    return dt.datetime(year, month, day, hour, minute, second, tzinfo=dt.timezone.utc)


def epoch_ts(seconds: Column, zero_is_null: bool = True) -> Column:
    """Timestamp of epoch seconds; NULL when NULL, out of range, or 0 when asked."""
    ok = seconds.between(MIN_EPOCH, MAX_EPOCH)
    if zero_is_null:
        ok = ok & (seconds != 0)
    return F.when(ok, F.timestamp_seconds(seconds))


def epoch_date(seconds: Column, zero_is_null: bool = True) -> Column:
    """UTC date of epoch seconds, with the same NULL rules as ``epoch_ts``."""
    ok = seconds.between(MIN_EPOCH, MAX_EPOCH)
    if zero_is_null:
        ok = ok & (seconds != 0)
    return F.when(ok, F.date_from_unix_date(F.floor(seconds / DAY).cast("int")))


def iso_utc(ts: Column) -> Column:
    """Timestamp as yyyy-MM-ddTHH:mm:ssZ text in UTC, fraction dropped."""
    secs = F.unix_seconds(ts)
    day = F.floor(secs / DAY)
    rest = secs - day * DAY

    def two(v: Column) -> Column:
        return F.lpad(v.cast("string"), 2, "0")

    return F.when(ts.isNotNull(), F.concat(
        F.date_from_unix_date(day.cast("int")).cast("string"), F.lit("T"),
        two(F.floor(rest / 3600)), F.lit(":"), two(F.floor((rest % 3600) / 60)), F.lit(":"), two(rest % 60),
        F.lit("Z")))
