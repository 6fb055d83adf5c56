"""Time expressions on wall-clock (TIMESTAMP_NTZ) trip times.

Trip times are local wall-clock readings of the meter, so they are kept as
TIMESTAMP_NTZ and no expression here depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabmeter.schema import DROPOFF, PICKUP


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def utc_wall_clock(c) -> Column:
    """The UTC wall-clock time of an instant (TIMESTAMP) as TIMESTAMP_NTZ.

    Adds the instant's microseconds since the epoch to the NTZ epoch, which
    gives the UTC reading whatever the session time zone is.
    """
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), ntz_literal(dt.datetime(1970, 1, 1)))


def epoch_seconds(c) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time, as bigint."""
    return F.unix_timestamp(_col(c))


def duration_seconds(pickup=PICKUP, dropoff=DROPOFF) -> Column:
    """Drop-off minus pickup in whole seconds (each end truncated to seconds)."""
    return epoch_seconds(dropoff) - epoch_seconds(pickup)


def duration_minutes(pickup=PICKUP, dropoff=DROPOFF) -> Column:
    """Trip duration in fractional minutes; may be zero or negative on dirty rows."""
    return duration_seconds(pickup, dropoff) / F.lit(60)


def in_range(c, start: dt.datetime, end: dt.datetime) -> Column:
    """start <= c < end; null when c is null."""
    col = _col(c)
    return (col >= ntz_literal(start)) & (col < ntz_literal(end))
