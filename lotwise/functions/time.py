"""Time Column helpers.

Epoch columns are whole UTC seconds.  Local dates are taken in a per-row
zone given by name (``America/Chicago``) or offset (``-05:00``).  The session
time zone must be UTC; ``ensure_utc`` sets it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.numeric import col


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC, which every date rule assumes."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def date_lit(d: dt.date) -> Column:
    return F.lit(d).cast("date")


def utc_date_of_epoch(epoch) -> Column:
    """UTC calendar date of an epoch second."""
    return F.to_date(F.timestamp_seconds(col(epoch)))


def local_date_of_epoch(epoch, zone) -> Column:
    """Calendar date of an epoch second in the row's time zone."""
    return F.to_date(F.from_utc_timestamp(F.timestamp_seconds(col(epoch)), col(zone)))


def local_date_of_timestamp(ts, zone) -> Column:
    """Calendar date of a UTC timestamp in the row's time zone."""
    return F.to_date(F.from_utc_timestamp(col(ts), col(zone)))


def whole_days_until(epoch, now: int) -> Column:
    """Whole 24-hour periods from ``now`` to ``epoch`` (floor)."""
    return F.floor((col(epoch) - F.lit(now)) / F.lit(86400.0)).cast("long")


def clock_text(day: dt.date, clock: str) -> str:
    """``'yyyy-MM-dd HH:mm:ss'`` text of a day and a clock time."""
    return f"{day.isoformat()} {clock}"
