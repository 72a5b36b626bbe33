"""Instants -> calendar days, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_in_zone(instant: Column | str, zone: str = "UTC") -> Column:
    """The calendar day of an instant on the wall clock of ``zone`` (with DST).

    ``from_utc_timestamp`` shifts the instant so that its UTC reading equals the
    zone's wall clock; the day is then taken from epoch seconds, so the session
    time zone plays no part.
    """
    ts = F.col(instant) if isinstance(instant, str) else instant
    shifted = F.from_utc_timestamp(ts, zone) if zone.upper() not in ("UTC", "Z", "ETC/UTC") else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(shifted) / F.lit(86400)).cast("int"))


def utc_day(instant: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return day_in_zone(instant, "UTC")
