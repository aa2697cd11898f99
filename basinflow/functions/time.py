"""Calendar parts of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp (an instant), independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def utc_year(ts) -> Column:
    """The UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))
