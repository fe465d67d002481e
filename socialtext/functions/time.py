"""Dates that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(seconds: Column) -> Column:
    """The UTC date of an epoch time."""
    return F.date_from_unix_date(F.floor(seconds / 86_400).cast("int"))
