"""Calendar attributes of dates, and UTC dates of timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def calendar_columns(date: Column) -> list[Column]:
    """Year, month, quarter, English month name, weekday (Sunday 1) and English weekday name."""
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.quarter(date).alias("quarter"),
        F.date_format(date, "MMMM").alias("month_name"),
        F.dayofweek(date).alias("day_of_week"),
        F.date_format(date, "EEEE").alias("day_name"),
    ]
