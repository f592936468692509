"""Display formats of the clean layer's presentation tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date text of the display tables, e.g. 2024-03-03 -> '03-03-2024'.
DAY_FIRST_PATTERN = "dd-MM-yyyy"
# Currency prefix of money text, e.g. 1234.5 -> 'R$ 1234.50'.
CURRENCY_PREFIX = "R$ "


def day_first_date(date: Column) -> Column:
    return F.date_format(date, DAY_FIRST_PATTERN)


def money_text(amount: Column) -> Column:
    """Currency text with exactly the scale of the decimal and no thousands separator."""
    return F.concat(F.lit(CURRENCY_PREFIX), amount.cast("string"))


def whole_hours(minutes: Column) -> Column:
    """Floor of minutes / 60 as BIGINT: 125 -> 2, -61 -> -2."""
    return F.floor(minutes / F.lit(60))


def leftover_minutes(minutes: Column) -> Column:
    """Remainder of minutes / 60 with the dividend's sign: 125 -> 5, -61 -> -1."""
    return minutes % F.lit(60)
