"""Column expressions: parsing of landing text, display formats and calendars.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from strata.functions.calendar import calendar_columns, utc_date
from strata.functions.display import day_first_date, leftover_minutes, money_text, whole_hours
from strata.functions.parsing import invalid_field, parse_field

__all__ = [
    "calendar_columns",
    "utc_date",
    "day_first_date",
    "leftover_minutes",
    "money_text",
    "whole_hours",
    "invalid_field",
    "parse_field",
]
