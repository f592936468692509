"""Typing of landing text into raw-table values.

Lenient typing turns text that is not a valid value into NULL; strict typing
raises an error naming the value instead. The accepted forms are:

* INT: a base-10 whole number with an optional sign and optional surrounding
  white space, that fits a 32-bit integer (``'1.0'``, ``'12a'``, ``''`` are invalid).
* DATE: a calendar date written ``yyyy-MM-dd`` (``'31/01/2026'``, ``'2026-02-30'``
  are invalid).
* DECIMAL(10,2): a plain signed decimal with a point, rounded half up to cents,
  at most 99999999.99 (``'1,50'``, ``'R$ 12.00'``, ``'1e3'`` are invalid).

The patterns screen the text; ``try_cast`` then checks range and calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as INT: optional white space, optional sign, digits, optional white space.
INT_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Text accepted as DATE: four-digit year, two-digit month and day, nothing else.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# Text accepted as money: optional sign, digits, optionally a point and digits.
MONEY_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

_RULES = {
    "int": (INT_PATTERN, "int"),
    "date": (DATE_PATTERN, "date"),
    "money": (MONEY_PATTERN, "decimal(10,2)"),
}


def _lenient(text: Column, kind: str) -> Column:
    pattern, spark_type = _RULES[kind]
    return F.when(text.rlike(pattern), text.try_cast(spark_type))


def parse_field(text: Column, kind: str, *, strict: bool = False, name: str = "") -> Column:
    """Parse one landing text field of the given kind (``int``, ``date``, ``money``, ``text``).

    NULL stays NULL. In strict mode a non-NULL text that does not parse raises
    an error that names the column and the offending value.
    """
    if kind == "text":
        return text
    value = _lenient(text, kind)
    if not strict:
        return value
    _, spark_type = _RULES[kind]
    message = F.concat(
        F.lit(f"invalid {spark_type.upper()} value in column {name or '?'}: '"), text, F.lit("'")
    )
    return F.when(text.isNull(), F.lit(None).cast(spark_type)).when(
        value.isNotNull(), value
    ).otherwise(F.raise_error(message).cast(spark_type))


def invalid_field(text: Column, kind: str) -> Column:
    """True when a non-NULL text (``''`` included) would become NULL when typed."""
    if kind == "text":
        return F.lit(False)
    return text.isNotNull() & _lenient(text, kind).isNull()
