"""Clean-layer display tables: dimensions over all raw values, and display-form facts.

These keep the presentation conventions of the clean layer: day-first date
text, currency text amounts and an audit time ``refreshed_at`` (one value per
run). Their dimensions number every distinct trimmed value seen in the raw
rows, valid or not, so their keys can differ from the mart dimensions, which
number clean values only. Never join keys across the two layers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.display import day_first_date, leftover_minutes, money_text, whole_hours
from strata.operators.numbering import dense_number
from strata.sources.tables import RawTables


def _audit_time(refreshed_at: Column | None) -> Column:
    return (F.current_timestamp() if refreshed_at is None else refreshed_at).alias("refreshed_at")


def customer_display_dim(customers: DataFrame, refreshed_at: Column | None = None) -> DataFrame:
    """Clean customers with day-first text dates and an audit time; city and state left out."""
    return customers.select(
        "customer_id",
        "name",
        "sex",
        day_first_date(F.col("birth_date")).alias("birth_date"),
        day_first_date(F.col("signup_date")).alias("signup_date"),
        _audit_time(refreshed_at),
    )


def geography_dim(raw: RawTables) -> DataFrame:
    """Distinct trimmed (city, state) pairs of all raw customer rows, numbered by city then state."""
    pairs = raw.customers.where(F.col("city").isNotNull() & F.col("state").isNotNull()).select(
        F.trim("city").alias("city"), F.trim("state").alias("state")
    )
    return dense_number(pairs, ["city", "state"], "geography_id")


def raw_issue_dim(raw: RawTables) -> DataFrame:
    """Distinct trimmed issue types of all raw interactions, numbered in ascending order."""
    issues = raw.tickets.where(F.col("issue_type").isNotNull()).select(F.trim("issue_type").alias("issue_type"))
    return dense_number(issues, ["issue_type"], "issue_type_id")


def raw_product_dim(raw: RawTables) -> DataFrame:
    """Distinct trimmed products of all raw sales, numbered in ascending order."""
    products = raw.sales.where(F.col("product").isNotNull()).select(F.trim("product").alias("product"))
    return dense_number(products, ["product"], "product_id")


def sales_display_fact(
    sales: DataFrame, products: DataFrame, refreshed_at: Column | None = None
) -> DataFrame:
    """Clean sales with the clean-layer product key, day-first date text and currency text."""
    return sales.join(products, "product", "inner").select(
        "sale_id",
        "customer_id",
        day_first_date(F.col("sale_date")).alias("sale_date"),
        "product_id",
        "product",
        "quantity",
        money_text(F.col("amount")).alias("amount"),
        _audit_time(refreshed_at),
    )


def support_display_fact(
    support: DataFrame, issues: DataFrame, refreshed_at: Column | None = None
) -> DataFrame:
    """Clean interactions with the clean-layer issue key and resolution time split in hours and minutes."""
    return support.join(issues, "issue_type", "inner").select(
        "ticket_id",
        "customer_id",
        "channel",
        "issue_type_id",
        "issue_type",
        "resolution_minutes",
        whole_hours(F.col("resolution_minutes")).alias("hours"),
        leftover_minutes(F.col("resolution_minutes")).alias("minutes"),
        _audit_time(refreshed_at),
    )
