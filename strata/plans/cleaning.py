"""Clean layer: validation, latest valid record per key, referential filtering.

Rules, in the order they apply:

1. Validation runs on raw rows *before* deduplication, so an invalid update
   leaves the older valid row in place.
2. Each key keeps its latest valid row (``strata.operators.dedup``).
3. Sales and support interactions then need a clean customer (and a product or
   issue type); a winner that fails removes the record altogether, even if an
   older row was acceptable.
4. Text is trimmed of leading and trailing ASCII spaces only (``trim``); tabs,
   no-break spaces, case and accents are kept.

The outputs keep native DATE and DECIMAL types; display formats live in
``strata.plans.display``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.calendar import utc_date
from strata.operators.dedup import latest_per_key
from strata.sources.tables import RawTables


def customer_is_valid() -> Column:
    """Required: id, name (a blank name passes) and both dates."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("name").isNotNull()
        & F.col("birth_date").isNotNull()
        & F.col("signup_date").isNotNull()
    )


def sale_is_valid() -> Column:
    """Required: both ids and the date; quantity and amount strictly positive."""
    return (
        F.col("sale_id").isNotNull()
        & F.col("customer_id").isNotNull()
        & F.col("sale_date").isNotNull()
        & F.coalesce(F.col("quantity") > 0, F.lit(False))
        & F.coalesce(F.col("amount") > 0, F.lit(False))
    )


def ticket_is_valid() -> Column:
    """Required: both ids; measures are not checked."""
    return F.col("ticket_id").isNotNull() & F.col("customer_id").isNotNull()


def latest_valid_customers(raw: RawTables) -> DataFrame:
    return latest_per_key(raw.customers.where(customer_is_valid()), "customer_id")


def latest_valid_sales(raw: RawTables) -> DataFrame:
    """Each sale's latest valid raw row, before the customer and product checks."""
    return latest_per_key(raw.sales.where(sale_is_valid()), "sale_id")


def latest_valid_tickets(raw: RawTables) -> DataFrame:
    """Each interaction's latest valid raw row, before the customer and issue checks."""
    return latest_per_key(raw.tickets.where(ticket_is_valid()), "ticket_id")


def clean_customers(raw: RawTables) -> DataFrame:
    """One row per customer having a valid row: its latest valid record, trimmed."""
    return latest_valid_customers(raw).select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.trim("name").alias("name"),
        F.trim("sex").alias("sex"),
        F.col("birth_date"),
        F.trim("city").alias("city"),
        F.trim("state").alias("state"),
        F.col("signup_date"),
    )


def clean_customer_ids(raw: RawTables) -> DataFrame:
    """Ids of the clean customers: a customer is clean exactly when it has a valid row.

    A distinct over valid rows (combined per task) gives them without picking
    each customer's latest record.
    """
    return raw.customers.where(customer_is_valid()).select(F.col("customer_id").cast("bigint").alias("customer_id")).distinct()


def _known_customers(customers: DataFrame) -> DataFrame:
    return customers.select(F.col("customer_id").alias("_known_customer"))


def _sale_columns(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("product").isNotNull()).select(
        F.col("sale_id").cast("bigint").alias("sale_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.col("sale_date"),
        F.trim("product").alias("product"),
        F.col("quantity"),
        F.col("amount"),
    )


def _support_columns(rows: DataFrame, *more: str) -> DataFrame:
    return rows.where(F.col("issue_type").isNotNull()).select(
        F.col("ticket_id").cast("bigint").alias("ticket_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.trim("channel").alias("channel"),
        F.trim("issue_type").alias("issue_type"),
        F.col("resolution_minutes"),
        F.col("satisfaction"),
        *more,
    )


def sales_of_any_customer(raw: RawTables) -> DataFrame:
    """Clean sales before the customer check: join to clean customers to finish them."""
    return _sale_columns(latest_valid_sales(raw))


def support_of_any_customer(raw: RawTables) -> DataFrame:
    """Clean interactions before the customer check: join to clean customers to finish them."""
    return _support_columns(latest_valid_tickets(raw))


def clean_sales(raw: RawTables, customers: DataFrame | None = None) -> DataFrame:
    """Latest valid sales of clean customers with a product, product trimmed.

    The customer check is a semi join: the customer table is unique on its key,
    so it only filters. Spark picks broadcast or shuffle by measured size, and
    adaptive execution splits the partition of a very large buyer.
    """
    return sales_of_customers(latest_valid_sales(raw), clean_customer_ids(raw) if customers is None else customers)


def sales_of_customers(latest: DataFrame, customers: DataFrame) -> DataFrame:
    """The clean sales among ``latest``, the latest valid raw row of each sale."""
    known = _known_customers(customers)
    return _sale_columns(latest.join(known, latest["customer_id"] == known["_known_customer"], "left_semi"))


def clean_support(raw: RawTables, customers: DataFrame | None = None, *more: str) -> DataFrame:
    """Latest interactions of clean customers with an issue type, text trimmed; ``more`` names raw columns to keep."""
    known = _known_customers(clean_customer_ids(raw) if customers is None else customers)
    latest = latest_valid_tickets(raw)
    return _support_columns(latest.join(known, latest["customer_id"] == known["_known_customer"], "left_semi"), *more)


def first_contact_days(raw: RawTables) -> DataFrame:
    """The day (UTC) on which each interaction was first loaded, valid or not."""
    day = utc_date(F.min("ingested_at")).alias("contact_day")
    return raw.tickets.where("ticket_id is not null").groupBy(F.col("ticket_id").cast("bigint").alias("ticket_id")).agg(day)


def orphan_sales(raw: RawTables, customers: DataFrame | None = None) -> DataFrame:
    """Latest valid sales whose customer has no clean record (removed by the customer check)."""
    known = _known_customers(clean_customer_ids(raw) if customers is None else customers)
    latest = latest_valid_sales(raw)
    return latest.join(known, latest["customer_id"] == known["_known_customer"], "left_anti").select(
        F.col("sale_id").cast("bigint").alias("sale_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "sale_date",
        "amount",
        "source_file",
        "ingested_at",
    )


def orphan_tickets(raw: RawTables, customers: DataFrame | None = None) -> DataFrame:
    """Latest valid interactions whose customer has no clean record; issue text untrimmed."""
    known = _known_customers(clean_customer_ids(raw) if customers is None else customers)
    latest = latest_valid_tickets(raw)
    return latest.join(known, latest["customer_id"] == known["_known_customer"], "left_anti").select(
        F.col("ticket_id").cast("bigint").alias("ticket_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "issue_type",
        "source_file",
        "ingested_at",
    )


def _first_failed_rule(rules: list[tuple[str, Column]]) -> Column:
    expr = None
    for reason, failed in rules:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def customer_quarantine(raw: RawTables) -> DataFrame:
    """Every invalid raw customer row, as often as it occurs, with the first rule it breaks."""
    reason = _first_failed_rule(
        [
            ("missing_customer_id", F.col("customer_id").isNull()),
            ("missing_name", F.col("name").isNull()),
            ("missing_birth_date", F.col("birth_date").isNull()),
            ("missing_signup_date", F.col("signup_date").isNull()),
        ]
    )
    c = raw.customers
    return c.where(~customer_is_valid()).select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        *[col for col in c.columns if col != "customer_id"],
        reason.alias("reason"),
    )


def sales_quarantine(raw: RawTables) -> DataFrame:
    """Every invalid raw sale row, as often as it occurs, with the first rule it breaks."""
    reason = _first_failed_rule(
        [
            ("missing_sale_id", F.col("sale_id").isNull()),
            ("missing_customer_id", F.col("customer_id").isNull()),
            ("missing_sale_date", F.col("sale_date").isNull()),
            ("bad_quantity", ~F.coalesce(F.col("quantity") > 0, F.lit(False))),
            ("bad_amount", ~F.coalesce(F.col("amount") > 0, F.lit(False))),
        ]
    )
    s = raw.sales
    return s.where(~sale_is_valid()).select(
        F.col("sale_id").cast("bigint").alias("sale_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "sale_date",
        "product",
        "quantity",
        "amount",
        "source_file",
        "ingested_at",
        reason.alias("reason"),
    )
