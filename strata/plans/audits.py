"""Audits of the raw tables: repeated loads, ties, late arrivals, bad files, history.

Every audit aggregates with map-side combine before it shuffles, so a key or a
file holding a large share of the rows is reduced in each task first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.calendar import utc_date
from strata.operators.dedup import distinct_versions, latest_per_key, load_order, load_order_columns
from strata.operators.numbering import number_within_key
from strata.plans.cleaning import customer_is_valid, sale_is_valid
from strata.sources.tables import RawTables

# Raw table label and key of each raw table, in report order.
RAW_KEYS = (("bronze_customer", "customer_id"), ("bronze_sale", "sale_id"), ("bronze_ticket", "ticket_id"))


def _raw_by_label(raw: RawTables) -> dict[str, DataFrame]:
    return {"bronze_customer": raw.customers, "bronze_sale": raw.sales, "bronze_ticket": raw.tickets}


def duplicate_load_audit(raw: RawTables) -> DataFrame:
    """Keys loaded more than once: rows, distinct versions and first/last load time."""
    tables = _raw_by_label(raw)
    parts = []
    for label, key in RAW_KEYS:
        versions = distinct_versions(tables[label], key)
        parts.append(
            versions.groupBy(F.col(key).cast("bigint").alias("key_value"))
            .agg(
                F.sum("copies").alias("row_count"),
                F.count(F.lit(1)).alias("version_count"),
                F.min("ingested_at").alias("first_loaded"),
                F.max("ingested_at").alias("last_loaded"),
            )
            .where(F.col("row_count") > 1)
            .select(F.lit(label).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


def tied_latest_rows(raw: RawTables) -> DataFrame:
    """Keys whose newest load time is shared by at least two distinct rows.

    Distinct versions are counted per (key, load time), then ``max_by`` picks the
    count at each key's newest load time: three aggregations, no join.
    """
    tables = _raw_by_label(raw)
    parts = []
    for label, key in RAW_KEYS:
        per_time = (
            distinct_versions(tables[label], key)
            .groupBy(key, "ingested_at")
            .agg(F.count(F.lit(1)).alias("_versions"))
        )
        parts.append(
            per_time.groupBy(F.col(key).cast("bigint").alias("key_value"))
            .agg(
                F.max("ingested_at").alias("ingested_at"),
                F.max_by("_versions", "ingested_at").alias("tied_versions"),
            )
            .where(F.col("tied_versions") >= 2)
            .select(F.lit(label).alias("table_name"), "key_value", "ingested_at", "tied_versions")
        )
    return reduce(DataFrame.unionByName, parts)


def late_arriving_sales(raw: RawTables, late_after_days: int = 30) -> DataFrame:
    """Per UTC load month: rows loaded, rows loaded over ``late_after_days`` after the sale, largest delay."""
    s = raw.sales.where(F.col("sale_date").isNotNull())
    load_day = utc_date(F.col("ingested_at"))
    with_delay = s.select(
        F.year(load_day).alias("load_year"),
        F.month(load_day).alias("load_month"),
        F.datediff(load_day, F.col("sale_date")).alias("delay_days"),
    )
    return with_delay.groupBy("load_year", "load_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("delay_days") > late_after_days, True)).alias("late_rows"),
        F.max("delay_days").alias("max_delay_days"),
    )


def file_quality_report(raw: RawTables) -> DataFrame:
    """Per raw sale file: rows, rows failing validation, distinct sales and first load time."""
    return raw.sales.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~sale_is_valid(), True)).alias("invalid_rows"),
        F.countDistinct("sale_id").alias("distinct_sales"),
        F.min("ingested_at").alias("loaded_at"),
    )


def latest_sale_per_key(raw: RawTables) -> DataFrame:
    """Each sale's most recently loaded raw row, whole, before validation."""
    return latest_per_key(raw.sales, "sale_id").select(
        F.col("sale_id").cast("bigint").alias("sale_id"),
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "sale_date",
        "product",
        "quantity",
        "amount",
        "source_file",
        "ingested_at",
    )


def sale_version_history(raw: RawTables) -> DataFrame:
    """Every distinct raw version of each sale numbered in load order, the last marked latest.

    Versions are numbered per sale by ``number_within_key``, which spreads a
    sale with very many versions over many tasks.
    """
    versions = distinct_versions(raw.sales, "sale_id").drop("copies")
    numbered = number_within_key(versions, "sale_id", load_order_columns(versions, "sale_id"), "version")
    numbered = numbered.withColumnRenamed("version_count", "_versions")
    return numbered.select(
        F.col("sale_id").cast("bigint").alias("sale_id"),
        "version",
        F.col("customer_id").cast("bigint").alias("customer_id"),
        "sale_date",
        "product",
        "quantity",
        "amount",
        "source_file",
        "ingested_at",
        (F.col("version") == F.col("_versions")).alias("is_latest"),
    )


# Attributes tracked by the customer history, after trimming.
HISTORY_ATTRIBUTES = ("name", "sex", "birth_date", "city", "state", "signup_date")


def customer_versions(raw: RawTables) -> DataFrame:
    """Versions of each customer's cleaned attributes, numbered from 1 in load order.

    Valid raw rows, verbatim repeats collapsed, are taken in arrival order per
    customer; a new version starts whenever the trimmed attributes differ from
    the previous row (NULL equals NULL). Adds ``valid_from``, ``version`` and
    ``version_count``. Rows are numbered with ``number_within_key`` and neighbours matched by
    joins on (customer, number), unique pairs, so one customer with very many
    rows is not handled by a single task.
    """
    valid = distinct_versions(raw.customers.where(customer_is_valid()), "customer_id").drop("copies")
    numbered = number_within_key(valid, "customer_id", load_order_columns(valid, "customer_id"), "_arrival")
    trimmed = numbered.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.trim("name").alias("name"),
        F.trim("sex").alias("sex"),
        "birth_date",
        F.trim("city").alias("city"),
        F.trim("state").alias("state"),
        "signup_date",
        "ingested_at",
        "_arrival",
    )
    previous = trimmed.select(
        "customer_id",
        (F.col("_arrival") + 1).alias("_arrival"),
        *[F.col(c).alias(f"_previous_{c}") for c in HISTORY_ATTRIBUTES],
    )
    flagged = trimmed.join(previous, ["customer_id", "_arrival"], "left")
    same_as_previous = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.col(f"_previous_{c}")) for c in HISTORY_ATTRIBUTES],
        F.col("_arrival") > 1,
    )
    starts = (
        flagged.withColumn("_same", same_as_previous)
        .where(~F.col("_same"))
        .select("customer_id", *HISTORY_ATTRIBUTES, F.col("ingested_at").alias("valid_from"), "_arrival")
    )
    return number_within_key(starts, "customer_id", ["_arrival"], "version").drop("_arrival")


def customer_history(raw: RawTables) -> DataFrame:
    """Slowly changing history (type 2) of each customer's cleaned attributes.

    ``valid_to`` is the next version's ``valid_from``; the last version is
    current and equals the customer's clean record.
    """
    versions = customer_versions(raw)
    following = versions.select(
        "customer_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to")
    )
    return versions.join(following, ["customer_id", "version"], "left").select(
        "customer_id",
        *HISTORY_ATTRIBUTES,
        "valid_from",
        "valid_to",
        (F.col("version") == F.col("version_count")).alias("is_current"),
    )


def raw_load_batches(raw: RawTables) -> DataFrame:
    """Per raw table and load time: rows, source files, distinct keys and rows without a key.

    One row per load batch, to spot a batch that loaded nothing new, loaded a
    file twice or brought many keyless rows. Distinct counts are exact
    (rewritten by Spark into a two-level aggregation, combined per task).
    """
    tables = _raw_by_label(raw)
    parts = []
    for label, key in RAW_KEYS:
        parts.append(
            tables[label]
            .groupBy("ingested_at")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.countDistinct("source_file").alias("files"),
                F.countDistinct(key).alias("distinct_keys"),
                F.count(F.when(F.col(key).isNull(), True)).alias("rows_without_key"),
            )
            .select(F.lit(label).alias("table_name"), "*")
        )
    return reduce(DataFrame.unionByName, parts)
