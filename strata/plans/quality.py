"""Data-quality checks: row counts per layer, orphan checks, funnels, previews."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.counts import row_counts
from strata.plans import cleaning
from strata.sources.tables import RawTables


def orphan_counts(
    sales_fact: DataFrame,
    support_fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    issues: DataFrame,
) -> DataFrame:
    """Referential checks of the clean-layer facts; a NULL key counts as an orphan.

    Each check is an anti join followed by a count, so only unmatched rows flow
    on; every count is expected to be 0.
    """
    checks = [
        ("sales_without_customer", sales_fact, customers, "customer_id"),
        ("sales_without_product", sales_fact, products, "product_id"),
        ("support_without_customer", support_fact, customers, "customer_id"),
        ("support_without_issue_type", support_fact, issues, "issue_type_id"),
    ]
    parts = []
    for name, child, parent, key in checks:
        parent_keys = parent.select(F.col(key).alias("_parent_key"))
        orphans = child.select(key).join(parent_keys, F.col(key) == F.col("_parent_key"), "left_anti")
        parts.append(
            orphans.agg(F.count(F.lit(1)).alias("orphan_count")).select(
                F.lit(name).alias("check_name"), "orphan_count"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def raw_row_counts(raw: RawTables, names: tuple[str, str, str]) -> DataFrame:
    """Rows of the three raw tables, NULL keys and verbatim repeats included."""
    return row_counts(dict(zip(names, (raw.customers, raw.sales, raw.tickets))))


def clean_layer_funnel(raw: RawTables) -> DataFrame:
    """Per feed: raw rows, valid rows, distinct valid keys and rows of the clean table."""
    customers = cleaning.clean_customers(raw)
    feeds = [
        ("customer", raw.customers, cleaning.customer_is_valid(), "customer_id", customers),
        ("sale", raw.sales, cleaning.sale_is_valid(), "sale_id", cleaning.clean_sales(raw, customers)),
        ("support", raw.tickets, cleaning.ticket_is_valid(), "ticket_id", cleaning.clean_support(raw, customers)),
    ]
    parts = []
    for name, table, valid, key, clean in feeds:
        raw_stats = table.agg(
            F.count(F.lit(1)).alias("raw_rows"),
            F.count(F.when(valid, True)).alias("valid_rows"),
        )
        kept = table.where(valid).select(key).distinct().agg(F.count(F.lit(1)).alias("kept_keys"))
        clean_rows = clean.agg(F.count(F.lit(1)).alias("clean_rows"))
        # Three one-row aggregates side by side: each join pairs exactly one row with one row.
        parts.append(
            raw_stats.withColumn("_one", F.lit(1))
            .join(kept.withColumn("_one", F.lit(1)), "_one")
            .join(clean_rows.withColumn("_one", F.lit(1)), "_one")
            .select(F.lit(name).alias("feed"), "raw_rows", "valid_rows", "kept_keys", "clean_rows")
        )
    return reduce(DataFrame.unionByName, parts)


def product_id_drift(raw_products: DataFrame, mart_products: DataFrame) -> DataFrame:
    """Per mart product: its clean-layer and mart keys, and whether they differ."""
    silver = raw_products.select("product", F.col("product_id").alias("silver_id"))
    gold = mart_products.select("product", F.col("product_id").alias("gold_id"))
    return gold.join(silver, "product", "left").select(
        "product", "silver_id", "gold_id", (F.col("silver_id") != F.col("gold_id")).alias("differs")
    )


def revenue_reconciliation(
    clean_sales: DataFrame,
    sales_fact: DataFrame,
    monthly: DataFrame,
    ranking: DataFrame,
    customer_360: DataFrame,
) -> DataFrame:
    """Sale count and revenue as each sales dataset reports them; all five should agree."""
    money = "decimal(30,2)"

    def rows_and_sum(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("sale_count"), F.sum("amount").cast(money).alias("revenue")
        ).select(F.lit(name).alias("dataset"), "sale_count", "revenue")

    def summed(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.sum("sale_count").cast("bigint").alias("sale_count"),
            F.sum("revenue").cast(money).alias("revenue"),
        ).select(F.lit(name).alias("dataset"), "sale_count", "revenue")

    parts = [
        rows_and_sum("clean_sales", clean_sales),
        rows_and_sum("gold_sales_fact", sales_fact),
        summed("monthly_product_sales", monthly),
        summed("customer_ranking", ranking),
        summed("customer_360", customer_360),
    ]
    return reduce(DataFrame.unionByName, parts)


def lineage_sample(raw_customers: DataFrame, n: int = 5) -> DataFrame:
    """A preview of where raw customer rows came from: ``n`` rows with source file and load time."""
    return raw_customers.select(
        F.col("customer_id").cast("bigint").alias("customer_id"), "name", "source_file", "ingested_at"
    ).limit(n)


def sample_by_key(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """``n`` rows of ``df`` with the smallest keys: a distributed top-n, stable across runs."""
    return df.orderBy(key).limit(n)
