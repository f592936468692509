"""Publishing: layer databases, table replacement, views, and whole-layer jobs.

Tables are saved as external Parquet tables under ``<root>/<layer>/<name>`` inside
one database per layer (``<prefix>_raw``, ``<prefix>_clean``, ``<prefix>_mart``).
Each table is replaced as a whole once its new rows are written: after a stopped
run every table holds its old or its new rows, and running again finishes the work.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.counts import row_counts
from strata.plans import cleaning, display, marts, quality
from strata.plans.marts import CleanTables
from strata.sources.tables import RawTables
from strata.storage import replace_whole

# Names of the saved clean inputs of the mart layer.
CLEAN_INPUTS = ("clean_customers", "clean_sales", "clean_support")
# Clean-layer display tables, dimensions before the facts that join them.
CLEAN_LAYER_TABLES = (
    "silver_customer_dim",
    "silver_geography_dim",
    "silver_issue_dim",
    "silver_product_dim",
    "silver_sales_fact",
    "silver_support_fact",
)
# Mart tables, dimensions before facts and reports.
MART_TABLES = (
    "gold_customer_dim",
    "gold_date_dim",
    "gold_product_dim",
    "gold_issue_dim",
    "gold_sales_fact",
    "gold_support_fact",
    "monthly_product_sales",
    "customer_ranking",
    "support_summary",
)
CUSTOMER_360_VIEW = "customer_360"


@dataclass(frozen=True)
class Warehouse:
    """Storage root and database-name prefix of the published layers."""

    root: str
    prefix: str = "strata"

    def database(self, layer: str) -> str:
        return f"{self.prefix}_{layer}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.database(layer)}.{name}"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"


def ensure_layer(spark: SparkSession, wh: Warehouse, layer: str) -> str:
    db = wh.database(layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{wh.root}/{layer}'")
    return db


def replace_table(df: DataFrame, wh: Warehouse, layer: str, name: str) -> str:
    """Replace (or create) the layer table ``name`` with ``df``; returns its qualified name."""
    ensure_layer(df.sparkSession, wh, layer)
    qualified = wh.table(layer, name)
    replace_whole(df, qualified, wh.location(layer, name))
    return qualified


def replace_tables(spark: SparkSession, wh: Warehouse, layer: str, tables: dict[str, Callable[[], DataFrame]]) -> None:
    """Replace layer tables that do not need each other at the same time.

    One table's jobs use the cores that another's last tasks leave idle. If one
    fails, the others are still finished before its error is raised.
    """
    ensure_layer(spark, wh, layer)
    with ThreadPoolExecutor(len(tables)) as pool:
        runs = [pool.submit(lambda n=name, t=table: replace_table(t(), wh, layer, n)) for name, table in tables.items()]
    for run in runs:
        run.result()


def saved_clean_tables(spark: SparkSession, wh: Warehouse) -> CleanTables:
    return CleanTables(*(spark.table(wh.table("clean", n)) for n in CLEAN_INPUTS))


def save_clean_inputs(raw: RawTables, wh: Warehouse) -> CleanTables:
    """Save clean customers, sales and support once per run and read them back."""
    customers = cleaning.clean_customers(raw)
    replace_table(customers, wh, "clean", "clean_customers")
    spark = raw.sales.sparkSession
    customers = spark.table(wh.table("clean", "clean_customers"))
    facts = {
        "clean_sales": lambda: cleaning.clean_sales(raw, customers),
        "clean_support": lambda: cleaning.clean_support(raw, customers),
    }
    replace_tables(spark, wh, "clean", facts)
    return saved_clean_tables(spark, wh)


def _run_time() -> Column:
    """One audit time for every table of a run."""
    return F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")


def write_customer_quarantine(raw: RawTables, wh: Warehouse) -> str:
    """Write invalid raw customer rows, with their reasons, to their own clean-layer table."""
    return replace_table(cleaning.customer_quarantine(raw), wh, "clean", "customer_quarantine")


def write_sales_quarantine(raw: RawTables, wh: Warehouse) -> str:
    """Write invalid raw sale rows, with their reasons, to their own clean-layer table."""
    return replace_table(cleaning.sales_quarantine(raw), wh, "clean", "sales_quarantine")


class OrphanCheckError(RuntimeError):
    """A clean-layer fact row refers to a key missing from its dimension."""


def build_clean_layer(raw: RawTables, wh: Warehouse, *, fail_on_orphans: bool = True) -> tuple[DataFrame, DataFrame]:
    """Rebuild the six clean-layer display tables from the raw tables.

    Dimensions are written before the facts that join them; afterwards the
    orphan checks run over the written tables. Returns (row counts, orphan counts).
    """
    spark = raw.sales.sparkSession
    clean = save_clean_inputs(raw, wh)
    at = _run_time()

    def t(name: str) -> DataFrame:
        return spark.table(wh.table("clean", name))

    dimensions = {
        "customer_quarantine": lambda: cleaning.customer_quarantine(raw),
        "sales_quarantine": lambda: cleaning.sales_quarantine(raw),
        "silver_customer_dim": lambda: display.customer_display_dim(clean.customers, at),
        "silver_geography_dim": lambda: display.geography_dim(raw),
        "silver_issue_dim": lambda: display.raw_issue_dim(raw),
        "silver_product_dim": lambda: display.raw_product_dim(raw),
    }
    facts = {
        "silver_sales_fact": lambda: display.sales_display_fact(clean.sales, t("silver_product_dim"), at),
        "silver_support_fact": lambda: display.support_display_fact(clean.support, t("silver_issue_dim"), at),
    }
    replace_tables(spark, wh, "clean", dimensions)
    replace_tables(spark, wh, "clean", facts)
    counts = row_counts({name: t(name) for name in CLEAN_LAYER_TABLES})
    orphans = quality.orphan_counts(
        t("silver_sales_fact"),
        t("silver_support_fact"),
        t("silver_customer_dim"),
        t("silver_product_dim"),
        t("silver_issue_dim"),
    )
    found = [r for r in orphans.collect() if r["orphan_count"]]
    if found and fail_on_orphans:
        raise OrphanCheckError(f"orphan rows in the clean layer: {found}")
    return counts, orphans


def publish_customer_360(spark: SparkSession, wh: Warehouse) -> str:
    """Publish the customer-360 view over the saved clean tables; it is evaluated on read."""
    ensure_layer(spark, wh, "mart")
    customers, sales, support = (wh.table("clean", name) for name in CLEAN_INPUTS)
    definition = marts.CUSTOMER_360_SQL.format(customers=customers, sales=sales, support=support)
    view = wh.table("mart", CUSTOMER_360_VIEW)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {definition}")
    return view


def build_mart_layer(clean: CleanTables, wh: Warehouse, *, preview_rows: int = 10) -> DataFrame:
    """Rebuild the star schema and reports from saved clean tables; publish the customer-360 view.

    Returns the row counts of the nine mart tables (the view is not counted) and
    prints ``preview_rows`` rows of the view.
    """
    spark = clean.sales.sparkSession

    def t(name: str) -> DataFrame:
        return spark.table(wh.table("mart", name))

    replace_table(marts.customer_dim(clean), wh, "mart", "gold_customer_dim")
    dimensions = {
        "gold_date_dim": lambda: marts.date_dim(clean),
        "gold_product_dim": lambda: marts.product_dim(clean),
        "gold_issue_dim": lambda: marts.issue_dim(clean),
    }
    facts_and_reports = {
        "gold_sales_fact": lambda: marts.sales_fact(clean, t("gold_product_dim")),
        "gold_support_fact": lambda: marts.support_fact(clean, t("gold_issue_dim")),
        "monthly_product_sales": lambda: marts.monthly_product_sales(clean),
        "customer_ranking": lambda: marts.customer_ranking(clean),
        "support_summary": lambda: marts.support_summary(clean),
    }
    replace_tables(spark, wh, "mart", dimensions)
    replace_tables(spark, wh, "mart", facts_and_reports)
    view = publish_customer_360(spark, wh)
    if preview_rows:
        spark.table(view).orderBy("customer_id").show(preview_rows, truncate=False)
    return row_counts({name: t(name) for name in MART_TABLES})


def refresh_layers(raw: RawTables, wh: Warehouse, raw_names: tuple[str, str, str]) -> DataFrame:
    """Rebuild clean then mart layers from ``raw``; row counts of every layer's tables."""
    clean_counts, _ = build_clean_layer(raw, wh)
    mart_counts = build_mart_layer(saved_clean_tables(raw.sales.sparkSession, wh), wh, preview_rows=0)
    raw_counts = row_counts(dict(zip(raw_names, (raw.customers, raw.sales, raw.tickets))))
    return (
        raw_counts.select(F.lit("raw").alias("layer"), "*")
        .unionByName(clean_counts.select(F.lit("clean").alias("layer"), "*"))
        .unionByName(mart_counts.select(F.lit("mart").alias("layer"), "*"))
    )
