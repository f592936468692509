"""Named analytics queries over a data folder.

Each function takes a ``SparkSession`` and the folder holding the raw tables
(``bronze_customer``, ``bronze_sale``, ``bronze_ticket``) and the arrived CSV
lines (``landing_customer``, ``landing_sale``, ``landing_ticket``) as Parquet,
and returns a DataFrame. Nothing is collected; callers decide how to act.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from strata.feeds import FEEDS
from strata.operators.counts import row_counts
from strata.plans import audits, cleaning, customers, display, landing, marts, products, publish, quality, repeat_purchases
from strata.plans.marts import CleanTables
from strata.plans.publish import Warehouse
from strata.sources.tables import (
    LANDING_CUSTOMER,
    LANDING_SALE,
    LANDING_TICKET,
    RAW_CUSTOMER,
    RAW_SALE,
    RAW_TICKET,
    RawTables,
    read_parquet_table,
    read_raw_tables,
)
from strata.storage import new_work_area


def raw_tables(spark: SparkSession, folder: str) -> RawTables:
    return read_raw_tables(spark, folder)


def clean_tables(raw: RawTables) -> CleanTables:
    """The three clean tables, sharing one clean-customer plan."""
    return CleanTables(
        customers=cleaning.clean_customers(raw),
        sales=cleaning.clean_sales(raw),
        support=cleaning.clean_support(raw),
        sales_of_any_customer=cleaning.sales_of_any_customer(raw),
        support_of_any_customer=cleaning.support_of_any_customer(raw),
    )


def landing_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    names = {"customer": LANDING_CUSTOMER, "sale": LANDING_SALE, "support": LANDING_TICKET}
    return {feed.name: read_parquet_table(spark, folder, names[feed.name]) for feed in FEEDS}


def _clean(spark: SparkSession, folder: str) -> CleanTables:
    return clean_tables(raw_tables(spark, folder))


def _clean_once(raw: RawTables) -> CleanTables:
    """The clean tables, derived once and saved, for queries that build several tables from them."""
    return publish.save_clean_inputs(raw, fresh_warehouse(raw.sales.sparkSession, "clean"))


# Clean layer -----------------------------------------------------------------


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's latest valid record, trimmed, with native dates."""
    return cleaning.clean_customers(raw_tables(spark, folder))


def clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale's latest valid record, for clean customers and a known product."""
    return _clean(spark, folder).sales


def clean_support(spark: SparkSession, folder: str) -> DataFrame:
    """Each interaction's latest record, for clean customers and a known issue type."""
    return _clean(spark, folder).support


def latest_sale_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently loaded raw row of every sale, before validation."""
    return audits.latest_sale_per_key(raw_tables(spark, folder))


def orphan_sales_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid sales that the customer check removes."""
    return cleaning.orphan_sales(raw_tables(spark, folder))


def orphan_tickets_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Latest valid interactions that the customer check removes."""
    return cleaning.orphan_tickets(raw_tables(spark, folder))


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sale rows failing validation, with the first rule broken, written to their own table."""
    wh = fresh_warehouse(spark, "quarantine")
    return spark.table(publish.write_sales_quarantine(raw_tables(spark, folder), wh))


def customer_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer rows failing validation, with the first rule broken, written to their own table."""
    wh = fresh_warehouse(spark, "quarantine")
    return spark.table(publish.write_customer_quarantine(raw_tables(spark, folder), wh))


# Clean-layer display tables --------------------------------------------------


def _saved(df: DataFrame, layer: str, name: str) -> DataFrame:
    """Replace the layer's table ``name`` in a new warehouse with ``df`` and return the saved table."""
    return df.sparkSession.table(publish.replace_table(df, fresh_warehouse(df.sparkSession, name), layer, name))


def _saved_report(df: DataFrame, name: str) -> DataFrame:
    return _saved(df, "mart", name).orderBy(*marts.REPORT_ORDER[name])


def silver_customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the clean layer's table of this name and return it."""
    return _saved(display.customer_display_dim(cleaning.clean_customers(raw_tables(spark, folder))), "clean", "silver_customer_dim")


def silver_geography_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the clean layer's table of this name and return it."""
    return _saved(display.geography_dim(raw_tables(spark, folder)), "clean", "silver_geography_dim")


def silver_issue_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the clean layer's table of this name and return it."""
    return _saved(display.raw_issue_dim(raw_tables(spark, folder)), "clean", "silver_issue_dim")


def silver_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the clean layer's table of this name and return it."""
    return _saved(display.raw_product_dim(raw_tables(spark, folder)), "clean", "silver_product_dim")


def silver_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the clean layer's sales fact, joined to the saved product dimension, and return it."""
    raw = raw_tables(spark, folder)
    products = _saved(display.raw_product_dim(raw), "clean", "silver_product_dim")
    return _saved(display.sales_display_fact(clean_tables(raw).sales, products), "clean", "silver_sales_fact")


def silver_support_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the clean layer's support fact, joined to the saved issue dimension, and return it."""
    raw = raw_tables(spark, folder)
    issues = _saved(display.raw_issue_dim(raw), "clean", "silver_issue_dim")
    return _saved(display.support_display_fact(clean_tables(raw).support, issues), "clean", "silver_support_fact")


def silver_tables(raw: RawTables) -> dict[str, DataFrame]:
    """The six clean-layer display tables, in build order (dimensions before facts)."""
    clean = _clean_once(raw)
    products = display.raw_product_dim(raw)
    issues = display.raw_issue_dim(raw)
    return {
        "silver_customer_dim": display.customer_display_dim(clean.customers),
        "silver_geography_dim": display.geography_dim(raw),
        "silver_issue_dim": issues,
        "silver_product_dim": products,
        "silver_sales_fact": display.sales_display_fact(clean.sales, products),
        "silver_support_fact": display.support_display_fact(clean.support, issues),
    }


def silver_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each of the six clean-layer display tables."""
    return row_counts(silver_tables(raw_tables(spark, folder)))


def orphan_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Referential checks of the clean-layer facts against their dimensions (all 0)."""
    t = silver_tables(raw_tables(spark, folder))
    return quality.orphan_counts(
        t["silver_sales_fact"],
        t["silver_support_fact"],
        t["silver_customer_dim"],
        t["silver_product_dim"],
        t["silver_issue_dim"],
    )


def geography_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return marts.geography_customer_counts(display.geography_dim(raw), cleaning.clean_customers(raw))


def product_id_drift(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_tables(spark, folder)
    return quality.product_id_drift(display.raw_product_dim(raw), marts.product_dim(clean_tables(raw)))


# Mart layer ------------------------------------------------------------------


def gold_customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the mart layer's table of this name and return it."""
    return _saved(marts.customer_dim(_clean(spark, folder)), "mart", "gold_customer_dim")


def gold_date_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the mart layer's table of this name and return it."""
    return _saved(marts.date_dim(_clean(spark, folder)), "mart", "gold_date_dim")


def gold_product_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the mart layer's table of this name and return it."""
    return _saved(marts.product_dim(_clean(spark, folder)), "mart", "gold_product_dim")


def gold_issue_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the mart layer's table of this name and return it."""
    return _saved(marts.issue_dim(_clean(spark, folder)), "mart", "gold_issue_dim")


def gold_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the mart's sales fact, joined to the saved product dimension, and return it."""
    clean = _clean(spark, folder)
    products = _saved(marts.product_dim(clean), "mart", "gold_product_dim")
    return _saved(marts.sales_fact(clean, products), "mart", "gold_sales_fact")


def gold_support_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the mart's support fact, joined to the saved issue dimension, and return it."""
    clean = _clean(spark, folder)
    issues = _saved(marts.issue_dim(clean), "mart", "gold_issue_dim")
    return _saved(marts.support_fact(clean, issues), "mart", "gold_support_fact")


def monthly_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the mart layer's report of this name and return it sorted."""
    return _saved_report(marts.monthly_product_sales(_clean(spark, folder)), "monthly_product_sales")


def customer_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the mart layer's report of this name and return it sorted."""
    return _saved_report(marts.customer_ranking(_clean(spark, folder)), "customer_ranking")


def support_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the mart layer's report of this name and return it sorted."""
    return _saved_report(marts.support_summary(_clean(spark, folder)), "support_summary")


def customer_360(spark: SparkSession, folder: str) -> DataFrame:
    """Save the clean tables, publish the customer-360 view over them and return the view."""
    wh = fresh_warehouse(spark, "customer-360")
    publish.save_clean_inputs(raw_tables(spark, folder), wh)
    return spark.table(publish.publish_customer_360(spark, wh))


def customer_360_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Ten rows of the customer-360 view (the ten smallest customer ids)."""
    return quality.sample_by_key(customer_360(spark, folder), "customer_id", 10)


def customers_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    return marts.customers_without_sales(_clean(spark, folder))


def state_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return marts.state_revenue_summary(_clean(spark, folder))


def revenue_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    clean = _with_saved_sales(_clean(spark, folder))
    return marts.revenue_by_weekday(clean.sales, marts.date_dim(clean))


def _with_saved_sales(clean: CleanTables) -> CleanTables:
    """Save the clean sales once when a query derives several star-schema tables from them alone."""
    return dataclasses.replace(clean, sales=_saved(clean.sales, "clean", "clean_sales"), sales_of_any_customer=None)


def quarterly_product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    clean = _with_saved_sales(_clean(spark, folder))
    products = marts.product_dim(clean)
    return marts.quarterly_product_revenue(
        marts.sales_fact(clean, products), marts.date_dim(clean), products
    )


def gold_tables(clean: CleanTables) -> dict[str, DataFrame]:
    """The nine mart tables, dimensions first."""
    products = marts.product_dim(clean)
    issues = marts.issue_dim(clean)
    return {
        "gold_customer_dim": marts.customer_dim(clean),
        "gold_date_dim": marts.date_dim(clean),
        "gold_product_dim": products,
        "gold_issue_dim": issues,
        "gold_sales_fact": marts.sales_fact(clean, products),
        "gold_support_fact": marts.support_fact(clean, issues),
        "monthly_product_sales": marts.monthly_product_sales(clean),
        "customer_ranking": marts.customer_ranking(clean),
        "support_summary": marts.support_summary(clean),
    }


def gold_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each of the nine mart tables; the customer-360 view is not counted."""
    return row_counts(gold_tables(_clean_once(raw_tables(spark, folder))))


def revenue_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean_once(raw_tables(spark, folder))
    return quality.revenue_reconciliation(
        clean.sales,
        marts.sales_fact(clean),
        marts.monthly_product_sales(clean),
        marts.customer_ranking(clean),
        marts.customer_360(clean),
    )


def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_monthly_buyers(_clean(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return marts.approx_amount_quantiles(_clean(spark, folder))


# Customers and products over time --------------------------------------------


def customer_history_as_of(
    spark: SparkSession, folder: str, as_of: dt.datetime = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Each customer's cleaned attributes as of a load time."""
    return customers.customer_history_as_of(raw_tables(spark, folder), as_of)


def point_in_time_sales_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean sale with the city and state its customer had when buying."""
    raw = raw_tables(spark, folder)
    return customers.point_in_time_sales_fact(clean_tables(raw).sales, raw)


def customer_identity_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Save which person each customer id belongs to, and total every person's sales and support."""
    clean = _clean_once(raw_tables(spark, folder))
    people = _saved(customers.customer_people(clean.customers), "clean", "customer_people")
    return customers.person_totals(people, clean)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers per month after the first purchase, by month of first purchase."""
    return customers.customer_cohort_retention(_clean(spark, folder).sales)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer's recency, frequency and revenue, each scored from 1 to 5."""
    return customers.customer_rfm_scores(_clean(spark, folder).sales)


def support_backlog_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Support load per issue type and load month."""
    return customers.support_backlog_by_month(cleaning.clean_support(raw_tables(spark, folder), None, "ingested_at"))


def product_spelling_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every product text of the clean sales with its standard spelling."""
    return products.product_spelling_map(_clean(spark, folder).sales)


def _standard_sales(sales: DataFrame) -> DataFrame:
    """The clean sales, derived once and saved, with each product in its standard spelling."""
    saved = _saved(sales, "clean", "clean_sales")
    return products.with_standard_product(saved, products.product_spelling_map(saved))


def products_also_bought(spark: SparkSession, folder: str) -> DataFrame:
    """For each product the five others that most of its customers also bought."""
    sales = _saved(_clean(spark, folder).sales, "clean", "clean_sales")
    return products.products_also_bought(sales, products.product_spelling_map(sales))


def implausible_sale_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean sales priced more than ten times above or below their product's usual price."""
    return products.implausible_sale_amounts(_standard_sales(_clean(spark, folder).sales))


def product_support_load(spark: SparkSession, folder: str) -> DataFrame:
    """Support interactions per product that the customer had bought last."""
    raw = raw_tables(spark, folder)
    clean = clean_tables(raw)
    contacts = clean.support.join(cleaning.first_contact_days(raw), "ticket_id")
    return products.product_support_load(_standard_sales(clean.sales), contacts)


def repeat_purchase_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each earlier buyer's probability of buying again in the third quarter of 2025."""
    return repeat_purchases.repeat_purchase_scores(_clean(spark, folder).sales, dt.date(2025, 7, 1))


# Raw-layer checks and audits -------------------------------------------------


def bronze_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.raw_row_counts(raw_tables(spark, folder), (RAW_CUSTOMER, RAW_SALE, RAW_TICKET))


def lineage_sample(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lineage_sample(raw_tables(spark, folder).customers)


def clean_layer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return quality.clean_layer_funnel(raw_tables(spark, folder))


def duplicate_load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_load_audit(raw_tables(spark, folder))


def tied_latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.tied_latest_rows(raw_tables(spark, folder))


def late_arriving_sales(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arriving_sales(raw_tables(spark, folder))


def file_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.file_quality_report(raw_tables(spark, folder))


def sale_version_history(spark: SparkSession, folder: str) -> DataFrame:
    return audits.sale_version_history(raw_tables(spark, folder))


def raw_load_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and load batch: rows, files, distinct keys and keyless rows."""
    return audits.raw_load_batches(raw_tables(spark, folder))


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return audits.customer_history(raw_tables(spark, folder))


# Landing audits --------------------------------------------------------------


def landing_file_routing(spark: SparkSession, folder: str) -> DataFrame:
    return landing.landing_file_routing(landing_tables(spark, folder))


def rewritten_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    return landing.rewritten_file_audit(landing_tables(spark, folder))


def invalid_field_report(spark: SparkSession, folder: str) -> DataFrame:
    return landing.invalid_field_report(landing_tables(spark, folder))


def strict_feed_typing(spark: SparkSession, folder: str) -> DataFrame:
    return landing.strict_typing_summary(landing_tables(spark, folder))


# Whole-layer jobs ----------------------------------------------------------------


def fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A new warehouse under the shared checkpoint folder, with its own database names."""
    root = new_work_area(spark, label)
    return Warehouse(root=root, prefix=f"strata_{root.rsplit('-', 1)[-1]}")


def silver_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the six clean-layer tables, check orphans, and report their row counts."""
    counts, _ = publish.build_clean_layer(raw_tables(spark, folder), fresh_warehouse(spark, "clean-layer"))
    return counts


def gold_layer_build(spark: SparkSession, folder: str) -> DataFrame:
    """Save the clean inputs once, rebuild the nine mart tables and the customer-360 view."""
    wh = fresh_warehouse(spark, "mart-layer")
    clean = publish.save_clean_inputs(raw_tables(spark, folder), wh)
    return publish.build_mart_layer(clean, wh)
