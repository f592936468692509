"""Mart layer: star schema, reports, customer ranking and customer-360.

Everything reads the clean tables (``strata.plans.cleaning``). Facts are always
aggregated per key *before* they are joined to a dimension or to each other, so
joins see one row per key and two facts never multiply each other's rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.calendar import calendar_columns
from strata.operators.numbering import dense_number, rank_desc
from strata.storage import materialize


@dataclass(frozen=True)
class CleanTables:
    """The three clean tables every mart is built from.

    ``sales_of_any_customer`` and ``support_of_any_customer`` optionally hold
    the same rows before the customer check. Summaries that are joined to the
    customers anyway use them: each fact is reduced per customer (map-side)
    before it meets the customer table, instead of shuffling every raw fact row
    to check its customer first. They equal ``sales``/``support`` when absent.
    """

    customers: DataFrame
    sales: DataFrame
    support: DataFrame
    sales_of_any_customer: DataFrame | None = None
    support_of_any_customer: DataFrame | None = None

    def sales_to_summarise(self) -> DataFrame:
        return self.sales if self.sales_of_any_customer is None else self.sales_of_any_customer

    def support_to_summarise(self) -> DataFrame:
        return self.support if self.support_of_any_customer is None else self.support_of_any_customer


def customer_dim(clean: CleanTables) -> DataFrame:
    """The clean customers with their seven columns unchanged."""
    return clean.customers.select(
        "customer_id", "name", "sex", "birth_date", "city", "state", "signup_date"
    )


def date_dim(clean: CleanTables) -> DataFrame:
    """One row per date with a clean sale (gaps are not filled), with calendar attributes."""
    dates = clean.sales.where(F.col("sale_date").isNotNull()).select(F.col("sale_date").alias("date")).distinct()
    return dates.select("date", *calendar_columns(F.col("date")))


def product_dim(clean: CleanTables) -> DataFrame:
    """Distinct products of clean sales numbered 1..N in ascending code-point order."""
    return dense_number(clean.sales.where(F.col("product").isNotNull()), ["product"], "product_id")


def issue_dim(clean: CleanTables) -> DataFrame:
    """Distinct issue types of clean interactions numbered 1..N in ascending order."""
    return dense_number(clean.support.where(F.col("issue_type").isNotNull()), ["issue_type"], "issue_type_id")


def sales_fact(clean: CleanTables, products: DataFrame | None = None) -> DataFrame:
    """Clean sales with the product text replaced by the mart product key."""
    products = product_dim(clean) if products is None else products
    return clean.sales.join(products, "product", "left").select(
        "sale_id", "customer_id", "product_id", "sale_date", "quantity", "amount"
    )


def support_fact(clean: CleanTables, issues: DataFrame | None = None) -> DataFrame:
    """Clean interactions with the issue text replaced by the mart issue key."""
    issues = issue_dim(clean) if issues is None else issues
    return clean.support.join(issues, "issue_type", "left").select(
        "ticket_id", "customer_id", "issue_type_id", "channel", "resolution_minutes", "satisfaction"
    )


# How each report is read. A saved table keeps no order, so reports are sorted
# when they are read, ascending with NULLs first.
REPORT_ORDER = {
    "monthly_product_sales": ["year", "month", "product"],
    "customer_ranking": ["revenue_rank", "customer_id"],
    "support_summary": ["issue_type", "channel"],
}


def monthly_product_sales(clean: CleanTables) -> DataFrame:
    """Sales, units, exact revenue and mean sale amount per calendar month and product.

    ``amount`` is a sale's total, so revenue sums it as is; the average is per
    sale, not per unit (DECIMAL(14,6), rounded half up).
    """
    s = clean.sales
    return s.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month"), F.col("product")
    ).agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("quantity").alias("item_count"),
        F.sum("amount").alias("revenue"),
        F.avg("amount").alias("avg_amount"),
    )


def sales_per_customer(clean: CleanTables) -> DataFrame:
    """Sale count, exact revenue and mean amount per customer (map-side combined).

    Join the result to clean customers: rows of other customers are only
    dropped there.
    """
    return clean.sales_to_summarise().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sale_count"),
        F.sum("amount").alias("revenue"),
        F.avg("amount").alias("avg_amount"),
    )


def customer_ranking(clean: CleanTables) -> DataFrame:
    """Customers with at least one clean sale, ranked by revenue over all customers at once.

    Sales are aggregated per customer first, then joined to the customer names,
    checkpointed, and ranked with ``rank_desc`` (ties share a rank and leave a gap).
    """
    per_customer = sales_per_customer(clean)
    profile = clean.customers.select("customer_id", "name", "state")
    ranked_input = materialize(per_customer.join(profile, "customer_id", "inner"))
    ranked = rank_desc(ranked_input, "revenue", "revenue_rank")
    return ranked.select(
        "customer_id", "name", "state", "sale_count", "revenue", "avg_amount", "revenue_rank"
    )


def support_summary(clean: CleanTables) -> DataFrame:
    """Interactions, mean resolution time and mean satisfaction per issue type and channel.

    A NULL channel is its own group; means skip NULLs and are NULL when all are.
    """
    return clean.support.groupBy("issue_type", "channel").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.avg("resolution_minutes").alias("avg_resolution_minutes"),
        F.avg("satisfaction").alias("avg_satisfaction"),
    )


# One definition of the customer overview, for the query and the published view. Sales and
# interactions are stacked and totalled in one pass, so the customers are joined once.
CUSTOMER_360_SQL = """
WITH activity AS (
  SELECT customer_id, 1 AS sale, amount, 0 AS ticket, CAST(NULL AS INT) AS minutes, CAST(NULL AS INT) AS rating
  FROM {sales}
  UNION ALL
  SELECT customer_id, 0, CAST(NULL AS DECIMAL(10,2)), 1, resolution_minutes, satisfaction
  FROM {support}
),
totals AS (
  SELECT customer_id, sum(sale) AS sales, sum(amount) AS paid, avg(amount) AS mean_paid,
         sum(ticket) AS tickets, avg(minutes) AS mean_minutes, avg(rating) AS mean_rating
  FROM activity
  GROUP BY customer_id
)
SELECT customer_id, name, sex, birth_date, city, state, signup_date,
       ifnull(sales, 0L) AS sale_count,
       CAST(ifnull(paid, 0) AS DECIMAL(20,2)) AS revenue,
       CAST(ifnull(mean_paid, 0) AS DECIMAL(16,6)) AS avg_amount,
       ifnull(tickets, 0L) AS ticket_count,
       ifnull(mean_minutes, 0D) AS avg_resolution_minutes,
       ifnull(mean_rating, 0D) AS avg_satisfaction
FROM {customers} LEFT JOIN totals USING (customer_id)
"""


def customer_360(clean: CleanTables) -> DataFrame:
    """Exactly one row per clean customer: profile, sales totals and support totals.

    Any missing measure becomes 0 (so an average satisfaction of 0 can mean no ratings).
    """
    return clean.customers.sparkSession.sql(
        CUSTOMER_360_SQL, customers=customer_dim(clean), sales=clean.sales_to_summarise(), support=clean.support_to_summarise()
    )


def customers_without_sales(clean: CleanTables) -> DataFrame:
    """Clean customers with no clean sale: those missing from the revenue ranking."""
    buyers = clean.sales_to_summarise().select("customer_id")
    return clean.customers.join(buyers, "customer_id", "left_anti").select(
        "customer_id", "name", "state", "signup_date"
    )


def state_revenue_summary(clean: CleanTables) -> DataFrame:
    """Buying customers, sales and exact revenue per customer state (NULL its own group)."""
    per_customer = clean.sales_to_summarise().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("sale_count"), F.sum("amount").alias("revenue")
    )
    return (
        per_customer.join(clean.customers.select("customer_id", "state"), "customer_id", "inner")
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.sum("sale_count").alias("sale_count"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
        .orderBy(F.col("revenue").desc(), F.col("state").asc_nulls_first())
    )


def revenue_by_weekday(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Sales and revenue per weekday, from the clean sales (or the sales fact) and the date dimension.

    They are first reduced to one row per sale date, so the join to the date
    dimension touches at most one row per calendar day.
    """
    per_day = sales.groupBy("sale_date").agg(
        F.count(F.lit(1)).alias("_sales"), F.sum("amount").alias("_revenue")
    )
    return (
        per_day.join(dates, per_day["sale_date"] == dates["date"], "inner")
        .groupBy("day_of_week", "day_name")
        .agg(
            F.sum("_sales").alias("sale_count"),
            F.sum("_revenue").cast("decimal(20,2)").alias("revenue"),
        )
        .orderBy("day_of_week")
    )


def quarterly_product_revenue(sales: DataFrame, dates: DataFrame, products: DataFrame) -> DataFrame:
    """Units and revenue per year, quarter and product through the date and product dimensions."""
    per_day = sales.groupBy("sale_date", "product_id").agg(
        F.count(F.lit(1)).alias("_sales"),
        F.sum("quantity").alias("_items"),
        F.sum("amount").alias("_revenue"),
    )
    per_quarter = (
        per_day.join(dates, per_day["sale_date"] == dates["date"], "inner")
        .groupBy("year", "quarter", "product_id")
        .agg(
            F.sum("_sales").alias("sale_count"),
            F.sum("_items").alias("item_count"),
            F.sum("_revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )
    return per_quarter.join(products, "product_id", "inner").select(
        "year", "quarter", "product_id", "product", "sale_count", "item_count", "revenue"
    )


def geography_customer_counts(geography: DataFrame, customers: DataFrame) -> DataFrame:
    """Clean customers per geography entry, 0 for unused entries; NULL city or state counts nowhere."""
    per_pair = (
        customers.where(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy("city", "state")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return geography.join(per_pair, ["city", "state"], "left").select(
        "geography_id", "city", "state", F.coalesce("customers", F.lit(0)).alias("customers")
    )


# Quantile levels reported for the sale amount.
AMOUNT_LEVELS = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_monthly_buyers(clean: CleanTables, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per sale month (HyperLogLog++, mergeable partial sketches)."""
    return clean.sales.groupBy(
        F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(F.approx_count_distinct("customer_id", rsd=relative_error).alias("buyers"))


def approx_amount_quantiles(
    clean: CleanTables, levels: tuple[float, ...] = AMOUNT_LEVELS, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the clean sale amount, each an amount that occurs.

    ``percentile_approx`` merges per-task sketches; with ``accuracy`` 10,000 the
    rank error is at most n / 10,000.
    """
    quantiles = clean.sales.agg(
        F.percentile_approx("amount", list(levels), accuracy).alias("_q")
    )
    return quantiles.select(
        F.posexplode("_q").alias("_i", "amount")
    ).select(
        F.element_at(F.array(*[F.lit(x) for x in levels]), F.col("_i") + 1).alias("level"),
        F.col("amount").cast("decimal(10,2)").alias("amount"),
    )
