"""Products as customers know them: one spelling each, and what is bought together."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.text import text_key
from strata.operators.numbering import dense_number
from strata.operators.pairs import partner_counts
from strata.storage import materialize


def product_spelling_map(sales: DataFrame) -> DataFrame:
    """Every product text of the clean sales with its sales and its standard spelling.

    Texts are spellings of one product if they differ only in white space at
    both ends, letter case and the form of accents. The one with the most sales
    is the standard, on a tie the least by code point. Sales are counted per text
    first, so the texts compared are few whatever the number of sales.
    """
    texts = sales.where("product is not null").groupBy("product").agg(F.count("*").alias("sale_count"))
    keyed = materialize(texts.withColumn("key", text_key("product")))
    standard = keyed.groupBy("key").agg(
        F.min_by("product", F.struct(-F.col("sale_count"), F.col("product"))).alias("standard_product")
    )
    return keyed.join(standard, "key").select("product", "standard_product", "sale_count")


def with_standard_product(sales: DataFrame, spellings: DataFrame) -> DataFrame:
    """``sales`` with each product replaced by its standard spelling."""
    names = spellings.select("product", "standard_product")
    return sales.join(names, "product").drop("product").withColumnRenamed("standard_product", "product")


def products_also_bought(sales: DataFrame, spellings: DataFrame, most: int = 5) -> DataFrame:
    """For each product the ``most`` other products that share most customers with it.

    A customer counts once for a pair of products, whatever the number of sales.
    Ties go to the lesser name by code point. Products are counted by number,
    in name order, and named at the end.
    """
    bought = materialize(with_standard_product(sales, spellings).select("customer_id", "product").distinct())
    products = materialize(dense_number(bought, ["product"], "product_id"))
    baskets = bought.join(products, "product").select("customer_id", "product_id")
    shared = partner_counts(baskets, "customer_id", "product_id")
    best = Window.partitionBy("product_id").orderBy(F.desc("shared"), "partner")
    ranked = shared.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most)
    names = products.select(F.col("product_id").alias("partner"), F.col("product").alias("other_product"))
    return (
        ranked.join(products, "product_id")
        .join(names, "partner")
        .select("product", "position", "other_product", F.col("shared").alias("shared_customers"))
    )


def _money(cents: str) -> Column:
    return (F.col(cents).cast("decimal(12,0)") * F.lit(Decimal("0.01"))).cast("decimal(10,2)")


def implausible_sale_amounts(sales: DataFrame, times: int = 10) -> DataFrame:
    """Sales whose price per unit is more than ``times`` times its product's median, or less than that part of it.

    ``sales`` carry standard product names. Prices are whole cents, rounded half
    up; of an even number of sales the lower middle price is the median. Equal
    prices are counted before the shuffle, so a product that sells very often
    sends each of its prices once, not each of its sales.
    """
    priced = sales.withColumn("cents", F.expr("(2 * bigint(amount * 100) + quantity) div (2 * bigint(quantity))"))
    prices = priced.groupBy("product", "cents").agg(F.count("*").alias("n"))
    cheapest_first = Window.partitionBy("product").orderBy("cents")
    up_to_here = F.sum("n").over(cheapest_first.rowsBetween(Window.unboundedPreceding, 0))
    counted = prices.select("product", "cents", up_to_here.alias("upto"), F.sum("n").over(Window.partitionBy("product")).alias("all"))
    usual = counted.where("2 * upto >= all").groupBy("product").agg(F.min("cents").alias("usual_cents"))
    far = (F.col("cents") > times * F.col("usual_cents")) | (times * F.col("cents") < F.col("usual_cents"))
    return priced.join(usual, "product").where(far).select(
        "sale_id",
        "customer_id",
        "sale_date",
        "product",
        "quantity",
        "amount",
        _money("cents").alias("unit_price"),
        _money("usual_cents").alias("usual_price"),
    )


def product_support_load(sales: DataFrame, contacts: DataFrame) -> DataFrame:
    """Support interactions per product, each counted for what its customer had bought last.

    ``sales`` carry standard product names; ``contacts`` have ``customer_id`` and
    ``contact_day``. The last purchase is the sale with the latest date up to the
    contact day, of one day the greatest sale_id. Interactions without one form a
    row of their own, without a product. Both sides are reduced to one row for
    each customer and day before they meet, so a customer with very many sales
    or interactions stays small.
    """
    by_day = sales.groupBy("customer_id", "sale_date").agg(F.max_by("product", "sale_id").alias("product"))
    purchases = by_day.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("sale_date", "product"))).alias("bought"))
    daily = contacts.groupBy("customer_id", "contact_day").agg(F.count("*").alias("ticket_count"))
    until_then = F.filter("bought", lambda sale: sale["sale_date"] <= F.col("contact_day"))
    blamed = daily.join(purchases, "customer_id", "left").select(
        F.try_element_at(until_then, F.lit(-1))["product"].alias("product"), F.lit(0).alias("sale_count"), "ticket_count"
    )
    sold = sales.groupBy("product").agg(F.count("*").alias("sale_count")).withColumn("ticket_count", F.lit(0))
    totals = sold.unionByName(blamed).groupBy("product").agg(
        F.sum("sale_count").alias("sale_count"), F.sum("ticket_count").alias("ticket_count")
    )
    return totals.withColumn("tickets_per_sale", F.col("ticket_count") / F.nullif(F.col("sale_count"), F.lit(0)))
