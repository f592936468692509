"""Customers over time: where they lived when buying, who they are, whether they come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.calendar import utc_date
from strata.functions.text import text_key
from strata.operators.numbering import rank_desc
from strata.plans.audits import HISTORY_ATTRIBUTES, customer_versions
from strata.plans.marts import CleanTables
from strata.sources.tables import RawTables
from strata.storage import materialize


def customer_history_as_of(raw: RawTables, as_of: dt.datetime) -> DataFrame:
    """Each customer's version in force at a load time; customers first loaded later are absent."""
    known = customer_versions(raw).where(F.col("valid_from") <= F.lit(as_of))
    columns = [*HISTORY_ATTRIBUTES, "valid_from"]
    newest = known.groupBy("customer_id").agg(F.max_by(F.struct(*columns), "version").alias("newest"))
    return newest.select("customer_id", "newest.*")


def point_in_time_sales_fact(sales: DataFrame, raw: RawTables) -> DataFrame:
    """Each clean sale with the city and state its customer had at the end of the sale's day (UTC).

    A sale before the customer's first load takes the earliest version. The
    versions in force at day's end are gathered into one row per customer, at
    most one for each day with a load, so the join neither multiplies sales nor
    needs a customer's sales in one place: Spark splits those of a large buyer.
    """
    place = F.struct("city", "state", F.col("valid_from").alias("customer_valid_from"))
    days = (
        customer_versions(raw)
        .groupBy("customer_id", utc_date(F.col("valid_from")).alias("day"))
        .agg(
            F.max_by(place, "version").alias("last"),
            F.min_by(place, F.struct("valid_from", -F.col("version"))).alias("first"),
        )
    )
    places = days.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.struct("day", "last"))).alias("by_day"), F.min_by("first", "day").alias("earliest")
    )
    so_far = F.filter("by_day", lambda version: version["day"] <= F.col("sale_date"))
    in_force = F.coalesce(F.try_element_at(so_far, F.lit(-1))["last"], F.col("earliest"))
    return (
        sales.join(places, "customer_id")
        .withColumn("place", in_force)
        .select("sale_id", "customer_id", "sale_date", "amount", "place.*")
    )


def customer_people(customers: DataFrame) -> DataFrame:
    """Every clean customer id with the person it belongs to and that person's name.

    Customers are one person if they were born on one day and their names differ
    only in white space at both ends, letter case and the form of accents; a
    blank name matches nobody. A person is known by the least of their ids.
    """
    key = text_key("name")
    keyed = materialize(customers.select("customer_id", "name", "birth_date", key.alias("key")))
    alone = F.concat(F.lit("#"), F.col("customer_id").cast("string"))
    keyed = keyed.withColumn("key", F.when(F.col("key") == "", alone).otherwise(F.concat_ws(" ", "birth_date", "key")))
    people = keyed.groupBy("key").agg(
        F.min("customer_id").alias("person_id"), F.min_by("name", "customer_id").alias("person_name")
    )
    return keyed.join(people, "key").select("customer_id", "person_id", "person_name")


def person_totals(people: DataFrame, clean: CleanTables) -> DataFrame:
    """Sales, revenue and support interactions of every person, over all their customer ids.

    Facts are totalled per customer before they meet the id map.
    """
    sales = clean.sales.groupBy("customer_id").agg(F.count("*").alias("sales"), F.sum("amount").alias("paid"))
    tickets = clean.support.groupBy("customer_id").agg(F.count("*").alias("tickets"))
    zero = F.lit(0)
    return (
        people.join(sales, "customer_id", "left")
        .join(tickets, "customer_id", "left")
        .groupBy("person_id")
        .agg(
            F.count("*").alias("customer_count"),
            F.min_by("person_name", "customer_id").alias("name"),
            F.coalesce(F.sum("sales"), zero).alias("sale_count"),
            F.coalesce(F.sum("paid"), zero).cast("decimal(20,2)").alias("revenue"),
            F.coalesce(F.sum("tickets"), zero).alias("ticket_count"),
        )
    )


def customer_cohort_retention(sales: DataFrame) -> DataFrame:
    """Buyers per month after the first purchase, by month of first purchase.

    A customer's months are gathered in one shuffle, at most one entry for each
    calendar month, which also gives the first one.
    """
    month = (F.year("sale_date") * 12 + F.month("sale_date") - 1).alias("month")
    active = sales.select("customer_id", month).distinct().groupBy("customer_id")
    months = active.agg(F.min("month").alias("cohort"), F.collect_list("month").alias("months"))
    buyers = (
        months.select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_later"))
        .agg(F.count("*").alias("buyers"))
    )
    # Every member of a cohort buys in its first month.
    size = F.max(F.when(F.col("months_later") == 0, F.col("buyers"))).over(Window.partitionBy("cohort"))
    return buyers.withColumn("cohort_size", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_later",
        "cohort_size",
        "buyers",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"),
    )


def customer_rfm_scores(sales: DataFrame) -> DataFrame:
    """Scores from 1 to 5 of every buyer's last sale date, number of sales and revenue.

    The score is one more than the whole part of five times the share of buyers
    with a strictly smaller value.
    """
    buyers = materialize(
        sales.groupBy("customer_id").agg(
            F.max("sale_date").alias("last_sale_date"),
            F.count("*").alias("sale_count"),
            F.sum("amount").cast("decimal(20,2)").alias("revenue"),
        )
    )
    total = buyers.count()
    scores = {
        "recency_score": -F.unix_date("last_sale_date"),
        "frequency_score": -F.col("sale_count"),
        "monetary_score": -F.col("revenue"),
    }
    scored = buyers
    for name, falling in scores.items():
        # Ranked from the smallest value up: the rank is one more than the smaller values.
        ranked = rank_desc(scored.withColumn("falling", falling), "falling", name).drop("falling")
        scored = ranked.withColumn(name, (1 + F.floor(5 * (F.col(name).cast("long") - 1) / F.lit(total))).cast("int"))
    return scored


def support_backlog_by_month(tickets: DataFrame) -> DataFrame:
    """Interactions, mean resolution time and share resolved within a day, per load month and issue type.

    ``tickets`` are clean interactions with the load time of the row they come from.
    """
    loaded = utc_date(F.col("ingested_at"))
    return tickets.groupBy(
        F.year(loaded).alias("load_year"), F.month(loaded).alias("load_month"), "issue_type"
    ).agg(
        F.count("*").alias("ticket_count"),
        F.avg("resolution_minutes").alias("avg_resolution_minutes"),
        F.avg((F.col("resolution_minutes") <= 1440).cast("int")).alias("share_within_day"),
    )
