"""What a refresh changed in the clean sales, for systems that apply only the changes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import LOAD_TIME, load_order_columns
from strata.plans.cleaning import clean_customer_ids, latest_valid_sales, sales_of_customers
from strata.sources.tables import RawTables
from strata.storage import save_rows

COMPARED = ("customer_id", "sale_date", "product", "quantity", "amount")


def clean_sales_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sales added, removed or changed between two states of the clean sales, one row per sale_id.

    Values are those after the change, for removed sales those before it.
    ``amount_change`` adds up to the difference in revenue. Applying the rows to
    the state before gives the state after.
    """
    old = before.select("sale_id", F.struct(*COMPARED).alias("old"))
    new = after.select("sale_id", F.struct(*COMPARED).alias("new"))
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in COMPARED])
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    paid = [F.coalesce(F.col(f"{state}.amount"), F.lit(0).cast("decimal(10,2)")) for state in ("new", "old")]
    return (
        old.join(new, "sale_id", "full")
        .where(F.col("old").isNull() | F.col("new").isNull() | ~same)
        .select("sale_id", change.alias("change"), F.coalesce("new", "old").alias("row"), (paid[0] - paid[1]).alias("amount_change"))
        .select("sale_id", "change", "row.*", F.col("amount_change").cast("decimal(11,2)").alias("amount_change"))
    )


def touched_sales(before: RawTables, after: RawTables, since: Column) -> tuple[DataFrame, DataFrame]:
    """The clean sales of ``before`` and of ``after``, both without sales that new raw rows cannot have changed.

    ``after`` holds the raw rows of ``before`` and new ones, all of them with a
    load time of ``since`` or later. A sale can only differ if a new row became
    its latest one, or if its customer became known. Older raw rows are therefore
    deduplicated once, and only sales that can differ are checked and compared.
    """
    order = load_order_columns(before.sales, "sale_id")
    new_rows = RawTables(after.customers, after.sales.where(F.col(LOAD_TIME) >= since), after.tickets)
    old = latest_valid_sales(before).select("sale_id", F.struct(*order).alias("old"))
    came = latest_valid_sales(new_rows).select("sale_id", F.struct(*order).alias("came"))
    # Saved, so that Spark knows how few they are and does not shuffle the sales for them.
    new_customers = save_rows(
        clean_customer_ids(after).join(clean_customer_ids(before), "customer_id", "left_anti"), "new-customers"
    ).withColumnRenamed("customer_id", "_new_customer")
    latest = old.join(came, "sale_id", "full").select("sale_id", "old", F.greatest("old", "came").alias("new"))
    touched = save_rows(
        latest.join(new_customers, F.col("new.customer_id") == F.col("_new_customer"), "left")
        .where(~F.col("old").eqNullSafe(F.col("new")) | F.col("_new_customer").isNotNull())
        .select("sale_id", "old", "new"),
        "touched-sales",
    )
    return (
        sales_of_customers(touched.where("old is not null").select("sale_id", "old.*"), clean_customer_ids(before)),
        sales_of_customers(touched.select("sale_id", "new.*"), clean_customer_ids(after)),
    )
