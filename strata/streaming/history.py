"""Incremental merge of the customer history (slowly changing, type 2).

The history holds one row per version of a customer's cleaned attributes, with
``valid_from``/``valid_to`` and ``is_current``, like
``strata.plans.audits.customer_history``.

A batch of raw customer rows writes the whole history of its own customers to a
new folder; other customers and files written before stay as they are. Readers
take each customer's history from the last batch that held it. The rows kept are
the distinct valid raw rows with their load-order position in ``_last_row``: the
first row of a version stands for it, and the rows it absorbed have no
``is_current``. So a late row splits or extends the versions around it, whatever
order batches arrive in, and replaying a batch changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.dedup import load_order_columns
from strata.plans.audits import HISTORY_ATTRIBUTES
from strata.plans.cleaning import customer_is_valid
from strata.storage import materialize
from strata.streaming.upsert import BatchTable

HISTORY_COLUMNS = ("customer_id", *HISTORY_ATTRIBUTES, "valid_from", "valid_to", "is_current")
STREAM = "customers"


def _trimmed_rows(batch: DataFrame) -> DataFrame:
    order = load_order_columns(batch, "customer_id")
    valid = batch.where(customer_is_valid()).dropDuplicates()
    return valid.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        F.trim("name").alias("name"),
        F.trim("sex").alias("sex"),
        "birth_date",
        F.trim("city").alias("city"),
        F.trim("state").alias("state"),
        "signup_date",
        F.col("ingested_at").alias("valid_from"),
        F.struct(*[F.col(c) for c in order]).alias("_last_row"),
    )


def _newest(history: DataFrame) -> DataFrame:
    """Each customer's rows from the last batch that held the customer."""
    last = F.max("_batch").over(Window.partitionBy("customer_id"))
    return history.withColumn("_last_batch", last).where("_batch = _last_batch").drop("_last_batch")


def merge_customer_history(spark: SparkSession, history: BatchTable, batch: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw customer rows into the history table; a batch merged before is skipped."""
    if (STREAM, batch_id) in history.folders(spark):
        return
    rows = materialize(_trimmed_rows(batch))
    known = history.read(spark)
    if known is not None:
        theirs = _newest(known.join(rows.select("customer_id"), "customer_id", "left_semi"))
        rows = theirs.select(*rows.columns).unionByName(rows).dropDuplicates(["customer_id", "_last_row"])
    by_arrival = Window.partitionBy("customer_id").orderBy("_last_row")
    same = reduce(
        lambda a, b: a & b,
        [F.col(c).eqNullSafe(F.lag(c).over(by_arrival)) for c in HISTORY_ATTRIBUTES],
        F.lag("customer_id").over(by_arrival).isNotNull(),
    )
    # A version lasts until the next row that starts one.
    later = Window.partitionBy("customer_id").orderBy(F.desc("_last_row")).rowsBetween(Window.unboundedPreceding, -1)
    next_start = F.last(F.when(F.col("_starts"), F.struct("valid_from")), ignorenulls=True).over(later)
    merged = rows.withColumn("_starts", ~same).withColumn("_next", next_start).select(
        "customer_id",
        *HISTORY_ATTRIBUTES,
        "valid_from",
        F.col("_next.valid_from").alias("valid_to"),
        F.when(F.col("_starts"), F.col("_next").isNull()).alias("is_current"),
        "_last_row",
        F.lit(batch_id).cast("bigint").alias("_batch"),
    )
    history.append(merged, STREAM, batch_id)


def read_history(spark: SparkSession, history: BatchTable) -> DataFrame:
    return _newest(history.read(spark)).where(F.col("is_current").isNotNull()).select(*HISTORY_COLUMNS)
