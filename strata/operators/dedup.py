"""Latest record per key, and load order of raw records.

A raw table can hold several rows per key: corrections, reloads and verbatim
repeats, sometimes loaded in the same batch with the same load time. The load
order makes "latest" a total order so the winner never depends on row order or
partitioning: greatest ``ingested_at``, then greatest ``source_file``, then the
remaining columns in table order, each descending with NULLs last. Strings
compare by Unicode code point (Spark compares UTF-8 bytes, which is the same).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LOAD_TIME = "ingested_at"
SOURCE_FILE = "source_file"


def load_order_columns(df: DataFrame, key: str) -> list[str]:
    """Columns deciding load order: load time, source file, then the others in table order."""
    rest = [c for c in df.columns if c not in (LOAD_TIME, SOURCE_FILE, key)]
    return [LOAD_TIME, SOURCE_FILE, *rest]


def load_order(df: DataFrame, key: str, *, latest_first: bool = True) -> list[Column]:
    """Sort expressions of the load order.

    ``latest_first`` gives the "latest" order (descending, NULLs last); otherwise
    the arrival order (ascending, NULLs first), its exact reverse.
    """
    cols = load_order_columns(df, key)
    if latest_first:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def latest_per_key(df: DataFrame, key: str) -> DataFrame:
    """Each key's latest row, whole; rows with a NULL key are dropped.

    Planned as ``row_number() = 1`` so Spark inserts a partial
    ``WindowGroupLimit`` before the shuffle on the key: every map task forwards
    at most one row per key, so a key holding a large share of the rows does
    not overload the task that receives it.
    """
    w = Window.partitionBy(key).orderBy(*load_order(df, key))
    return (
        df.where(F.col(key).isNotNull())
        .withColumn("_latest_rank", F.row_number().over(w))
        .where(F.col("_latest_rank") == 1)
        .drop("_latest_rank")
    )


def distinct_versions(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows over all columns, NULL keys left out (verbatim repeats collapse).

    A hash aggregate with map-side combine, so repeats are removed before the shuffle.
    """
    return df.where(F.col(key).isNotNull()).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
