"""Global numbering and ranking that do not funnel everything into one task.

A window with no partition key runs in a single task. Here the rows are range-
partitioned by their sort columns and saved with their partition's number; a
window inside each partition then counts what comes first there, and a table
with one row per partition adds what earlier partitions hold. Equal sort values
always share a partition, so ties are never split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.storage import materialize


def _ascending(columns: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def _in_ranges(rows: DataFrame, order_cols: list[str]) -> DataFrame:
    """``rows`` saved in ascending ranges of ``order_cols``; ``_range`` numbers the range of each row."""
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(ranges, *_ascending(order_cols))
    return materialize(placed.withColumn("_range", F.spark_partition_id()))


def _weight_before(ranged: DataFrame, order_cols: list[str], weight: str) -> DataFrame:
    """Add ``_before``: total ``weight`` of rows strictly earlier in ascending order.

    ``ranged`` comes from ``_in_ranges`` and is distinct on ``order_cols``.
    """
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.sum(weight).alias("_held"))
        .select("_range", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_offset"))
    )
    inside = Window.partitionBy("_range").orderBy(*_ascending(order_cols)).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.coalesce(F.sum(weight).over(inside), F.lit(0)))
        # One row per shuffle partition.
        .join(F.broadcast(offsets), "_range")
        .withColumn("_before", F.col("_offset") + F.col("_inside"))
        .drop("_range", "_offset", "_inside")
    )


def dense_number(df: DataFrame, order_cols: list[str], id_col: str) -> DataFrame:
    """Number the distinct rows of ``df[order_cols]`` 1..N in ascending order.

    Returns ``id_col`` (INT) followed by ``order_cols``. NULLs sort first.
    """
    values = _in_ranges(df.select(*order_cols).distinct().withColumn("_one", F.lit(1)), order_cols)
    numbered = _weight_before(values, order_cols, "_one")
    return numbered.select((F.col("_before") + 1).cast("int").alias(id_col), *order_cols)


def rank_desc(df: DataFrame, measure: str, rank_col: str) -> DataFrame:
    """Add ``rank_col``: 1 + the number of rows with a strictly greater ``measure``.

    Ties share a rank and leave a gap (1, 1, 3), like SQL ``RANK() OVER (ORDER BY
    measure DESC)``; a NULL measure ranks after every value. The rank covers all
    rows at once. ``df`` is read twice, so pass a checkpointed or cheap input.
    """
    known = df.where(F.col(measure).isNotNull())
    values = _in_ranges(known.groupBy(measure).agg(F.count(F.lit(1)).alias("_weight")), [measure])
    rows = values.agg(F.sum("_weight")).first()[0] or 0
    # Rows strictly greater = all non-NULL rows minus those at or below this value.
    ranked = _weight_before(values, [measure], "_weight").select(
        F.col(measure).alias("_measure"),
        (F.lit(rows) - F.col("_before") - F.col("_weight") + 1).cast("int").alias(rank_col),
    )
    joined = df.join(ranked, df[measure] == ranked["_measure"], "left").drop("_measure")
    return joined.withColumn(rank_col, F.coalesce(F.col(rank_col), F.lit(rows + 1).cast("int")))


def number_within_key(df: DataFrame, key: str, order_cols: list[str], number_col: str) -> DataFrame:
    """Number the rows of each key 1..n in ascending ``order_cols`` (NULLs first).

    Rows must be distinct on ``(key, *order_cols)``. Adds ``number_col`` and
    ``<number_col>_count`` (rows of the key). Rows are ranged by key and order,
    so a key with a large share of the rows is numbered by many tasks; only
    keys that cross the edge of a range need the rows counted in earlier ones.
    """
    count_col = f"{number_col}_count"
    ranged = _in_ranges(df, [key, *order_cols])
    parts = ranged.groupBy("_range", key).agg(F.count(F.lit(1)).alias("_rows"))
    edges = parts.groupBy("_range").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    # At most two keys of each range.
    at_edge = parts.join(F.broadcast(edges), "_range").where((F.col(key) == F.col("_first")) | (F.col(key) == F.col("_last")))
    of_key = Window.partitionBy(key)
    earlier = of_key.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = at_edge.select(
        "_range",
        F.col(key).alias("_key"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(of_key).alias("_total"),
    )
    span = Window.partitionBy("_range", key)
    numbered = ranged.withColumn("_number", F.row_number().over(span.orderBy(*_ascending(order_cols)))).withColumn(
        "_rows", F.count(F.lit(1)).over(span)
    )
    same = (numbered["_range"] == offsets["_range"]) & (numbered[key] == F.col("_key"))
    return (
        numbered.join(F.broadcast(offsets), same, "left")
        .withColumn(number_col, (F.col("_number") + F.coalesce("_offset", F.lit(0))).cast("int"))
        .withColumn(count_col, F.coalesce("_total", "_rows"))
        .select(*df.columns, number_col, count_col)
    )
