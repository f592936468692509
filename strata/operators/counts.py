"""Row counts of several tables as one small DataFrame."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: dict[str, DataFrame], label: str = "table_name") -> DataFrame:
    """One row per table: its label and its number of rows (0 when empty).

    Each count is a global aggregate with partial counts per task; the results
    are stacked by name.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias(label), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)
