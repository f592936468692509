"""Deal the pairs of large groups out to tasks of bounded size, and batches to slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, keys: list[str], row_id: str, block_rows: int) -> DataFrame:
    """Copy rows so that each pair of rows of a group meets in exactly one small group.

    A group (equal ``keys``) is cut into blocks of about ``block_rows`` rows;
    every pair of blocks becomes a group of its own: ``keys`` plus the new
    columns ``low_block`` and ``high_block``. The new column ``block`` says
    which of the two a row belongs to. A group of up to ``block_rows`` rows is
    one block and is not copied. Rows with a null key are left out.
    """
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    cut = rows.join(sizes, keys).withColumn("block", F.pmod(F.xxhash64(row_id), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    return (
        cut.select("*", other)
        .withColumn("low_block", F.least("block", "other"))
        .withColumn("high_block", F.greatest("block", "other"))
        .drop("blocks", "other")
    )


def slices(batches: Iterable[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    """The same rows in smaller frames, so that what a task derives from them stays small."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows].reset_index(drop=True)
