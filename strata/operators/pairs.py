"""Count how many groups two items share, with groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Items of a group that one task pairs with the rest of the group.
SLICE_ITEMS = 1000


def partner_counts(members: DataFrame, group: str, item: str, slice_items: int = SLICE_ITEMS) -> DataFrame:
    """For each item, every other item it shares a group with and in how many groups.

    ``members`` holds distinct (group, item) rows without nulls. Columns: ``item``,
    ``partner`` and ``shared``; each pair comes in both directions. A large group
    is dealt out in slices of about ``slice_items`` items, each paired with the
    whole group in a task of its own, and pairs are counted inside the tasks
    before they are shuffled, so no task holds all pairs of a group.
    """
    slices = members.groupBy(group).agg(F.ceil(F.count("*") / slice_items).cast("int").alias("slices"))
    sized = members.join(slices, group)
    own = sized.withColumn("slice", F.pmod(F.xxhash64(item), F.col("slices")).cast("int")).select(group, "slice", item)
    partners = sized.select(
        group, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col(item).alias("partner")
    )
    once = (
        own.join(partners, [group, "slice"])
        .where(F.col(item) < F.col("partner"))
        .groupBy(item, "partner")
        .agg(F.count("*").alias("shared"))
    )
    ways = F.array(
        F.struct(F.col(item).alias("a"), F.col("partner").alias("b")),
        F.struct(F.col("partner").alias("a"), F.col(item).alias("b")),
    )
    return once.select(F.explode(ways).alias("way"), "shared").select(
        F.col("way.a").alias(item), F.col("way.b").alias("partner"), "shared"
    )
