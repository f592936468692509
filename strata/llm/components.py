"""Connected components of a link table, computed with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` holds one row per undirected link in its first two columns (64-bit
    ids); repeated links, self-links and links with a null end are allowed and
    the latter two ignored. Returns ``node`` and ``component``, one row per
    node that has a link; an empty table gives an empty result.

    Alternates two steps until nothing moves: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Links turn
    into stars around the smallest node in a logarithmic number of rounds, a
    node of very many links is reduced in every map task, and each round is
    checkpointed.
    """
    a, b = (F.col(f"`{name}`").cast("long") for name in links.columns[:2])
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    edges, before = materialize(edges), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        larger = (
            both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        )
        lowest = larger.groupBy("u").agg(F.min("v").alias("low"))
        smaller = larger.join(lowest, "u").select(
            F.explode(F.array(F.struct("u", "low"), F.struct(F.col("v").alias("u"), "low"))).alias("e")
        )
        edges = materialize(smaller.select("e.u", F.col("e.low").alias("v")).where("u > v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
