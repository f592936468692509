"""Deal records out to shards of near-equal size by ranges of a key.

Records with equal keys share a shard. Splitters are quantiles of a sample in
which a record is as likely as it is large; they cut the keys into many ranges.
Where a shard ends within a range that is too full to end it at an edge, the
range is subdivided and counted again. Keys that make up a good part of a shard
on their own are placed first, the largest where there is most room.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.storage import materialize

RANGES_PER_SHARD = 32
SAMPLE_PER_RANGE = 100
#: A key with more than this part of a shard's bytes or rows is placed on its own.
LARGE = 1 / 64
#: A shard may end this part of its size away from where it should.
SLACK = 1 / 256
KEY_BITS = 52


def _range_of(key: Column, splitters: list[int]) -> Column:
    """Number of splitters up to ``key``, by binary search."""
    table = F.lit(splitters).cast("array<long>")
    jumps = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, jumps)).cast("array<int>"),
        F.lit(0),
        lambda at, jump: F.when(
            (at + jump <= len(splitters)) & (F.get(table, at + jump - 1) <= key), at + jump
        ).otherwise(at),
    )


def _rooms(filled: list[int], rest: int) -> list[float]:
    """What to add to each shard so that ``rest`` is used up and all reach one level, as far as they can."""
    order = sorted(filled)
    level = 0.0
    for count, below in enumerate(accumulate(order), 1):
        level = (rest + below) / count
        if count == len(order) or level <= order[count]:
            break
    return [max(0.0, level - held) for held in filled]


def _ends(rows: DataFrame, splitters: list[int], rooms: list[float]) -> list[int]:
    """For each shard but the last, the least key that no longer belongs to it."""
    slack = SLACK * sum(rooms) / len(rooms)
    while True:
        totals = dict(rows.groupBy(_range_of(F.col("key"), splitters)).agg(F.sum("weight")).collect())
        edges = [-(1 << 63), *splitters, 1 << 63]
        before = [0, *accumulate(totals.get(at, 0) for at in range(len(splitters) + 1))]
        ends, finer = [], set()
        at = 0
        for wanted in list(accumulate(rooms))[:-1]:
            while at < len(splitters) and before[at + 1] <= wanted:
                at += 1
            low, high = edges[at], edges[at + 1]
            nearest = low if wanted - before[at] <= before[at + 1] - wanted else high
            if min(wanted - before[at], before[at + 1] - wanted) > slack and high - low > 1:
                step = max(1, (high - low) // RANGES_PER_SHARD)
                finer.update(range(low + step, high, step))
            ends.append(min(nearest, (1 << 63) - 1))
        if not finer:
            return ends
        splitters = sorted({*splitters, *finer})


def balanced_shards(records: DataFrame, key: str, weight: str, row_id: str = "doc_id", shards: int = 24) -> DataFrame:
    """``records`` with ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard).

    ``key`` is a hash of what must stay together, ``weight`` the size of a
    record and ``row_id`` unique; none is null. Shard sizes differ by a few per
    cent, unless one key is larger than a shard: it stays whole. The same rows
    give the same shards. An empty table stays empty; columns named like the new
    ones are replaced, all others are kept.

    Records are shuffled once, to number them, so pass only the columns you
    need. Large keys and range totals, a bounded number for each shard, reach
    the driver.
    """
    names = [name for name in records.columns if name not in ("shard", "slot")]
    slim = materialize(records.select(F.col(row_id).alias("id"), F.col(key).alias("key"), F.col(weight).alias("weight")))
    total, rows = slim.agg(F.coalesce(F.sum("weight"), F.lit(0)), F.count("*")).first()
    large = (
        slim.groupBy("key")
        .agg(F.sum("weight").alias("weight"), F.count("*").alias("copies"))
        .where((F.col("weight") > LARGE * total / shards) | (F.col("copies") > max(1, LARGE * rows / shards)))
        .collect()
    )
    filled, homes = [0] * shards, {}
    for held in sorted(large, key=lambda held: (-held.weight, held.key)):
        homes[held.key] = filled.index(min(filled))
        filled[homes[held.key]] += held.weight
    placed = records.sparkSession.createDataFrame(list(homes.items()), "key long, home int")
    # At most 2 * shards / LARGE keys.
    rest = slim.join(F.broadcast(placed), "key", "left_anti")
    rooms = _rooms(filled, total - sum(filled))
    ranges = shards * RANGES_PER_SHARD
    chance = F.col("weight") * (ranges * SAMPLE_PER_RANGE / max(1, total))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "id"), 64 - KEY_BITS)
    cuts = [k / ranges for k in range(1, ranges)]
    sample = rest.where(draw < chance * (1 << KEY_BITS)).agg(F.percentile_approx("key", cuts, 10 * ranges))
    ends = _ends(rest, sorted(set(sample.first()[0] or [])), rooms) if total > sum(filled) else [0] * (shards - 1)

    whole = F.struct(*[F.col(f"`{name}`") for name in names])
    homes_of = records.select(whole.alias("record"), F.col(key).alias("key"), F.col(row_id).alias("id"))
    dealt = homes_of.join(F.broadcast(placed), "key", "left").withColumn(
        "shard", F.coalesce("home", _range_of(F.col("key"), ends))
    )
    # Numbered in parts dealt by id, so that neither a shard nor a large key is one task's work.
    parts = max(RANGES_PER_SHARD, rows // 1_000_000)
    part = F.pmod(F.xxhash64(F.lit("part"), "id"), F.lit(parts)).alias("part")
    homes_only = slim.join(F.broadcast(placed), "key", "left").select(
        F.coalesce("home", _range_of(F.col("key"), ends)).alias("shard"), part
    )
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = homes_only.groupBy("shard", "part").count().select(
        "shard", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")
    )
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id"))
    return (
        dealt.withColumn("part", part)
        .withColumn("number", number)
        .join(before, ["shard", "part"])
        .select("record.*", "shard", (F.col("before") + F.col("number") - 1).alias("slot"))
    )
