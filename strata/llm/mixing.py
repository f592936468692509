"""Mix the sources of a corpus to target weights, repeating or leaving out whole documents.

Each source is cut into blocks of documents by a hash, a random draw. A source
gives its full copies and then as many further blocks as its target asks for;
the last block gives the documents that fill the target best, and the blocks
after it those that fit what is then still missing. The blocks are
dealt to output shards by a splitting tree: at each node a random half of the
blocks goes either way, which divides every source's quota as the multivariate
hypergeometric distribution does. Within a shard documents are shuffled by a hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.storage import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: Blocks per output shard, fewer where they would hold fewer documents than are needed to meet a target closely.
BLOCKS_PER_SHARD = 64
BLOCK_DOCUMENTS = 256
FILLING_ROUNDS = 6


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = (3, 1, 2), budget: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words that each source should give.

    ``sizes`` has ``source`` and ``source_size``, one row per source. Sources in
    code-point order, null last, weigh ``weights``, over and over, and share
    ``budget`` times all words by weight. None gets more than ``most`` times
    its size; the excess is shared again among the others. Adds ``target``.
    """
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sizes.withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), turn % len(weights)))
    # Sources that reach their limit first come first; "level" is what a weight of 1 gets once they have theirs.
    limit = most * F.col("source_size")
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    words = budget * F.sum("source_size").over(everything)
    level = (words - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    levelled = weighed.withColumn("level", level)
    enough = F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level"))).over(everything)
    share = F.coalesce(enough * F.col("weight"), limit)
    return levelled.select(*sizes.columns, F.least(limit, share).cast("double").alias("target"))


def _filled(rows: DataFrame) -> DataFrame:
    """From blocks that are needed in part: the documents whose words add up to ``needed`` most closely.

    First in random order until one does not fit, then the largest that still fit.
    """
    block = Window.partitionBy("source", "block")
    rows = rows.withColumn("left", F.col("needed")).withColumn("extra", F.lit(0))
    for turn in range(FILLING_ROUNDS):
        order = [F.col("draw")] if turn == 0 else [F.desc("size"), F.col("draw")]
        fits = (F.col("extra") == 0) & (F.col("size") <= F.col("left"))
        if turn == 0:
            fits = F.lit(True)
        so_far = F.sum(F.when(fits, F.col("size"))).over(block.orderBy(*order, "doc_id").rowsBetween(Window.unboundedPreceding, 0))
        rows = rows.withColumn("new", (fits & (so_far <= F.col("left"))).cast("int"))
        given = F.sum(F.col("new") * F.col("size")).over(block)
        rows = rows.withColumn("left", F.col("left") - given).withColumn("extra", F.col("extra") + F.col("new"))
    return rows


def _needs(rows: DataFrame) -> DataFrame:
    """The blocks of ``rows``: their ``words``, and how many are ``needed`` after the source's earlier blocks."""
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (
        rows.groupBy("source", "block")
        .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("needed", F.col("rest") - F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        .drop("rest")
    )


def _with_block(rows: DataFrame, blocks: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` with the other columns of their block."""
    known = blocks.withColumnsRenamed({"source": "_source", "block": "_block"})
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))
    return rows.join(known, same, how).drop("_source", "_block")


def _topped_up(spare: DataFrame, missing: DataFrame) -> DataFrame | None:
    """Documents of ``spare`` for the words that are ``missing`` (``source``, ``rest``), until no other fits.

    Block after block, so that no task sees all documents of a source. None if not one fits.
    """
    found = None
    while True:
        missing = F.broadcast(missing.withColumnRenamed("source", "_source"))
        fits = F.col("source").eqNullSafe(F.col("_source")) & F.col("size").between(F.lit(1), F.col("rest"))
        spare = materialize(spare.join(missing, fits).drop("_source"))
        if spare.isEmpty():
            return found
        placed = _with_block(spare, materialize(_needs(spare)))
        full = placed.where(F.col("needed") >= F.col("words"))
        part = _filled(placed.where((F.col("needed") > 0) & (F.col("needed") < F.col("words")))).where(F.col("extra") > 0)
        new = materialize(full.select(spare.columns).unionByName(part.select(spare.columns)))
        found = new if found is None else found.unionByName(new)
        missing = new.groupBy("source").agg((F.first("rest") - F.sum("size")).alias("rest"))
        spare = spare.drop("rest").join(new.select("doc_id"), "doc_id", "left_anti")


def _dealt(blocks: DataFrame, levels: int) -> DataFrame:
    """``blocks`` with the ``shard`` that each goes to, of 2**levels; a row for each block, not each document."""
    blocks = blocks.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        turn = F.row_number().over(node.orderBy(F.xxhash64(F.lit(level), "source", "copy", "block"), "source", "copy", "block"))
        right = 2 * turn > F.count("*").over(node) + F.pmod(F.xxhash64("shard"), F.lit(2))
        blocks = blocks.withColumn("right", right.cast("int"))
        blocks = blocks.withColumn("shard", 2 * F.col("shard") + F.col("right")).drop("right")
    return blocks


def plan_mix(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    budget: float = 1.5,
    most: int = 2,
    levels: int = 4,
) -> DataFrame:
    """How often the mix takes each document, and where to.

    ``docs`` has ``doc_id`` (unique), ``text`` and ``source``; other columns are
    ignored. Targets are those of ``source_targets``. Returns per document
    ``doc_id``, ``size`` (words; 0 for a null text), ``source_size``, ``target``
    and ``shards``: for each time the document is taken, the output shard, of
    2**levels, it goes to. No document is taken more than ``most`` times. The
    same rows give the same plan; an empty table gives an empty one.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    slim = materialize(
        docs.select("doc_id", "source", words.alias("size"), F.xxhash64(F.lit("mix"), "doc_id").alias("draw"))
    )
    sizes = slim.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    share = F.col("source_size") / F.greatest(F.sum("source_size").over(Window.partitionBy()), F.lit(1))
    sources = materialize(
        source_targets(sizes, weights, budget, most)
        .withColumn("whole", whole.cast("int"))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("blocks", F.least(share * (BLOCKS_PER_SHARD << levels), F.col("documents") / BLOCK_DOCUMENTS))
        .withColumn("blocks", F.floor("blocks") + 1)
    )
    same_source = slim["source"].eqNullSafe(sources["source"])
    rows = slim.join(sources, same_source).drop(sources["source"]).withColumn("block", F.pmod("draw", "blocks"))
    placed = _with_block(rows, materialize(_needs(rows)))
    cut = (F.col("needed") > 0) & (F.col("needed") < F.col("words"))
    filled = materialize(_filled(placed.where(cut)))
    even = placed.where(~cut).withColumn("extra", (F.col("needed") > 0).cast("int"))
    mixed = even.unionByName(filled.select(*even.columns))
    missing = filled.groupBy("source").agg((F.first("needed") - F.sum(F.col("extra") * F.col("size"))).alias("rest"))
    spare = mixed.where((F.col("extra") == 0) & (F.col("needed") < F.col("words")))
    late = _topped_up(spare.select("doc_id", "source", "block", "size", "draw"), missing)
    if late is not None:
        late = late.select("doc_id", F.lit(1).alias("late"))
        mixed = mixed.join(late, "doc_id", "left").withColumn("extra", F.coalesce("late", "extra")).drop("late")
    copies = F.col("whole") + F.col("extra")
    dealt = (
        mixed.groupBy("source", "block")
        .agg(F.max(copies).alias("copies"))
        .where(F.col("copies") > 0)
        .select("source", "block", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
        .transform(_dealt, levels)
        .groupBy("source", "block")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("copy", "shard"))), lambda x: x["shard"]).alias("dealt"))
    )
    mixed = _with_block(mixed, materialize(dealt), "left")
    taken = F.slice(F.coalesce("dealt", F.array().cast("array<int>")), F.lit(1), copies)
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("shards"))


def mix_sources(docs: DataFrame, **plan: object) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, a row for each time a document is taken, shuffled.

    Takes the arguments of ``plan_mix``. Rows come back partitioned by output
    shard, in random order within it. Documents without words are taken like
    the others of their block.
    """
    taken = plan_mix(docs, **plan).select("doc_id", F.posexplode("shards").alias("copy", "shard"))
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    return (
        docs.select("doc_id", whole)
        .join(taken, "doc_id")
        .withColumn("place", F.xxhash64(F.lit("place"), "doc_id", "copy"))
        .repartition("shard", F.pmod("place", F.lit(BLOCKS_PER_SHARD)))
        .sortWithinPartitions("shard", "place")
        .select("document.*")
    )
