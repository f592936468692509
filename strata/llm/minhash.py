"""Near-duplicate documents by circulant MinHash, confirmed on their full shingle sets.

One permutation scatters a shingle over a fixed universe, a second one, shifted
circularly by k places, gives coordinate k of the signature. The shifted values
of a shingle lie side by side in memory, so a signature of any length costs one
read per shingle. Documents that agree on a band of coordinates are candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import block_pairs, slices
from strata.llm.components import connected_components
from strata.llm.words import jaccard_parts, shingle_hashes
from strata.storage import materialize

#: 32 bands of 5 coordinates find a pair of similarity 0.75 with probability 0.9998, one of 0.8 with 0.999997.
BANDS, BAND_SIZE = 32, 5
COORDINATES = BANDS * BAND_SIZE
UNIVERSE_BITS = 22
BLOCK_ROWS = 1024
#: Four standard deviations of a signature's estimate: pairs as similar as asked for are hardly ever below.
ESTIMATE_MARGIN = 4 * (0.75 * 0.25 / COORDINATES) ** 0.5

SKETCH = "doc_id long, n_shingles long, set_key long, signature binary"


@lru_cache(maxsize=1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and the shifted one with its start repeated at its end."""
    draw = np.random.Generator(np.random.PCG64(20240229))
    scatter = draw.permutation(1 << UNIVERSE_BITS).astype(np.int32)
    shifted = draw.permutation(1 << UNIVERSE_BITS).astype(np.int32)
    return scatter, np.concatenate([shifted, shifted[:COORDINATES]])


def signature(shingles: np.ndarray, chunk: int = 8192) -> np.ndarray:
    """Circulant MinHash signature of a set of shingle hashes, 16 bits a coordinate."""
    scatter, shifted = _permutations()
    rows = np.lib.stride_tricks.sliding_window_view(shifted, COORDINATES)
    places = scatter[(shingles & np.uint64((1 << UNIVERSE_BITS) - 1)).astype(np.int64)]
    lowest = np.full(COORDINATES, 1 << UNIVERSE_BITS, np.int32)
    for at in range(0, len(places), chunk):
        lowest = np.minimum(lowest, rows[places[at : at + chunk]].min(axis=0))
    return lowest.astype(np.uint16)


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in slices(batches):
        sizes, keys, signatures = [], [], []
        for text in batch["text"]:
            shingles = shingle_hashes(text)
            sizes.append(len(shingles))
            keys.append(xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None)
            signatures.append(signature(shingles).tobytes() if len(shingles) else None)
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "set_key": pd.array(keys, dtype="Int64"),
                "signature": signatures,
            }
        )


def _sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in slices(batches):
        sets = [shingle_hashes(text) for text in batch["text"]]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "shingles": [s.tobytes() for s in sets],
                "short_set": [np.unique((s >> np.uint64(32)).astype(np.uint32)).tobytes() for s in sets],
                "signature": [signature(s).tobytes() for s in sets],
            }
        )


def _confirm(percent: int):
    """Keeps the pairs whose full sets share ``percent`` of their union."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in slices(batches):
            linked = []
            for a, b in zip(batch["a_set"], batch["b_set"]):
                shared, union = jaccard_parts(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64))
                linked.append(100 * shared >= percent * union)
            yield batch.loc[linked, ["a", "b"]]

    return keep


def _links_across(percent: int, step: int = 256):
    """Links between the components that meet in a bucket, enough of them to join all that are linked.

    Pairs are taken in order of their signatures' agreement, as long as it is
    near ``percent`` % or above, and checked on their sets of 32-bit hashes.
    """
    least = int((percent / 100 - ESTIMATE_MARGIN) * COORDINATES)

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        marks = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(len(rows), -1)
        sets = [np.frombuffer(data, np.uint32) for data in rows["short_set"]]
        ids, block = rows["doc_id"].to_numpy(), rows["block"].to_numpy()
        parts = np.unique(rows["component"].to_numpy(), return_inverse=True)[1]
        left = np.flatnonzero(block == rows["low_block"].iloc[0])
        right = np.flatnonzero(block == rows["high_block"].iloc[0])
        found = []
        for at in range(0, len(left), step):
            some = left[at : at + step]
            agree = np.zeros((len(some), len(right)), np.int16)
            for k in range(marks.shape[1]):
                agree += marks[some, k][:, None] == marks[right, k][None, :]
            agree[parts[some][:, None] == parts[right][None, :]] = 0
            i, j = np.nonzero(agree >= least)
            for n in np.argsort(-agree[i, j], kind="stable"):
                a, b = some[i[n]], right[j[n]]
                if parts[a] == parts[b]:
                    continue
                shared, union = jaccard_parts(sets[a], sets[b])
                if 100 * shared >= percent * union:
                    found.append((min(ids[a], ids[b]), max(ids[a], ids[b])))
                    parts[parts == parts[b]] = parts[a]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return search


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """Groups of documents linked by a shingle-set similarity of at least ``percent`` %.

    ``docs`` has ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns per document ``doc_id``, ``n_shingles`` (distinct 5-word shingles of
    the whole text), ``component_id`` (smallest doc_id reachable through links,
    itself included) and ``kept`` (whether it is that smallest one). A null
    text, or one without words, has an empty set and no links. An empty table
    gives an empty result.

    1. Documents of equal sets form a class; its smallest doc_id stands for it.
    2. In each bucket of equal bands all members are checked against the
       smallest and the largest doc_id, on their full sets.
    3. Where a bucket still holds several components, all pairs across them are
       compared by signature, in blocks, and the likely ones on their sets, until
       everything linked there is joined. Only the joining links leave the block.
    """
    sketch = materialize(docs.select("doc_id", "text").mapInPandas(_sketch, SKETCH))
    classes = sketch.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    bands = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.substring("signature", k * (2 * BAND_SIZE) + 1, F.lit(2 * BAND_SIZE))),
    )
    members = sketch.join(classes, ["set_key", "doc_id"], "leftsemi").select("doc_id", F.explode(bands).alias("band"))
    buckets = materialize(
        members.groupBy("band")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where(F.col("first") < F.col("last"))
    )
    shared = materialize(members.join(buckets, "band"))
    hubs = (
        shared.select(F.explode(F.array("first", "last")).alias("hub"), "doc_id")
        .where("hub != doc_id")
        .select(F.least("hub", "doc_id").alias("a"), F.greatest("hub", "doc_id").alias("b"))
        .distinct()
    )
    alike = shared.select("doc_id").distinct()
    sets = materialize(
        docs.select("doc_id", "text").join(alike, "doc_id", "leftsemi").mapInPandas(_sets, "doc_id long, shingles binary, short_set binary, signature binary")
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
        b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
        return materialize(pairs.join(b, "b").join(a, "a").mapInPandas(_confirm(percent), "a long, b long"))

    links = confirmed(hubs)
    parts = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = materialize(
        shared.select("band", "doc_id")
        .join(parts, "doc_id", "left")
        .select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    )
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    across = (
        block_pairs(placed.join(mixed.select("band"), "band", "leftsemi"), ["band"], "doc_id", BLOCK_ROWS)
        .join(sets.select("doc_id", "signature", "short_set"), "doc_id")
        .groupBy("band", "low_block", "high_block")
        .applyInPandas(_links_across(percent), "a long, b long")
        .distinct()
    )
    parts = connected_components(links.unionByName(confirmed(across))).withColumnRenamed("node", "doc_id")
    in_class = sketch.where("set_key is not null").select("set_key", "doc_id").join(parts, "doc_id")
    return (
        sketch.select("doc_id", "n_shingles", "set_key")
        .join(classes.withColumnRenamed("doc_id", "class_id"), "set_key", "left")
        .join(in_class.select("set_key", "component"), "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
