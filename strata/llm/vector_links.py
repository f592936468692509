"""Near-duplicate embeddings: an exact metric range join on the cosine.

Unit vectors whose cosine is at least ``t`` lie at most ``sqrt(2 - 2t)`` apart.
A few pivot vectors divide the space into cells. A vector lives in the cell of
its nearest pivot; by the triangle inequality a partner can only live in a cell
whose pivot is at most twice that radius farther away, so the vector is copied
into those cells and no others. Each cell is then joined on its own, and large
cells are cut into blocks. No pair is missed and none is counted twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.blocks import block_pairs
from strata.llm.components import connected_components
from strata.storage import materialize

LINK_SCHEMA = "vec_id long, partner long, n_links long"


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of an Arrow list column as unit vectors in double precision."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(pivots: np.ndarray, radius: float):
    """For batches of vectors: the cells each one goes to, its own cell first."""

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = []
            for vector in batch["vector"]:
                vector = np.asarray(vector, np.float64)
                if len(pivots) == 0 or len(vector) != pivots.shape[1]:
                    cells.append([0])
                    continue
                vector = vector / np.abs(vector).max()
                away = np.linalg.norm(pivots - vector / np.linalg.norm(vector), axis=1)
                home = int(away.argmin())
                near = np.flatnonzero(away - away[home] <= 2 * radius + 1e-9)
                cells.append([home, *(int(c) for c in near if c != home)])
            yield batch.assign(cells=cells)

    return route


def _spanning(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """(row, column) links that connect whatever the True entries of a matrix connect."""
    rows_left = linked.any(axis=1)
    columns_left = linked.any(axis=0)
    while rows_left.any():
        row = int(rows_left.argmax())
        rows_left[row] = False
        stack = [row]
        while stack:
            row = stack.pop()
            for column in np.flatnonzero(linked[row] & columns_left):
                columns_left[column] = False
                yield row, int(column)
                for new in np.flatnonzero(linked[:, column] & rows_left):
                    rows_left[new] = False
                    yield int(new), int(column)
                    stack.append(int(new))


def _join_blocks(threshold: float, step: int = 1024):
    """Links between the two blocks of a group: link counts per vector and links that span them."""

    def join(table: pa.Table) -> pa.Table:
        block = table["block"].to_numpy()
        low, high = table["low_block"][0].as_py(), table["high_block"][0].as_py()
        ids, copies = table["vec_id"].to_numpy(), table["copies"].to_numpy()
        home, unit = table["home"].to_numpy(), _unit(table["vector"])
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        found, tied, counts = [], [], np.zeros(len(ids), np.int64)
        for at in range(0, len(left), step):
            rows = left[at : at + step]
            linked = unit[rows] @ unit[right].T >= threshold
            linked &= ids[rows][:, None] != ids[right][None, :]
            linked &= home[rows][:, None] | home[right][None, :]
            counts[rows] += linked @ copies[right]
            if low != high:
                counts[right] += copies[rows] @ linked
            for row, column in _spanning(linked):
                found.append(ids[rows[row]])
                tied.append(ids[right[column]])
        own = np.flatnonzero(home & (counts > 0))
        return pa.table(
            {
                "vec_id": pa.array(np.concatenate([ids[own], np.array(found, np.int64)]), pa.int64()),
                "partner": pa.array([None] * len(own) + [int(x) for x in tied], pa.int64()),
                "n_links": pa.array(np.concatenate([counts[own], np.zeros(len(found), np.int64)]), pa.int64()),
            }
        )

    return join


def link_vectors(
    vectors: DataFrame, threshold: float = 0.93, pivots: int = 4, block_rows: int = 8192
) -> DataFrame:
    """Groups of vectors linked by a cosine of at least ``threshold`` under an equal label.

    ``vectors`` has ``vec_id`` (unique), ``embedding`` (array of numbers) and
    ``label``; other columns are ignored. Returns one row per vector: ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    vec_id reachable through links, itself included) and ``kept`` (whether it
    is that smallest one). A vector whose label is null, or that is null, empty,
    all zero or holds a null or non-finite number, has no links; vectors of
    different lengths are never linked. An empty table gives an empty result.

    Equal vectors are joined once and counted with their number, so a vector
    repeated any number of times costs one row. ``pivots`` vectors, drawn by
    the hash of their id, are all that reaches the driver.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0
    )
    rows = vectors.select(
        "vec_id", "label", F.when(usable & F.col("label").isNotNull(), vector).alias("vector")
    ).withColumn("same", F.xxhash64("label", F.size("vector"), "vector"))
    linkable = rows.where("vector is not null")
    distinct = materialize(
        linkable.groupBy("label", "same").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")
        )
    )
    drawn = distinct.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("vector").collect()
    drawn = [row.vector for row in drawn]
    centres = np.array([v for v in drawn if len(v) == len(drawn[0])], np.float64)
    if len(centres):
        centres /= np.abs(centres).max(axis=1, keepdims=True)
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    radius = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
    label_type = vectors.schema["label"].dataType.simpleString()
    routed = (
        distinct.select("label", "vec_id", "copies", "vector")
        .mapInPandas(
            _cells(centres, radius),
            f"label {label_type}, vec_id long, copies long, vector array<double>, cells array<int>",
        )
        .select(
            "label", "vec_id", "copies", "vector", F.size("vector").alias("length"),
            F.posexplode("cells").alias("place", "cell"),
        )
        .withColumn("home", F.col("place") == 0)
        .drop("place")
    )
    keys = ["label", "length", "cell"]
    found = materialize(
        block_pairs(routed, keys, "vec_id", block_rows)
        .groupBy(*keys, "low_block", "high_block")
        .applyInArrow(_join_blocks(threshold), LINK_SCHEMA)
    )
    counted = found.where("partner is null").groupBy("vec_id").agg(F.sum("n_links").alias("others"))
    parts = connected_components(found.where("partner is not null").select("vec_id", "partner"))
    classes = (
        distinct.select("label", "same", "vec_id", "copies")
        .join(counted, "vec_id", "left")
        .join(parts.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "same",
            (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("links"),
            F.coalesce("component", "vec_id").alias("component"),
        )
    )
    single = F.col("vector").isNull()
    return (
        rows.withColumn("label", F.when(~single, F.col("label")))
        .join(classes, ["label", "same"], "left")
        .select(
            "vec_id",
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "vec_id").cast("long").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
    )
