"""Near-duplicate embeddings by hashing to points of the E8 lattice.

Unit vectors are projected at random onto blocks of eight coordinates, and
each block is decoded to its nearest E8 lattice point.  The points of two
blocks together name a cell.  Close vectors fall into the same or neighbouring
cells, so each vector also enters the cells next to its own; several tables
with projections of their own catch what one of them splits.  All vectors that
share a cell are then compared by their cosine in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinemetric.llm import arrays
from cinemetric.llm.components import connected_components, in_blocks, neighbourhoods
from cinemetric.llm.staging import Scratch

#: Vectors that one task compares with as many others.
BLOCK_VECTORS = 4096


def _even_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest and a next nearest integer point of even coordinate sum."""
    near = np.rint(x)
    off = x - near
    order = np.argsort(-np.abs(off), axis=1)
    step = np.where(off >= 0, 1.0, -1.0)
    at = np.arange(len(x))
    odd = near.sum(1) % 2 != 0

    def moved(*ranks: int) -> np.ndarray:
        out = near.copy()
        for r in ranks:
            k = order[:, r]
            out[at, k] += step[at, k]
        return out

    return np.where(odd[:, None], moved(0), near), np.where(odd[:, None], moved(1), moved(0, 1))


def lattice_points(x: np.ndarray) -> np.ndarray:
    """E8 points around each row of eight coordinates, nearest first: (rows, 4, 8), doubled.

    E8 is the integer points of even sum together with the same points
    shifted by one half in every coordinate.
    """
    whole = _even_points(x)
    half = _even_points(x - 0.5)
    points = np.stack([whole[0], half[0] + 0.5, whole[1], half[1] + 0.5], axis=1)
    order = np.argsort(((points - x[:, None]) ** 2).sum(2), axis=1, kind="stable")
    return np.rint(2 * np.take_along_axis(points, order[:, :, None], 1)).astype(np.int64)


def cells(units: np.ndarray, table: int, scale: float) -> np.ndarray:
    """Keys of each vector's own cell and its neighbours in one table."""
    random = np.random.Generator(np.random.PCG64([table, units.shape[1]]))
    codes = []
    for _ in range(2):
        points = lattice_points(units @ random.standard_normal((units.shape[1], 8)) * scale)
        weights = arrays.mix(np.arange(1, 9, dtype=np.uint64) + np.uint64(16 * table))
        codes.append(arrays.mix((points.astype(np.uint64) * weights).sum(2)))
    a, b = codes
    pairs = [(0, 0), (0, 1), (1, 0), (1, 1), (0, 2), (2, 0)]
    return np.stack([arrays.mix(a[:, i] * np.uint64(3) + b[:, j]) for i, j in pairs], axis=1)


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(-1, dim)


def _units(vectors: pa.Array, dim: int) -> np.ndarray:
    x = _matrix(vectors, dim)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _cell_rows(tables: int, scale: float):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            for dim in np.unique(dims):
                part = batch.filter(pa.array(dims == dim))
                units = _units(part.column("vector"), int(dim))
                for table in range(tables):
                    keys = cells(units, table, scale)
                    ids = np.repeat(np.arange(part.num_rows), keys.shape[1])
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("id").take(pa.array(ids)),
                            part.column("space").take(pa.array(ids)),
                            pa.array(np.full(keys.size, table, np.int32)),
                            pa.array(keys.ravel().view(np.int64)),
                        ],
                        ["id", "space", "table", "cell"],
                    )

    return rows


def _compare(threshold: float):
    """Links of a group's vectors: their number per vector, and edges that join them."""

    def links(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, side, copies = (group.column(c).to_numpy() for c in ("id", "part", "copies"))
        low, high = group.column("a")[0].as_py(), group.column("b")[0].as_py()
        vectors = group.column("vector")
        units = _units(vectors.chunk(0) if isinstance(vectors, pa.ChunkedArray) else vectors, group.column("dim")[0].as_py())
        left, right = np.flatnonzero(side == low), np.flatnonzero(side == high)
        count = np.zeros(len(ids), np.int64)
        root = np.arange(len(ids))
        for at in range(0, len(left), 512):
            rows = left[at : at + 512]
            alike = units[rows] @ units[right].T >= threshold
            alike &= rows[:, None] != right
            count[rows] += alike @ copies[right]
            if low != high:
                count[right] += alike.T @ copies[rows]
            for i in np.flatnonzero(alike.any(1)):
                joined = np.unique(root[np.append(right[alike[i]], rows[i])])
                if len(joined) > 1:
                    root[np.isin(root, joined)] = joined[0]
        return pa.table({"id": ids, "root": ids[root], "links": count})

    return links


def near_duplicate_vectors(
    vectors: DataFrame,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str = "label",
    threshold: float = 0.98,
    tables: int = 14,
    scale: float = 1.45,
) -> DataFrame:
    """Link vectors of one label whose cosine reaches ``threshold``.

    ``scale`` sets how fine the lattice is against the vectors, ``tables`` how
    many chances a pair has.  With these, 97.7 % of pairs at a cosine of 0.98
    share a cell, and closer ones more often.  Coarser cells would hang together
    where a label's vectors lean one way, and everything in them be compared.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (the least id that links reach) and ``kept``.
    A vector that is null, empty or zero, holds a null or non-finite value or
    has no label links with nothing; vectors of different length are never
    compared.  Equal vectors are compared once and counted in full.  Rows
    without an id are left out; of rows that share one, each is counted.
    """
    scratch = Scratch(vectors.sparkSession)
    given = vectors.where(F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(embedding).alias("vector")
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = given.where(
        F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    ).select(
        "vec_id",
        "vector",
        F.size("vector").alias("dim"),
        F.xxhash64("label", F.size("vector")).alias("space"),
        F.xxhash64("label", "vector").alias("h1"),
        F.xxhash64(F.lit(1), "label", "vector").alias("h2"),
    )
    classes = scratch.write(
        usable.groupBy("h1", "h2").agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("space").alias("space"),
            F.first("dim").alias("dim"),
            F.first("vector").alias("vector"),
        ),
        "vector-classes",
    )
    placed = classes.select("id", "space", "dim", "vector").mapInArrow(
        _cell_rows(tables, scale), "id long, space long, table int, cell long"
    )
    near = scratch.write(neighbourhoods(placed, "id", ["space", "table", "cell"], scratch), "near-cells")
    blocks = in_blocks(near.withColumn("size", F.lit(1)), BLOCK_VECTORS, scratch)
    compared = scratch.write(
        blocks.join(classes.select("id", "copies", "dim", "vector"), "id")
        .groupBy("component", "a", "b")
        .applyInArrow(_compare(threshold), "id long, root long, links long"),
        "vector-links",
    )
    linked = connected_components(compared.select("id", "root"), scratch)
    counts = compared.groupBy("id").agg(F.sum("links").alias("links"))
    decided = (
        classes.select("h1", "h2", "id", "copies")
        .join(counts, "id", "left")
        .join(linked, "id", "left")
        .select(
            "h1",
            "h2",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
        )
    )
    hashed = usable.select(F.col("vec_id").alias("id"), "h1", "h2").join(decided, ["h1", "h2"]).drop("h1", "h2")
    alone = given.join(usable.select("vec_id"), "vec_id", "left_anti").select(
        F.col("vec_id").alias("id"), F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return hashed.union(alone).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("component_id") == F.col("id")).alias("kept")
    )
