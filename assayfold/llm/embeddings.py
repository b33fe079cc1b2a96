"""Near-duplicate vector detection using an IVF index built with spherical k-means.

Each vector is assigned to several nearest cells to catch similar pairs across cell boundaries.
Cells are split into blocks, and each pair of blocks is compared with one matrix product. A vector
pair is counted only in its lowest-numbered shared cell. Tasks emit link counts and a spanning
forest instead of the individual pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.llm.documents import (
    hint_shuffle_hash,
    get_column_type,
    unique_column_name,
)
from assayfold.llm.scratch import ScratchDirectory
from assayfold.llm.union_find import find_component_roots, map_to_roots
from assayfold.runtime import BoundedBroadcast, materialize

_MIN_SAMPLE_PER_CELL = 8
_ROW_BATCH_SIZE = 1024


@dataclass(frozen=True)
class IvfIndexConfig:
    """Configuration for the inverted file (IVF) vector index.

    Centroids are fitted on a sample of at most ``sample_numbers`` vector components. ``n_cells``
    sets the number of centroids; it defaults to the square root of the vector count and is capped
    by the sample size. Each vector is assigned to ``probes`` cells, and cells are split into
    blocks of about ``block_rows`` rows.
    """

    n_cells: int | None = None
    probes: int = 5
    block_rows: int = 1024
    sample_numbers: int = 2**23
    iterations: int = 6
    seed: int = 0


def duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, index: IvfIndexConfig = IvfIndexConfig()
) -> DataFrame:
    """Cluster ``vectors(vec_id, embedding)``, linking rows with cosine similarity >= ``threshold``.

    Return ``vec_id``, ``n_links`` (links to other vectors), ``component_id`` (the smallest id in
    the connected component) and ``kept`` (whether the row has that id). Similarities are exact in
    double precision. Pairs that share no cell are missed, but identical vectors are always found.

    Vectors that are null, empty or zero, or contain null or non-finite values, are never linked,
    nor are vectors of different lengths. Repeated rows count as duplicates of each other. Rows
    with a null id have no links, get a null ``component_id`` and are kept.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must be above 0 and at most 1, not {threshold}"
        )
    valid_vectors = _filter_valid_vectors(vectors)
    with ScratchDirectory(vectors.sparkSession, "vectors") as scratch:
        distinct_vectors = scratch.table(
            valid_vectors.groupBy("digest").agg(
                F.min("vec_id").alias("id"),
                F.count("*").alias("copies"),
                F.first("embedding").alias("embedding"),
            )
        )
        links = scratch.table(
            _compare_blocks(_assign_cells(distinct_vectors, index, scratch), threshold)
        )
        roots = find_component_roots(
            links.select("id", "reaches").toDF("a", "b"), scratch
        )
        degrees = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        members = (
            valid_vectors.select("vec_id", "digest")
            .join(distinct_vectors.drop("embedding"), "digest")
            .join(scratch.table(degrees), "id", "left")
        )
        components = (
            map_to_roots(members, "id", roots)
            .groupBy("vec_id")
            .agg(
                F.max(F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
                F.min("id").alias("root"),
            )
        )
        component_id = F.coalesce("root", "vec_id")
        result = (
            vectors.select("vec_id")
            .join(components, "vec_id", "left")
            .select(
                "vec_id",
                F.zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            )
        )
        return materialize(result, "duplicate-vectors")


def drop_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, index: IvfIndexConfig = IvfIndexConfig()
) -> DataFrame:
    """Drop the near-duplicates found by :func:`duplicate_vectors`, preserving all columns."""
    id_col = unique_column_name(vectors, "dropped")
    duplicate_ids = (
        duplicate_vectors(vectors, threshold, index).filter("not kept").select("vec_id")
    )
    return vectors.join(
        hint_shuffle_hash(duplicate_ids.toDF(id_col)),
        F.col("vec_id") == F.col(id_col),
        "left_anti",
    )


def spherical_kmeans(
    unit_vectors: np.ndarray, n_cells: int, iterations: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit unit-length centroids, each the mean direction of the vectors assigned to it."""
    centroids = unit_vectors[rng.choice(len(unit_vectors), n_cells, replace=False)]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums,
            _find_nearest_centroids(unit_vectors, centroids, 1)[:, 0],
            unit_vectors,
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    digest = F.struct(F.xxhash64(vector).alias("high"), F.hash(vector).alias("low"))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return vectors.filter(is_valid).select(
        "vec_id", "embedding", digest.alias("digest")
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two to avoid overflow when squared."""
    matrix = np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to the centroid dimension ``dim``."""
    lengths = np.asarray(pc.list_value_length(vectors))
    unit_vectors = np.zeros((len(lengths), dim))
    for length in np.unique(lengths):
        matrix = _to_scaled_matrix(vectors.filter(lengths == length))
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        unit_vectors[lengths == length, :length] = matrix[:, :dim]
    return unit_vectors


def _find_nearest_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    cells = np.empty((len(unit_vectors), k), np.int32)
    for start in range(0, len(unit_vectors), _ROW_BATCH_SIZE):
        similarities = unit_vectors[start : start + _ROW_BATCH_SIZE] @ centroids.T
        cells[start : start + _ROW_BATCH_SIZE] = np.argpartition(
            similarities, -k, axis=1
        )[:, -k:]
    return cells


def _fit_centroids(distinct_vectors: DataFrame, index: IvfIndexConfig) -> np.ndarray:
    n_rows, dim = distinct_vectors.agg(
        F.count("*"), F.mode(F.size("embedding"), True)
    ).first()
    if not n_rows:
        return np.ones((1, 1))
    target_cells = index.n_cells or math.isqrt(n_rows)
    sample_size = max(1, min(index.sample_numbers // dim, 64 * target_cells))
    sample_key = F.xxhash64("digest", F.lit(index.seed)) / 2.0**64 + 0.5
    same_dim_vectors = distinct_vectors.filter(F.size("embedding") == dim)
    # Downsample first so that each task does not have to send its own top ``sample_size`` rows.
    downsampled = same_dim_vectors.filter(
        sample_key < (2 * sample_size + 64) / same_dim_vectors.count()
    )
    unit_vectors = _to_unit_vectors(
        downsampled.orderBy(sample_key).limit(sample_size).toArrow()["embedding"], dim
    )
    n_cells = max(1, min(target_cells, len(unit_vectors) // _MIN_SAMPLE_PER_CELL))
    return spherical_kmeans(
        unit_vectors, n_cells, index.iterations, np.random.default_rng(index.seed)
    )


def _assign_cells(
    distinct_vectors: DataFrame, index: IvfIndexConfig, scratch: ScratchDirectory
) -> DataFrame:
    """Assign vectors to cells, then replicate each one for every block pair that includes it."""
    centroids = BoundedBroadcast(
        _fit_centroids(distinct_vectors, index), "the centroids"
    )

    def add_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_cells, dim = centroids.value.shape
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch["embedding"], dim)
            cells = _find_nearest_centroids(
                unit_vectors, centroids.value, min(index.probes, n_cells)
            )
            yield batch.append_column(
                "cells", pa.array(cells.tolist(), pa.list_(pa.int32()))
            )

    vectors = distinct_vectors.drop("digest")
    assigned = scratch.table(
        vectors.mapInArrow(
            add_nearest_cells, f"{vectors.schema.toDDL()}, cells array<int>"
        )
    )
    exploded = assigned.withColumn("cell", F.explode("cells"))
    n_blocks = F.ceil(F.count("*") / index.block_rows).alias("n_blocks")
    return (
        exploded.join(scratch.table(exploded.groupBy("cell").agg(n_blocks)), "cell")
        .withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .drop("partner", "n_blocks")
    )


def _compare_blocks(blocked_vectors: DataFrame, threshold: float) -> DataFrame:
    """Return each linked ``id``, its ``n_links`` and local root (``reaches``) per block pair."""

    def compare_block_pair(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        cell, low, high = (part.as_py() for part in key[:3])
        tile = tile.sort_by("id")
        matrix = _to_scaled_matrix(tile["embedding"])
        blocks = tile["block"].to_numpy()
        left = np.flatnonzero(blocks == low)
        right = np.flatnonzero(blocks == high)
        norms = np.linalg.norm(matrix, axis=1)
        similarities = (
            matrix[left] @ matrix[right].T / np.outer(norms[left], norms[right])
        )
        src, dst = np.nonzero(similarities >= threshold)
        src, dst = left[src], right[dst]

        keep_mask = (src < dst) | (low < high)
        cells = np.asarray(pc.list_flatten(tile["cells"])).reshape(len(tile), -1).T
        for src_cells in cells[:, src]:
            for probe_cells in cells:
                keep_mask &= (src_cells >= cell) | (src_cells != probe_cells[dst])
        src = src[keep_mask]
        dst = dst[keep_mask]
        copies = tile["copies"].to_numpy()
        n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
            dst, copies[src], len(tile)
        )
        root_ids = tile["id"].take(_find_component_roots(src, dst, len(tile)))
        columns = {
            "id": tile["id"],
            "n_links": n_links.astype(np.int64),
            "reaches": root_ids,
        }
        return pa.table(columns).filter(n_links > 0)

    id_type = get_column_type(blocked_vectors, "id")
    tiles = blocked_vectors.withColumn("width", F.size("embedding")).groupBy(
        "cell", "low", "high", "width"
    )
    return tiles.applyInArrow(
        compare_block_pair, f"id {id_type}, n_links long, reaches {id_type}"
    )


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
