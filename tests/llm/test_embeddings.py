"""Test near-duplicate vector detection against the full cosine similarity matrix."""

from __future__ import annotations

import math

import numpy as np

from assayfold.llm.embeddings import (
    IvfIndexConfig,
    drop_duplicate_vectors,
    duplicate_vectors,
)
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    find_connected_components,
)

SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_edges_and_components_match_brute_force_across_blocks(spark):
    rng = np.random.default_rng(14)
    centroids = rng.normal(size=(40, 16))[rng.zipf(1.6, 600) % 40]
    vectors = (centroids + rng.normal(0, 0.22, centroids.shape)) * rng.uniform(
        0.1, 9, (600, 1)
    )
    vectors = np.vstack([vectors, vectors[rng.integers(0, 20, 60)]])
    vectors_df = documents(spark, enumerate(vectors.tolist()), SCHEMA)
    # Any two sets of five out of nine IVF cells overlap, so no pair can be missed.
    actual = duplicate_vectors(
        vectors_df, index=IvfIndexConfig(n_cells=9, block_rows=100)
    ).collect()

    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert sorted(actual) == [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()
    ]


def test_recall_of_pairs_just_above_threshold(spark):
    rng, n = np.random.default_rng(15), 4000
    base = l2_normalize(rng.normal(size=(n, 64)))
    noise = rng.normal(size=(n, 64))
    orthogonal = l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    cosines = np.where(np.arange(n) % 4, 0.9001, 0.8999)[:, None]
    vectors = np.vstack([base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal])
    actual = duplicate_vectors(
        documents(spark, enumerate(vectors.tolist()), SCHEMA)
    ).collect()
    assert all(row.n_links <= (row.vec_id % 4 > 0) for row in actual)
    assert np.mean([row.n_links for row in actual if row.vec_id % 4]) > 0.97


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]] * 2
    valid = [
        (20, [1e200, 2e200]),
        (21, [1e-200, 2e-200]),
        (22, [1.0, 2.0]),
        (22, [1.0, 2.0]),
    ]
    valid += [
        (23, [1.0, 2.0, 0.0]),
        (24, [1.0, 2.0, 0.1]),
        (25, [-1.0, -2.0]),
        (None, [1.0, 2.0]),
    ]
    vectors_df = documents(spark, [*enumerate(invalid), *valid], SCHEMA)
    actual = duplicate_vectors(vectors_df).collect()
    assert len(actual) == 20 and set(actual) == {
        *((n, 0, n, True) for n in [*range(12), 25, None]),
        *((n, 3, 20, n == 20) for n in (20, 21, 22)),
        *((n, 1, 23, n == 23) for n in (23, 24)),
    }
    deduplicated = drop_duplicate_vectors(vectors_df).collect()
    assert {row.vec_id for row in deduplicated} == {
        *range(12),
        20,
        23,
        25,
        None,
    } and preserves_extra_columns(deduplicated)


def test_empty_input(spark):
    assert duplicate_vectors(documents(spark, [], SCHEMA)).collect() == []
