"""Test union-find and the exact set similarity join against brute-force references."""

from __future__ import annotations

import itertools
import random

import pytest

from assayfold.llm import prefix_join
from assayfold.llm.prefix_join import find_similarity_edges
from assayfold.llm.scratch import ScratchDirectory
from assayfold.llm.union_find import find_component_roots
from assayfold.runtime import get_shared_root, create_small_dataframe
from assayfold.sources.files import SharedPath
from tests.llm.corpora import find_similar_pairs, find_connected_components


def test_union_find_handles_chains_stars_and_cycles(spark):
    shuffled = random.Random(1).sample(range(100, 130), 30)
    edges = [
        *itertools.pairwise(range(-5, 15)),
        *itertools.pairwise([*shuffled, shuffled[0]]),
        *((leaf, 300) for leaf in range(200, 220)),
        *[(400, 400), (401, 402), (402, 401), (401, 402)],
    ]
    rows = [{"a": a, "b": b} for a, b in [*edges, (None, 3)]]
    with ScratchDirectory(spark, "forest") as scratch:
        actual = find_component_roots(
            create_small_dataframe(spark, rows, "a long, b long"), scratch
        ).collect()
    expected = find_connected_components(itertools.chain(*edges), edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
    assert not [
        name
        for name in SharedPath(spark, get_shared_root(spark)).names()
        if "forest" in name
    ]


@pytest.mark.parametrize("percent", [50, 80])
def test_edges_meet_threshold_and_components_match_brute_force(spark, percent):
    rng = random.Random(percent)
    sets = {}
    for _ in range(12):
        current = set(rng.sample(range(70), rng.randint(1, 25)))
        for _ in range(30):
            mutated = current ^ set(
                rng.sample(range(70), rng.randint(0, 400 // percent))
            )
            sets[len(sets)] = mutated
            current = rng.choice([current, current, mutated])
    sets[len(sets)] = sets[len(sets) + 1] = set()
    rows = [{"id": key, "tokens": list(tokens)} for key, tokens in sets.items()]
    with ScratchDirectory(spark, "join") as scratch:
        df = create_small_dataframe(spark, rows, "id long, tokens array<long>")
        edges = find_similarity_edges(df, percent, scratch).collect()
    expected = find_similar_pairs(sets, percent)
    assert {tuple(sorted(edge)) for edge in edges} <= set(expected)
    assert find_connected_components(sets, edges) == find_connected_components(
        sets, expected
    )
    assert 5 < len(set(find_connected_components(sets, expected).values())) < 300


def test_large_cluster_is_connected_with_few_edges(spark):
    rng = random.Random(2)
    rows = [
        {"id": n, "tokens": [*rng.sample(range(100), 97), 1000 + n]}
        for n in range(1500)
    ]
    with ScratchDirectory(spark, "join") as scratch:
        df = create_small_dataframe(spark, rows, "id long, tokens array<long>")
        edges = find_similarity_edges(df, 80, scratch).collect()
    assert set(find_connected_components(range(1500), edges).values()) == {0}
    assert len(edges) < 10 * len(rows)


def test_prunes_candidate_pairs_between_cluster_and_near_misses(spark, monkeypatch):
    rng = random.Random(3)
    cluster = [rng.sample(range(200), 200 - n % 20) for n in range(300)]
    near_misses = [
        [*rng.sample(range(200), 172), *range(n, n + 22)] for n in range(300, 6000, 100)
    ]
    rows = [
        {"id": n, "tokens": tokens} for n, tokens in enumerate(cluster + near_misses)
    ]
    pair_counts, verify = [], prefix_join._verified
    monkeypatch.setattr(
        prefix_join,
        "_verified",
        lambda *args: pair_counts.append(args[0].count()) or verify(*args),
    )
    with ScratchDirectory(spark, "join") as scratch:
        df = create_small_dataframe(spark, rows, "id long, tokens array<long>")
        edges = find_similarity_edges(df, 80, scratch).collect()
    sets = {row["id"]: set(row["tokens"]) for row in rows}
    assert find_connected_components(sets, edges) == find_connected_components(
        sets, find_similar_pairs(sets)
    )
    assert sum(pair_counts) < 3 * len(rows)
