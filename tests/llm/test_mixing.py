"""Test targets against hand-computed values, and cube method sampling for balance and bias."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest

from assayfold.llm.mixing import (
    LANDING_DOCS,
    Mixture,
    allocate_capped_targets,
    draw_copies,
    run_flight_phase,
    run_landing_phase,
    mix_documents,
)
from assayfold.llm.queries import TIERED_MIXTURE
from tests.llm.corpora import documents, preserves_extra_columns

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    weights = {"a": 5, "b": 2, "c": 1, None: 1}
    caps = {"a": 30, "b": 120, "c": 600, None: 600}
    assert allocate_capped_targets(
        weights, caps | {"unlisted": 9}, 450
    ) == pytest.approx({"a": 30, "b": 120, "c": 150, None: 150, "unlisted": 0})
    with pytest.raises(ValueError, match="weights"):
        allocate_capped_targets({"a": -1}, caps, 1)


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(6)
    probs = rng.uniform(0.1, 0.9, 60)
    sizes = rng.integers(0, 12, 60) ** 3.0
    trials = np.array([run_flight_phase(probs, sizes, rng) for _ in range(1500)])
    assert trials @ sizes == pytest.approx(probs @ sizes)
    assert trials.sum(axis=1) == pytest.approx(probs.sum())
    assert ((trials % 1) > 0).sum(axis=1).max() <= LANDING_DOCS
    assert trials.mean(axis=0) == pytest.approx(probs, abs=0.05)


def test_landing_phase_prioritizes_word_count_over_document_count():
    selected = run_landing_phase(
        np.array([1, 0.5, 0.5, 0.5, 0.5, 0]), np.array([7.0, 60, 10, 20, 30, 7])
    )
    assert selected.tolist() == [1, 1, 0, 0, 0, 0]


def test_multilevel_block_sampling_meets_source_targets(spark):
    rng = random.Random(7)
    sources = ["b"] * 3000 + ["B"] * 60 + ["é"] * 700 + [None] * 900
    rows = [
        (n, "w\t" * int(rng.lognormvariate(3, 1)), name)
        for n, name in enumerate(sources)
    ]
    mixture = replace(TIERED_MIXTURE, block_docs=100)
    actual = draw_copies(documents(spark, rows, SCHEMA), mixture).collect()
    assert {row.doc_id: row.size for row in actual} == {
        n: len(text) // 2 for n, text, _ in rows
    }

    word_counts = {
        name: sum(row.size for row in actual if row.source == name)
        for name in set(sources)
    }
    words_per_weight = (sum(word_counts.values()) - 3 * word_counts["B"]) / 8
    for name, target in {
        "B": 3 * word_counts["B"],
        None: min(5 * words_per_weight, 3 * word_counts[None]),
    }.items():
        assert next(
            row.target for row in actual if row.source == name
        ) == pytest.approx(target)
    for name in word_counts:
        source_rows = [row for row in actual if row.source == name]
        rate = source_rows[0].target / word_counts[name]
        assert {row.source_size for row in source_rows} == {word_counts[name]}
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, rel=0.003
        )
        assert sum(row.copies for row in source_rows) == pytest.approx(
            rate * len(source_rows), abs=LANDING_DOCS
        )
        assert all(
            abs(row.copies - rate) < 1 and row.taken == row.copies * row.size
            for row in source_rows
        )
    assert set(
        draw_copies(documents(spark, rows[::-1], SCHEMA), mixture).collect()
    ) == set(actual)


def test_mix_upsamples_rows_and_handles_edge_cases(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", "x"),
        (2, None, "x"),
        (3, "", "silent"),
    ]
    rows += [(4, "d " * 100_000, "unlisted"), (5, "e f", None)]
    mixture = Mixture({"x": 1, "silent": 1, None: 1}, max_copies=2)
    mixed = mix_documents(documents(spark, rows, SCHEMA), mixture).collect()
    assert sorted((row.doc_id or 0, row["copy"]) for row in mixed) == sorted(
        (doc_id, copy) for doc_id in (0, 1, 1, 2, 5) for copy in (1, 2)
    )
    assert preserves_extra_columns(mixed)


def test_empty_input(spark):
    assert mix_documents(documents(spark, [], SCHEMA), TIERED_MIXTURE).collect() == []
