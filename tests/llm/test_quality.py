"""Test rule extraction, lasso fitting and the compiled quality classifier."""

from __future__ import annotations

import random

import numpy as np
import pytest

from assayfold.llm.fitting import sigmoid
from assayfold.llm.quality import (
    fit_quality_rules,
    fit_rules,
    holds,
    lasso_logistic,
    with_quality,
    with_statistics,
)
from assayfold.runtime import create_small_dataframe
from tests.llm.corpora import documents, preserves_extra_columns, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def probability(model, statistics):
    return sigmoid(
        model.intercept + sum(w * holds(r, statistics) for r, w in model.rules.items())
    )


def test_lasso_converges_and_excludes_noise_features():
    rng = np.random.default_rng(9)
    features = rng.random((2000, 30)) < 0.4
    labels = rng.random(2000) < sigmoid(3.0 * features[:, 0] - 2 * features[:, 1])
    intercept, weights = lasso_logistic(features, labels, np.full(2000, 1 / 2000), 0.02)
    grad = (sigmoid(intercept + features @ weights) - labels) @ features / 2000
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert (
        grad[:2] == pytest.approx([-0.02, 0.02], abs=1e-5) and max(abs(grad[2:])) < 0.02
    )


def test_learns_conjunction_with_few_rules():
    rng = np.random.default_rng(10)
    train, test = ({name: rng.random(1500) for name in "wxyz"} for _ in range(2))
    train_labels, test_labels = (
        (data["x"] > 0.3) & (data["y"] <= 0.6) for data in (train, test)
    )
    model = fit_rules(train, train_labels.astype(float), np.ones(1500), 5e-4, rng)
    assert len(model.rules) < 10 and "x > 0." in str(model)
    assert ((probability(model, test) > 0.5) == test_labels).mean() > 0.99


def test_text_statistics_match_expected_values(spark):
    stats = (
        with_statistics(documents(spark, [(1, "Ab ab.\n\nAb ab.\n7 #")]), "found")
        .first()
        .found
    )
    assert (stats.words, stats.chars_per_word, stats.words_per_line) == (6, 3, 2)
    assert (stats.distinct_word_share, stats.distinct_line_share) == (4 / 6, 2 / 3)
    assert (stats.upper_case_share, stats.digit_share) == (2 / 18, 1 / 18)
    assert (stats.symbols_per_word, stats.stops_per_word) == (1 / 6, 2 / 6)


def test_compiled_rules_classify_held_out_texts_and_score_edge_cases(spark):
    rng = random.Random(11)
    # Generate low-quality examples by corrupting clean text.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: "spam " * 40,
    ]
    texts = [generate_text(rng, rng.randint(10, 90)) for _ in range(240)]
    texts = [
        text if n % 4 else corruptions[n % 3](text) for n, text in enumerate(texts)
    ]
    edge_cases = [(300, None), (301, ""), (301, ""), (None, generate_text(rng, 50_000))]
    docs = documents(spark, [*enumerate(texts), *edge_cases])
    labels = [{"doc_id": n, "label": int(n % 4 > 0)} for n in [*range(160), 0, 300]]
    model = fit_quality_rules(
        docs, create_small_dataframe(spark, [*labels, {"doc_id": 200}], LABELS_SCHEMA)
    )

    actual = with_statistics(with_quality(docs, model), "found").collect()
    scores = {row.doc_id: row.quality for row in actual}
    assert all((scores[n] > 0.5) == (n % 4 > 0) for n in range(160, 240))
    assert (
        len(actual) == 244
        and scores[300] == scores[301]
        and preserves_extra_columns(actual)
    )
    assert all(
        row.quality == pytest.approx(probability(model, row.found)) for row in actual
    )


def test_empty_training_set(spark):
    model = fit_quality_rules(
        documents(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert with_quality(documents(spark, []), model).collect() == []
    assert with_quality(documents(spark, [(1, "ba")]), model).first().quality == 0.5
