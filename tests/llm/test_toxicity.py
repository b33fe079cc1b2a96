"""Test the toxicity model's gradients and its accuracy on held-out texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from assayfold.llm.toxicity import (
    ToxicityModel,
    fit_network,
    fit_toxicity_model,
    with_toxicity,
)
from assayfold.llm.words import Windows, split_words
from assayfold.runtime import create_small_dataframe
from tests.llm.corpora import documents, preserves_extra_columns, generate_text

LABELS_SCHEMA = "doc_id long, label int"

# Made-up words that stand in for insults.
INSULTS = ["zorgle", "vrixby", "quozzle"]


def insert_insults(rng: random.Random, text: str) -> str:
    words = text.split()
    words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


def test_windows_overlap_and_cover_every_word():
    windows = Windows.covering(np.array([0, 0, 3, 7, 15]), 4, 3)
    assert windows.text.tolist() == [1, 2, 3, 3, 3]
    assert list(zip(windows.start, windows.length)) == [
        (0, 3),
        (3, 4),
        (7, 4),
        (10, 4),
        (13, 2),
    ]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(12)
    texts = ["ba ko ba mi tu ren ko", "ko zorgle ba"]
    model = fit_network(
        pa.table({"text": texts, "label": [0, 1], "weight": [1, 1]}), rng, 0
    )
    weights = {
        name: rng.normal(0, 0.4, array.shape) for name, array in model.weights.items()
    }
    words, bounds = split_words(texts, np.strings.isalnum)
    windows = Windows.covering(bounds, 5, 3)
    labels = np.array([0, 0, 1])

    def loss(overrides: dict) -> float:
        logits = ToxicityModel(model.lexicon, weights | overrides).window_logits(
            words, windows
        )
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients = ToxicityModel(model.lexicon, weights).gradients(words, windows, labels)
    for name, array in weights.items():
        delta = rng.normal(0, 1e-6, array.shape)
        loss_diff = loss({name: array + delta}) - loss({name: array - delta})
        assert loss_diff == pytest.approx(
            2 * (gradients[name] * delta).sum(), rel=1e-4
        ), name


def test_scores_held_out_texts_and_edge_cases(spark):
    rng = random.Random(13)
    texts = [generate_text(rng, rng.randint(3, 200)) for _ in range(400)]
    texts = [
        text if n % 5 else insert_insults(rng, text) for n, text in enumerate(texts)
    ]
    long = generate_text(rng, 60_000)
    edge_cases = [
        (500, None),
        (501, ""),
        (502, "?!"),
        (503, long),
        (504, f"{long} ZORGLE!"),
    ]
    docs = documents(
        spark, [*enumerate(texts), *edge_cases, (0, texts[0]), (None, texts[0])]
    )
    labels = [
        {"doc_id": n, "label": int(n % 5 == 0)} for n in [*range(300), 0, 500, 501]
    ]
    model = fit_toxicity_model(
        docs, create_small_dataframe(spark, [*labels, {"doc_id": 301}], LABELS_SCHEMA)
    )

    actual = with_toxicity(docs, model).collect()
    scores = {row.doc_id: row.toxicity for row in actual}
    assert all((scores[n] >= 0.3) == (n % 5 == 0) for n in range(300, 400))
    assert (
        scores[500] == scores[501] == scores[502] == 0
        and scores[503] < 0.3 < scores[504]
    )
    assert (
        len(actual) == 407
        and preserves_extra_columns(actual)
        and scores[None] == pytest.approx(scores[0])
    )


def test_empty_training_set(spark):
    model = fit_toxicity_model(
        documents(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert with_toxicity(documents(spark, []), model).collect() == []
    assert with_toxicity(documents(spark, [(1, "ba")]), model).first().toxicity == 0.5
