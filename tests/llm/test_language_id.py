"""Test the language ID CRF against brute-force enumeration and on held-out texts."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from assayfold.llm.fitting import SampleLimits, draw_training_sample
from assayfold.llm.language_id import (
    fit_language_model,
    forward_backward,
    filter_by_language,
    language_spans,
    with_language,
)
from tests.llm.corpora import documents, preserves_extra_columns, generate_text

SCHEMA = "doc_id long, text string, lang string"

# Three synthetic languages that share two syllables.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ta ne ko ru mi sha".split(),
    "bb": "ta ne ök sch ül ber".split(),
    "cc": "ta ne жи ва ло qu".split(),
}


def generate_language_text(seed: int, n_words: int, lang: str) -> str:
    return generate_text(random.Random(seed), n_words, SYLLABLES_BY_LANGUAGE[lang])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_language_text(n, 80, lang), lang)
        for n, lang in enumerate(list(SYLLABLES_BY_LANGUAGE) * 15)
    ]
    rows += [
        rows[0],
        (100, None, "aa"),
        (101, "123", "dd"),
        (102, "ta", None),
        (None, "ta", "ee"),
    ]
    return fit_language_model(documents(spark, rows, SCHEMA))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(8)
    emissions = rng.normal(size=(5, 3, 3))
    transitions = rng.normal(size=(3, 3))
    lengths = [5, 3, 1]
    marginals = np.zeros_like(emissions)
    transition_counts = np.zeros_like(transitions)
    for chain, length in enumerate(lengths):
        paths = np.array(list(itertools.product(range(3), repeat=length)))
        steps = np.arange(length)
        scores = emissions[steps, paths, chain].sum(1)
        scores += transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        for path, prob in zip(paths, np.exp(scores) / np.exp(scores).sum()):
            marginals[steps, path, chain] += prob
            np.add.at(transition_counts, (path[:-1], path[1:]), prob)
    actual = forward_backward(emissions, np.arange(5)[:, None] < lengths, transitions)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_classifies_held_out_and_edge_case_texts(spark, model):
    rows = [
        (n, generate_language_text(1000 + n, 6, lang), lang)
        for n, lang in enumerate(list(SYLLABLES_BY_LANGUAGE) * 20)
    ]
    rows += [rows[0], (None, generate_language_text(1, 9, "bb").upper(), "bb")]
    rows += [(70, None, "und"), (71, "", "und"), (72, "12 + ½ = _", "und")]
    rows += [
        (
            73,
            f"{generate_language_text(2, 40_000, 'aa')} {generate_language_text(3, 60_000, 'cc')}",
            "cc",
        )
    ]
    actual = with_language(documents(spark, rows, SCHEMA), model).collect()
    assert model.languages == list(SYLLABLES_BY_LANGUAGE) and len(actual) == len(rows)
    assert all(
        row.language.lang == row.lang and 0 <= row.language.score <= 1 for row in actual
    )
    scores = {row.doc_id: row.language.score for row in actual}
    assert scores[70] == scores[72] == 0 and scores[73] == pytest.approx(0.6, abs=0.02)


def test_ambiguous_words_are_classified_by_context(spark, model):
    text = "kosha rumi ta ne mikoru, shako: ökber schül ta ne berül ülsch"
    spans = language_spans(documents(spark, [(1, text), (2, None), (3, "жива")]), model)
    assert sorted(spans.collect()) == [
        (1, 0, 6, "aa"),
        (1, 6, 6, "bb"),
        (3, 0, 1, "cc"),
    ]


def test_filter_drops_non_alphabetic_mixed_and_excluded_language_texts(spark, model):
    mixed = " ".join(
        generate_language_text(4, 30, lang) for lang in SYLLABLES_BY_LANGUAGE
    )
    rows = [
        (1, generate_language_text(5, 30, "aa"), None),
        (2, mixed, "aa"),
        (3, "42", "aa"),
        (4, None, "aa"),
    ]
    docs = documents(
        spark, [*rows, (5, generate_language_text(6, 30, "bb"), "bb")], SCHEMA
    )
    filtered = filter_by_language(docs, model).collect()
    assert {(row.doc_id, row.lang) for row in filtered} == {
        (1, "aa"),
        (5, "bb"),
    } and preserves_extra_columns(filtered)
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["bb"]).collect()
    ] == [5]


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = documents(spark, [], SCHEMA)
    model = fit_language_model(empty_df)
    assert with_language(empty_df, model).collect() == []
    assert with_language(documents(spark, [(1, "ta")]), model).first().language == (
        "und",
        0,
    )


def test_sample_is_bounded_and_favours_rare_classes(spark):
    rows = [(n, "x" * 10, "rare" if n < 20 else "common") for n in range(2000)]
    docs = documents(spark, rows, SCHEMA)
    labels = docs.select("doc_id", docs["lang"].alias("label"))
    sample = draw_training_sample(
        docs, labels, SampleLimits(max_docs=100, max_bytes=605)
    ).collect()
    assert len(sample) == 60 and sum(row.label == "rare" for row in sample) == 20
    assert sum(row.weight for row in sample) == pytest.approx(2000)
