"""Test benchmark matching against a dynamic-programming edit distance reference."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from assayfold.llm.decontamination import (
    find_benchmark_matches,
    contamination_report,
    drop_contaminated,
    min_edit_distance,
)
from tests.llm.corpora import documents, preserves_extra_columns, generate_text

ITEMS_SCHEMA = "item_id long, text string"

# A synthetic benchmark question.
QUESTION = "Which of the seven moons of Zarn is the heaviest?"


def reference_edit_distance(pattern: str, text: str) -> int:
    chars = np.array([ord(char) for char in text])
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for prefix_len, char in enumerate(pattern, 1):
        row = np.append(
            prefix_len, np.minimum(row[1:] + 1, row[:-1] + (chars != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def normalized(text: str | None) -> str:
    return " ".join(re.findall(r"[^\W_]+", (text or "").lower()))


def add_typos(rng: random.Random, text: str, n_edits: int) -> str:
    for i in sorted(rng.sample(range(len(text)), n_edits), reverse=True):
        text = text[:i] + rng.choice(["", "x", "x" + text[i]]) + text[i + 1 :]
    return text


@given(st.text("abé", min_size=1, max_size=90), st.text("abé", max_size=120))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize(
    ("percent", "block_bytes"), [(10, 2**20), (25, 400), (1, 2**20)]
)
def test_finds_exactly_the_matches_within_max_edit_distance(
    spark, percent, block_bytes
):
    rng = random.Random(percent)
    items = [generate_text(rng, n_words) for n_words in (5, 8, 12, 20, 40)]
    texts = [
        None,
        "",
        "?!",
        generate_text(rng, 300),
        items[2][:30],
        items[2][30:],
        items[1].upper(),
    ]
    for item in items:
        max_edits = len(item) * percent // 100
        for n_edits in [0, max_edits // 2, *range(max_edits, max_edits + 4)] * 2:
            padding = [generate_text(rng, rng.choice([0, 10])) for _ in range(2)]
            texts.append(add_typos(rng, item, n_edits).join(padding))
    texts.append(
        f"{add_typos(rng, items[4], 9)} {items[4]}\n{items[3].replace(' ', ', ')}"
    )
    items += [None, "", "ba ko", items[0]]

    docs = documents(spark, enumerate(texts))
    benchmark = documents(spark, enumerate(items), ITEMS_SCHEMA)
    actual = find_benchmark_matches(
        docs, benchmark, percent / 100, block_bytes=block_bytes
    ).collect()
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(map(normalized, texts))
        for item_id, item in enumerate(map(normalized, items))
        if len(item) >= 20
        and (distance := reference_edit_distance(item, text)) * 100
        <= len(item) * percent
    ]
    assert sorted(actual) == expected and len(expected) > 30


def test_report_and_filter_handle_edge_cases(spark):
    long_text = (
        f"{generate_text(random.Random(5), 200_000)} {QUESTION.replace('seven', '7')}"
    )
    rows = [
        (1, QUESTION),
        (1, QUESTION),
        (2, None),
        (3, "clean"),
        (4, long_text),
        (None, QUESTION),
    ]
    docs = documents(spark, rows)
    variant = QUESTION.replace("seven", "9")
    items = documents(spark, [(9, QUESTION), (8, QUESTION), (7, variant)], ITEMS_SCHEMA)
    report = contamination_report(docs, find_benchmark_matches(docs, items)).collect()
    assert sorted(report, key=lambda row: row.doc_id or 0) == [
        (None, True, 2, 8, 0),
        (1, True, 2, 8, 0),
        (1, True, 2, 8, 0),
        (2, False, 0, None, None),
        (3, False, 0, None, None),
        (4, True, 1, 7, 1),
    ]
    clean_rows = drop_contaminated(docs, items).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        2,
        3,
    ] and preserves_extra_columns(clean_rows)


def test_empty_corpus_or_benchmark(spark):
    docs = documents(spark, [(1, QUESTION)])
    items = documents(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    assert drop_contaminated(documents(spark, []), items).collect() == []
    assert drop_contaminated(docs, documents(spark, [], ITEMS_SCHEMA)).count() == 1
