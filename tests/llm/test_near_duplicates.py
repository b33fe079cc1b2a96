"""Test near-duplicate document grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random

from assayfold.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpora import (
    documents,
    preserves_extra_columns,
    generate_text,
    apply_word_edits,
    find_similar_pairs,
    find_connected_components,
)


def shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    unique_words = [f"w{n}" for n in range(14)]
    texts = [
        None,
        "",
        " \t\n",
        "",
        "One two",
        "oNE\x0btwo\r\n",
        "one two three",
        "É a",
        "é a",
    ]
    texts += ["one two", "la " * 3000, "la la la la la", "la la la la"]
    # Sharing 8 of 10 shingles is exactly at the Jaccard threshold; 6 of 10 is below it.
    texts += [
        " ".join(unique_words),
        " ".join(unique_words[:12]),
        " ".join(unique_words[:10]),
    ]
    for n_words in (8, 30, 60, 200):
        original = generate_text(rng, n_words)
        texts += [original] * 3 + [
            apply_word_edits(rng, original, rng.randint(1, 4)) for _ in range(25)
        ]
    for _ in range(15):
        texts.append(apply_word_edits(rng, texts[-1], 3))
    footer = generate_text(rng, 60)
    long_text = generate_text(rng, 60_000)
    texts += [f"{generate_text(rng, rng.randint(1, 30))} {footer}" for _ in range(30)]
    texts += [
        long_text,
        apply_word_edits(rng, long_text, 20),
        *(generate_text(rng, 100) for _ in range(10)),
    ]
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))

    actual = near_duplicate_groups(
        documents(spark, [*rows, rows[-1], rows[20]])
    ).collect()
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    roots = find_connected_components(shingle_sets, find_similar_pairs(shingle_sets))
    assert len(actual) == len(rows) + 2
    assert set(actual) == {
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in shingle_sets
    }
    assert roots[rows[13][0]] == roots[rows[14][0]] != roots[rows[15][0]]


def test_keeps_one_document_per_group(spark):
    rows = [(5, "a b c"), (2, "A B C"), (None, "a b c"), (7, None), (8, None), (9, "d")]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id or 0 for row in deduplicated) == [0, 2, 7, 8, 9]
    assert preserves_extra_columns(deduplicated)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
