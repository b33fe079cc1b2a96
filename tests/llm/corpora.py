"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.runtime import create_small_dataframe

SYLLABLES = "ba ko mi tu ren sol dä fi gu pe wan ché".split()

# Extra columns whose names collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "a",
    "id",
    "count",
    "size",
    "score",
    "label",
    "tokens",
    "words",
    "lines",
    "numbers",
    "start",
    "Finding",
    "unwanted",
    "language",
    "statistics",
    "digest",
    "owner",
    "with.dot",
)


def generate_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate `n_words` space-separated random words of one to four syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_word_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply `n_edits` random word substitutions, deletions or insertions."""
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice(
            [[generate_text(rng, 1)], [], [words[i], generate_text(rng, 1)]]
        )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame from `rows` and add `CLASHING_COLUMNS`."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    df = create_small_dataframe(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )
    return df.repartition(3).withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS}
    )


def preserves_extra_columns(rows: Iterable) -> bool:
    """Return whether the `CLASHING_COLUMNS` values are unchanged in every row."""
    return all(row[name] == "extra" for row in rows for name in CLASHING_COLUMNS)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_similar_pairs(sets: dict, threshold_pct: int = 80) -> list[tuple]:
    """Return key pairs of non-empty sets with at least `threshold_pct`% Jaccard similarity."""
    return [
        (a, b)
        for a, left in sets.items()
        for b, right in sets.items()
        if a < b
        and left
        and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
