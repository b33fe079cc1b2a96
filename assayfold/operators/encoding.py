"""Token encoding for sequence models, with reports on truncation and out-of-vocabulary tokens."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from assayfold.functions.cells import fill_null_group
from assayfold.functions.smiles import (
    is_valid,
    extract_structure,
    token_count,
    extract_unknown_tokens,
    tokens_of,
)
from assayfold.models.inputs import PAD, SPECIAL_TOKENS, Tokenizer
from assayfold.operators.structures import extract_valid_structures
from assayfold.runtime import (
    check_broadcast_size,
    constant,
    filter_without_pushdown,
    materialize,
)

# Memory overhead per token in a task, excluding the token's text.
_BYTES_PER_TOKEN = 128


def read_vocabulary(vocab: DataFrame) -> dict[str, int]:
    """Return a mapping from ``token`` to ``token_id``, ordered by id."""
    rows = _collect_sorted_tokens(vocab.select("token_id", "token"))
    return {token: token_id for token_id, token in rows}


def learn_vocabulary(structures: DataFrame) -> dict[str, int]:
    """Build a vocabulary from valid structures: special tokens, then most frequent first."""
    tokens = structures.select(F.explode(tokens_of("structure")).alias("token"))
    counts = materialize(tokens.groupBy("token").count(), "token-counts")
    by_frequency = _collect_sorted_tokens(counts.select(-F.col("count"), "token"))
    ordered_tokens = dict.fromkeys(
        [*SPECIAL_TOKENS, *(row.token for row in by_frequency)]
    )
    return {token: token_id for token_id, token in enumerate(ordered_tokens)}


def _collect_sorted_tokens(tokens: DataFrame) -> list[Row]:
    """Collect and sort a vocabulary after checking its broadcast size, as every model holds it."""
    n_bytes = tokens.agg(F.sum(F.octet_length("token") + _BYTES_PER_TOKEN)).first()[0]
    check_broadcast_size(n_bytes or 0, "the vocabulary's tokens")
    return sorted(tokens.collect())


def with_token_ids(
    df: DataFrame, vocabulary: dict[str, int], max_len: int
) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask`` of length ``max_len`` for a valid ``structure``.

    Uses the same tokenizer as the models. Padding is added afterwards, on the JVM side.
    """
    tokenizer = Tokenizer(tuple(vocabulary), max_len)
    token_ids = np.array(list(vocabulary.values()), np.int64)

    @F.arrow_udf("array<bigint>")
    def encode_structures(structures: pa.Array) -> pa.Array:
        indices = tokenizer.sequences(structures)
        offsets = np.append(0, np.cumsum((indices >= 0).sum(axis=1)))
        return pa.ListArray.from_arrays(offsets, token_ids[indices[indices >= 0]])

    pad_id = F.lit(vocabulary[PAD]).cast("bigint")
    length = F.size("input_ids")
    return df.withColumn("input_ids", encode_structures("structure")).withColumns(
        {
            "input_ids": F.concat(
                "input_ids", F.array_repeat(pad_id, max_len - length)
            ),
            "attention_mask": F.concat(
                F.array_repeat(F.lit(1), length),
                F.array_repeat(F.lit(0), max_len - length),
            ),
        }
    )


def summarize_truncation(candidates: DataFrame, max_lens: Sequence[int]) -> DataFrame:
    """Count the truncated and padding tokens for each deck and maximum sequence length."""
    length_counts = (
        extract_valid_structures(candidates)
        .groupBy(fill_null_group("deck"), token_count("structure").alias("n_tokens"))
        .count()
        .withColumn("max_len", F.explode(constant(list(max_lens), "array<int>")))
    )
    excess = F.col("n_tokens") + 2 - F.col("max_len")
    count = F.col("count")
    return length_counts.groupBy("deck", "max_len").agg(
        F.sum(count).alias("n_rows"),
        F.max("n_tokens").alias("longest"),
        F.sum(F.when(excess > 0, count).otherwise(0)).alias("n_truncated"),
        F.sum(count * F.greatest(excess, F.lit(0))).alias("tokens_lost"),
        F.sum(count * F.greatest(-excess, F.lit(0))).alias("pad_tokens"),
    )


def count_unknown_tokens(
    candidates: DataFrame, vocabulary: dict[str, int]
) -> DataFrame:
    """Count the out-of-vocabulary (OOV) tokens in valid structures.

    Most structures have none, and are neither validated nor shuffled.
    """
    structures = candidates.withColumn("structure", extract_structure("smiles"))
    annotated = structures.withColumn(
        "tokens", extract_unknown_tokens("structure", vocabulary)
    )
    oov_rows = filter_without_pushdown(
        annotated, (F.size("tokens") > 0) & is_valid(F.col("structure"))
    )
    occurrences = F.size("tokens") - F.size(F.array_remove("tokens", F.col("token")))
    return (
        oov_rows.withColumn("token", F.explode(F.array_distinct("tokens")))
        .groupBy("token")
        .agg(
            F.sum(occurrences).alias("n_occurrences"),
            F.count("*").alias("n_candidates"),
            F.count_distinct("structure").alias("n_structures"),
            F.min("cand_id").alias("first_cand_id"),
        )
    )
