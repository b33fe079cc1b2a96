"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's emission score for each language is the sum of the weights of its character n-grams,
affixes and whole-word hash. Learned transition weights model dependencies between adjacent words.
The forward-backward algorithm gives per-word language probabilities, even for code-switched text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.llm.documents import get_column_type, unique_column_name
from assayfold.llm.fitting import (
    Adam,
    SampleLimits,
    scatter_add_columns,
    draw_training_sample,
)
from assayfold.llm.words import (
    Windows,
    Words,
    iter_chunks,
    split_lowercase_words,
    lengths_to_offsets,
    ranges,
    iter_slices,
)
from assayfold.runtime import BoundedBroadcast, filter_without_pushdown

UNDETERMINED = "und"

# Longer texts are split into consecutive sequences of this many words for labelling.
SEQUENCE_WORDS = 128

_FEATURE_BITS = 17
_SEQUENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF: its language labels and its ``features`` and ``transitions`` weights."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    def marginals(
        self, words: Words, doc_offsets: np.ndarray
    ) -> Iterator[tuple[Windows, np.ndarray]]:
        """Yield batches of sequences with their marginals, shaped (step, language, sequence)."""
        sequences = Windows.covering(doc_offsets, SEQUENCE_WORDS, SEQUENCE_WORDS)
        for batch_words, batch in (
            sequences.batches(words, _SEQUENCE_BATCH_SIZE) if self.languages else ()
        ):
            word_indices, mask = batch.grid()
            emissions = (
                _HashedFeatures(batch_words)
                .scores(self.weights["features"])[:, word_indices]
                .swapaxes(0, 1)
            )
            yield batch, forward_backward(emissions, mask, self.weights["transitions"])[
                0
            ]


def fit_language_model(
    docs: DataFrame, limits: SampleLimits = SampleLimits(), steps: int = 120
) -> LanguageModel:
    """Fit the CRF on a bounded sample of documents with an id, a ``lang`` and at least one letter.

    Labels are document-level, so code-switched sequences with word-level labels are synthesised by
    concatenating short spans from different documents. If no document qualifies, the model has no
    languages.
    """
    labels = docs.select("doc_id", F.col("lang").alias("label"))
    sample = draw_training_sample(docs, labels, limits).toArrow().sort_by("doc_id")
    words, doc_offsets = split_lowercase_words(sample["text"], np.strings.isalpha)
    nonempty_docs = np.flatnonzero(np.diff(doc_offsets))
    languages, labels = np.unique(
        sample["label"].to_numpy()[nonempty_docs], return_inverse=True
    )
    weights = {
        "features": np.zeros((len(languages), 2**_FEATURE_BITS), np.float32),
        "transitions": np.zeros((len(languages), len(languages)), np.float32),
    }
    optimizer = Adam(weights, {"features": 0.02, "transitions": 0.03})
    rng = np.random.default_rng(limits.seed)
    for _ in range(steps if len(languages) > 1 else 0):
        word_indices, doc_indices = _sample_code_switched_sequences(
            doc_offsets[nonempty_docs], np.diff(doc_offsets)[nonempty_docs], rng
        )
        optimizer.descend(
            gradients(weights, words.take(word_indices.ravel()), labels[doc_indices])
        )
    return LanguageModel(languages.tolist(), weights)


def with_language(
    docs: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct column with the dominant ``lang`` and its expected share of words as ``score``.

    Every word is scored, and ties are broken by language sort order. The result is ``und`` with
    score 0 if the text is null or has no letters, or if the model has no languages. Each row is
    classified from its own text, so no shuffle is needed.
    """
    broadcast_model = BoundedBroadcast(model, "the language model's weights")

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify_language(texts: pa.Array) -> pa.Array:
        languages = pa.array([UNDETERMINED, *broadcast_model.value.languages])
        totals = np.zeros((len(texts), len(languages)))
        for row_slice in iter_slices(texts):
            words, doc_offsets = split_lowercase_words(
                texts[row_slice], np.strings.isalpha
            )
            for sequences, probabilities in broadcast_model.value.marginals(
                words, doc_offsets
            ):
                np.add.at(
                    totals[row_slice, 1:],
                    sequences.text,
                    probabilities.sum(axis=0, dtype=float).T,
                )
        predictions = totals.argmax(axis=1)
        scores = totals.max(axis=1) / totals.sum(axis=1).clip(1e-9)
        return pa.StructArray.from_arrays(
            [languages.take(predictions), scores], ["lang", "score"]
        )

    return docs.withColumn(output_col, identify_language("text"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose detected language is in ``languages`` and scores at least ``min_score``.

    ``languages`` defaults to all languages in the model. A null ``lang`` is filled with the
    detected language.
    """
    temp_col = unique_column_name(docs, "language")
    detected = F.col(temp_col)
    is_allowed = detected["lang"].isin(
        model.languages if languages is None else languages
    )
    filtered = filter_without_pushdown(
        with_language(docs, model, temp_col),
        is_allowed & (detected["score"] >= min_score),
    )
    return filtered.withColumn("lang", F.coalesce("lang", detected["lang"])).drop(
        temp_col
    )


def language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``first_word``, ``n_words`` and ``lang`` for each single-language span.

    Words are runs of letters, indexed from 0. Texts classified as ``und`` have no spans.
    """
    broadcast_model = BoundedBroadcast(model, "the language model's weights")

    def extract_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, doc_offsets = split_lowercase_words(
                chunk["text"], np.strings.isalpha
            )
            batch_predictions = [
                probabilities.argmax(axis=1).T[sequences.grid()[1].T]
                for sequences, probabilities in broadcast_model.value.marginals(
                    words, doc_offsets
                )
            ]
            if batch_predictions:
                predictions = np.concatenate(batch_predictions)
                span_offsets = np.union1d(
                    doc_offsets, np.flatnonzero(np.diff(predictions)) + 1
                )
                doc_indices = (
                    np.searchsorted(doc_offsets, span_offsets[:-1], "right") - 1
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(doc_indices),
                        "first_word": span_offsets[:-1] - doc_offsets[doc_indices],
                        "n_words": np.diff(span_offsets),
                        "lang": pa.array(broadcast_model.value.languages).take(
                            predictions[span_offsets[:-1]]
                        ),
                    }
                )

    schema = f"doc_id {get_column_type(docs, 'doc_id')}, first_word long, n_words long, lang string"
    return docs.select("doc_id", "text").mapInArrow(extract_spans, schema)


def forward_backward(
    emissions: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each step and the expected transition counts.

    ``emissions`` has shape (step, label, sequence). ``mask`` is false for trailing padding, which
    gets probability 0. Messages are rescaled at every step for numerical stability at any length.
    """
    emissions = np.ascontiguousarray(emissions)
    factors = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    transition_factors = np.exp(transitions)
    forward = np.empty_like(factors)
    scales = np.empty_like(factors[:, 0])
    for step, factor in enumerate(factors):
        message = (
            factor * (transition_factors.T @ forward[step - 1]) if step else factor
        )
        scales[step] = message.sum(axis=0)
        forward[step] = message / scales[step]
    backward = np.ones_like(factors)
    expected_counts = np.zeros_like(transition_factors)
    for step in range(len(factors) - 1, 0, -1):
        backward_message = factors[step] * backward[step] * (mask[step] / scales[step])
        backward[step - 1] = transition_factors @ backward_message + ~mask[step]
        expected_counts += forward[step - 1] @ backward_message.T
    return forward * backward * mask[:, None], expected_counts * transition_factors


def gradients(
    weights: dict[str, np.ndarray], words: Words, labels: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the gradients of the mean negative log-likelihood per word.

    ``words`` and ``labels`` are ordered by step, then by sequence.
    """
    features = _HashedFeatures(words)
    n_labels = len(weights["transitions"])
    emissions = (
        features.scores(weights["features"])
        .reshape(n_labels, *labels.shape)
        .swapaxes(0, 1)
    )
    marginals, transition_grad = forward_backward(
        emissions, labels >= 0, weights["transitions"]
    )
    emission_grad = marginals.swapaxes(0, 1) - (
        labels == np.arange(n_labels)[:, None, None]
    )
    np.subtract.at(transition_grad, (labels[:-1], labels[1:]), 1)
    return {
        "features": features.gradient(
            emission_grad.reshape(n_labels, -1) / labels.size
        ),
        "transitions": transition_grad / labels.size,
    }


class _HashedFeatures:
    """Hashed features: 1- to 3-grams, prefixes and suffixes of 3 and 4 letters, and whole words."""

    def __init__(self, words: Words) -> None:
        ngrams = words.ngrams(5)
        shift = 32 - _FEATURE_BITS
        word_starts = words.offsets[:-1]
        word_ends = words.offsets[1:] - 1
        prefixes = [
            ngrams[n][np.minimum(word_starts + n - 1, word_ends)] >> shift
            for n in (3, 4)
        ]
        suffixes = [ngrams[n][word_ends] >> shift for n in (3, 4)]
        word_hashes = words.hashes() >> (64 - _FEATURE_BITS)
        self._words = words
        self._of_chars = [(ngram >> shift).astype(np.intp) for ngram in ngrams[:3]]
        self._of_words = [
            ids.astype(np.intp) for ids in (*prefixes, *suffixes, word_hashes)
        ]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights into emission scores of shape (language, word)."""
        return np.stack(
            [
                self._words.sums(sum(map(row.take, self._of_chars)))
                + sum(map(row.take, self._of_words))
                for row in weights
            ]
        )

    def gradient(self, word_grad: np.ndarray) -> np.ndarray:
        """Backpropagate a gradient through :meth:`scores` to the feature weights."""
        char_grad = np.repeat(word_grad, np.diff(self._words.offsets), axis=1)
        values = np.hstack(
            [char_grad] * len(self._of_chars) + [word_grad] * len(self._of_words)
        )
        feature_ids = np.concatenate(self._of_chars + self._of_words)
        return scatter_add_columns(values, feature_ids, 2**_FEATURE_BITS)


def _sample_code_switched_sequences(
    doc_starts: np.ndarray,
    doc_lengths: np.ndarray,
    rng: np.random.Generator,
    shape: tuple = (128, 32),
) -> tuple[np.ndarray, np.ndarray]:
    """Sample spans of about 12 words; return word and document indices, shaped (step, sequence)."""
    n_words = shape[0] * shape[1]
    doc_indices = rng.integers(len(doc_starts), size=n_words)
    span_lengths = np.minimum(rng.geometric(1 / 12, n_words), doc_lengths[doc_indices])
    n_spans = np.searchsorted(lengths_to_offsets(span_lengths), n_words)
    doc_indices = doc_indices[:n_spans]
    span_lengths = span_lengths[:n_spans]
    word_indices = ranges(
        doc_starts[doc_indices]
        + rng.integers(doc_lengths[doc_indices] - span_lengths + 1),
        span_lengths,
    )
    return (
        word_indices[:n_words].reshape(shape).T,
        np.repeat(doc_indices, span_lengths)[:n_words].reshape(shape).T,
    )
