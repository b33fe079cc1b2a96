"""Toxicity scoring with a small recurrent network, trained and applied in NumPy.

Each word's features are its embedding, the sum of its character n-gram embeddings, and its score
from a learned lexicon of toxic words and stems. A bidirectional GRU with attention pooling scores
overlapping windows of words. A text's score is the maximum over its windows, so that a long clean
text cannot dilute a toxic passage.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.llm import recurrent
from assayfold.llm.fitting import (
    Adam,
    SampleLimits,
    scatter_add_columns,
    sigmoid,
    draw_training_sample,
)
from assayfold.llm.words import (
    Windows,
    Words,
    split_lowercase_words,
    iter_slices,
    sorted_unique,
)
from assayfold.runtime import BoundedBroadcast

WINDOW_WORDS = 32
WINDOW_STRIDE = 24

_EMBEDDING_DIM = 4
_HIDDEN_SIZE = 8
_NGRAM_CHARS = 4
_TABLE_BITS = 15
_WINDOW_BATCH_SIZE = 512
_WINDOWS_PER_STRATUM = 24

# Background probability that a text is toxic independently of any lexicon entry.
_TOXICITY_BASE_RATE = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of words and prefixes, and the probability that each makes a text toxic."""

    hashes: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(
        cls, stem_sets: list[np.ndarray], labels: np.ndarray, sample_weight: np.ndarray
    ) -> Lexicon:
        """Fit a noisy-OR model by expectation-maximisation on stems in two or more toxic texts.

        Responsibility for each toxic text is split among its stems by their current probabilities,
        so stems that merely co-occur with toxic ones converge to zero.
        """
        empty = np.empty(0, np.uint64)
        hashes, counts = np.unique(
            np.hstack([empty, *compress(stem_sets, labels)]), return_counts=True
        )
        if not len(hashes := hashes[counts > 1]):
            return cls(empty, np.empty(0, np.float32))
        weighted_counts = np.full(len(hashes), 2.0)
        toxic_indices = []
        for stems, is_toxic, weight in zip(
            stem_sets, labels, sample_weight / sample_weight[labels].mean()
        ):
            indices = np.searchsorted(hashes, stems, "right") - 1
            indices = indices[hashes[indices] == stems]
            weighted_counts[indices] += weight
            if is_toxic:
                toxic_indices.append(indices)
        text_ids = np.repeat(
            np.arange(len(toxic_indices)), [len(indices) for indices in toxic_indices]
        )
        stem_ids = np.hstack(toxic_indices)
        probs = np.full(len(hashes), 0.01)
        for _ in range(30):
            text_probs = -np.expm1(
                np.bincount(text_ids, np.log1p(-probs)[stem_ids]) - _TOXICITY_BASE_RATE
            )
            probs = (
                probs
                * np.bincount(stem_ids, 1 / text_probs[text_ids], len(hashes))
                / weighted_counts
            )
        return cls(hashes[probs > 0.05], probs[probs > 0.05].astype(np.float32))

    def suspicion(self, words: Words, stems: np.ndarray) -> np.ndarray:
        """Sum the lexicon probabilities of each word's ``stems`` (its prefix hashes)."""
        prefilter = np.zeros(2**16, bool)
        prefilter[self.hashes >> 48] = True
        candidates = np.flatnonzero(prefilter.take((stems >> 48).view(np.int64)))
        entry_indices = np.searchsorted(self.hashes, stems[candidates], "right") - 1
        word_indices = np.searchsorted(words.offsets, candidates, "right") - 1
        probs = self.chances[entry_indices] * (
            self.hashes[entry_indices] == stems[candidates]
        )
        return np.bincount(word_indices, probs, len(words)).astype(np.float32)


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon and the network weights, including the word and n-gram embedding tables."""

    lexicon: Lexicon
    weights: recurrent.Weights

    def window_logits(self, words: Words, windows: Windows) -> np.ndarray:
        """Return the log-odds that each window is toxic."""
        logits = [np.empty(0)]
        for batch_words, batch in windows.batches(words, _WINDOW_BATCH_SIZE):
            indices, mask = batch.grid()
            inputs = self._inputs(batch_words)[0].take(indices, axis=1)
            logits.append(
                recurrent.forward(self.weights, inputs.swapaxes(0, 1), mask).logits
            )
        return np.concatenate(logits)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum window probability, or 0 if it has no words."""
        words, text_offsets = split_lowercase_words(texts, np.strings.isalnum)
        windows = Windows.covering(text_offsets, WINDOW_WORDS, WINDOW_STRIDE)
        max_scores = np.zeros(len(texts))
        np.maximum.at(
            max_scores, windows.text, sigmoid(self.window_logits(words, windows))
        )
        return max_scores

    def gradients(
        self, words: Words, windows: Windows, labels: np.ndarray
    ) -> recurrent.Weights:
        """Return the gradients of the mean log loss over the windows."""
        indices, mask = windows.grid()
        batch_words = words.take(indices.ravel())
        features, word_ids, ngram_ids = self._inputs(batch_words)
        inputs = features.reshape(-1, *indices.shape).swapaxes(0, 1)
        activations = recurrent.forward(self.weights, inputs, mask, training=True)
        d_logits = (sigmoid(activations.logits) - labels) / len(labels)
        gradients, d_inputs = recurrent.backward(self.weights, activations, d_logits)
        d_words, d_ngram_sums = (
            d_inputs[:, 1:].swapaxes(0, 1).reshape(2, _EMBEDDING_DIM, -1)
        )
        d_ngrams = np.repeat(d_ngram_sums, np.diff(batch_words.offsets), axis=1)
        return gradients | {
            "words": scatter_add_columns(d_words, word_ids, 2**_TABLE_BITS),
            "grams": scatter_add_columns(d_ngrams, ngram_ids, 2**_TABLE_BITS),
        }

    def _inputs(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ``(feature, word)`` input matrix and its word and n-gram embedding ids."""
        stems = words.prefix_hashes()
        word_ids = (stems[words.offsets[1:] - 1] >> (64 - _TABLE_BITS)).astype(np.intp)
        ngram_ids = (words.ngrams(_NGRAM_CHARS)[-1] >> (32 - _TABLE_BITS)).astype(
            np.intp
        )
        features = [
            8 * self.lexicon.suspicion(words, stems),
            self.weights["words"].take(word_ids, axis=1),
            *(words.sums(row.take(ngram_ids)) for row in self.weights["grams"]),
        ]
        return np.vstack(features), word_ids, ngram_ids


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    steps: int = 200,
) -> ToxicityModel:
    """Fit on a bounded sample of ``labels(doc_id, label)``, where 1 is toxic and 0 is clean.

    Null labels and texts without words are ignored. If no training data remains, every text with
    words scores 0.5.
    """
    sample = draw_training_sample(docs, labels, limits).toArrow().sort_by("doc_id")
    return fit_network(sample, np.random.default_rng(limits.seed), steps)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, output_col: str = "toxicity"
) -> DataFrame:
    """Add a toxicity probability column, computed over all windows of each text without a shuffle.

    Words are lowercased alphanumeric runs. Null texts and texts without words score 0.
    """
    broadcast_model = BoundedBroadcast(model, "the toxicity model's weights")

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for rows in iter_slices(texts):
            scores[rows] = broadcast_model.value.scores(texts[rows])
        return pa.array(scores)

    return docs.withColumn(output_col, score("text"))


def fit_network(
    sample: pa.Table, rng: np.random.Generator, steps: int
) -> ToxicityModel:
    """Train on a table of ``text``, ``label`` and ``weight`` for ``steps`` batches of windows.

    Labels apply to whole texts, so a toxic text's windows are sampled by lexicon score. Lexicon
    features are cross-fitted: each of two folds uses a lexicon fitted on the other, so the network
    learns how reliable the lexicon is on unseen texts.
    """
    distinct = sample.group_by(
        ["text", "label", "weight"], use_threads=False
    ).aggregate([])
    labels = distinct["label"].to_numpy() > 0
    sample_weight = distinct["weight"].to_numpy()
    words, text_offsets = split_lowercase_words(distinct["text"], np.strings.isalnum)
    stem_sets = [
        sorted_unique(words.between(*span).prefix_hashes())
        for span in pairwise(text_offsets)
    ]
    lexicons = [
        Lexicon.fit(stem_sets[i::2], labels[i::2], sample_weight[i::2]) for i in (1, 0)
    ]

    windows = Windows.covering(text_offsets, WINDOW_WORDS, WINDOW_STRIDE)
    batches = []
    for fold, lexicon in enumerate(lexicons):
        if len(fold_windows := windows[windows.text % 2 == fold]):
            lexicon_scores = np.hstack(
                [
                    lexicon.suspicion(chunk, chunk.prefix_hashes())[
                        batch.grid()[0]
                    ].max(axis=0)
                    for chunk, batch in fold_windows.batches(words, _WINDOW_BATCH_SIZE)
                ],
                dtype=float,
            )
            sampled = _sample_windows(
                fold_windows, labels[fold_windows.text], lexicon_scores, steps // 2, rng
            )
            batches += [(lexicon, fold_windows[indices]) for indices in sampled]

    weights = recurrent.init_weights(1 + 2 * _EMBEDDING_DIM, _HIDDEN_SIZE, rng)
    learning_rates = dict.fromkeys(weights, 0.02)
    for table in ("words", "grams"):
        weights[table] = np.zeros((_EMBEDDING_DIM, 2**_TABLE_BITS), np.float32)
        # A higher learning rate makes the embeddings overfit rare words in a small sample.
        learning_rates[table] = 1e-4
    optimizer = Adam(weights, learning_rates)
    for lexicon, batch in (batches[i] for i in rng.permutation(len(batches))):
        model = ToxicityModel(lexicon, weights)
        optimizer.descend(model.gradients(words, batch, labels[batch.text]))
    return ToxicityModel(Lexicon.fit(stem_sets, labels, sample_weight), weights)


def _sample_windows(
    windows: Windows,
    is_toxic: np.ndarray,
    scores: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample equal numbers of toxic, hard negative and random negative window indices per step."""
    is_top = np.zeros(len(windows), bool)
    is_top[
        np.lexsort((-scores, windows.text))[
            np.unique(windows.text, return_index=True)[1]
        ]
    ] = True
    strata = [is_toxic * (scores + 1e-6) ** 2, ~is_toxic & is_top, ~is_toxic]
    shape = steps, _WINDOWS_PER_STRATUM
    return np.hstack(
        [rng.choice(len(windows), shape, p=p / p.sum()) for p in strata if p.any()]
    )
