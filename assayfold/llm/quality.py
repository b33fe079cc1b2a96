"""An interpretable quality classifier: a small set of weighted rules over text statistics.

Following RuleFit (Friedman and Popescu, 2008), shallow boosted trees generate one candidate rule
per root-to-node path, and lasso logistic regression selects among them. Statistics and rules are
Spark column expressions, so scoring needs neither a Python UDF nor a shuffle.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.llm.documents import WORD_PATTERN, unique_column_name
from assayfold.llm.fitting import SampleLimits, sigmoid, draw_training_sample

Statistics = Mapping[str, np.ndarray]

# Only statistics are collected, so the sample can cover much more text than for other models.
QUALITY_SAMPLE = SampleLimits(max_docs=10_000, max_bytes=2**30)

_TREE_DEPTH = 3
_MIN_LEAF_ROWS = 2


class Condition(NamedTuple):
    """A threshold test on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    threshold: float
    above: bool

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule, statistics: Statistics | Column) -> np.ndarray | Column:
    """Evaluate a rule on named arrays, or build its predicate for a struct column."""
    predicates = [
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, threshold, above in rule
    ]
    return functools.reduce(operator.and_, predicates)


@dataclass(frozen=True)
class RuleEnsemble:
    """Model the log-odds of good quality as an intercept plus the weights of all matching rules."""

    intercept: float
    rules: dict[Rule, float]

    def __str__(self) -> str:
        lines = [
            f"{w:+.2f} if {' and '.join(map(str, rule))}"
            for rule, w in self.rules.items()
        ]
        return "\n".join([f"{self.intercept:+.2f}", *lines])

    def probability(self, statistics: Column) -> Column:
        """Build the predicted probability expression for a struct column of statistics."""
        terms = [
            holds(rule, statistics).cast("int") * w for rule, w in self.rules.items()
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = QUALITY_SAMPLE,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit on a bounded sample of ``labels(doc_id, label)``, where 1 is good and 0 is bad.

    A larger ``penalty`` selects fewer rules. Null labels and texts are excluded from training, and
    with no labelled text every score is 0.5.
    """
    sample = with_statistics(draw_training_sample(docs, labels, limits), "statistics")
    table = (
        sample.select("doc_id", "label", "weight", "statistics.*")
        .toArrow()
        .sort_by("doc_id")
    )
    columns = {
        name: table[name].to_numpy().astype(float) for name in table.column_names[1:]
    }
    sample_labels = columns.pop("label")
    sample_weights = columns.pop("weight")
    return fit_rules(
        columns,
        sample_labels,
        sample_weights,
        penalty,
        np.random.default_rng(limits.seed),
    )


def with_quality(
    docs: DataFrame, model: RuleEnsemble, output_col: str = "quality"
) -> DataFrame:
    """Add the probability that each row's full text is good; null is scored as empty text."""
    statistics_col = unique_column_name(docs, f"{output_col.lower()}_statistics")
    score = model.probability(F.col(statistics_col))
    return (
        with_statistics(docs, statistics_col)
        .withColumn(output_col, score)
        .drop(statistics_col)
    )


def with_statistics(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a struct of language-neutral ``text`` statistics; ratios with a zero denominator are 0."""
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = F.col(output_col)
    words = parts["words"]
    lines = parts["lines"]
    n_chars = parts["n_chars"]
    n_words, n_lines = F.size(words), F.size(lines)

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return numerator / F.greatest(denominator, F.lit(1))

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    statistics = {
        "words": n_words,
        "chars_per_word": safe_divide(n_chars, n_words),
        "words_per_line": safe_divide(n_words, n_lines),
        "distinct_word_share": safe_divide(F.size(F.array_distinct(words)), n_words),
        "vocabulary_growth": F.log1p(F.size(F.array_distinct(words)))
        / F.log(n_words + 2),
        "distinct_line_share": safe_divide(F.size(F.array_distinct(lines)), n_lines),
        "upper_case_share": safe_divide(count_matches(r"\p{Lu}"), n_chars),
        "digit_share": safe_divide(count_matches(r"\d"), n_chars),
        "symbols_per_word": safe_divide(
            count_matches(r"[!#$%&*+<=>@^_`{|}~]"), n_words
        ),
        "stops_per_word": safe_divide(count_matches(r"[.,;:?]"), n_words),
    }
    split_text = F.struct(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0).alias("words"),
        F.array_remove(F.split(text, "\n"), "").alias("lines"),
        F.length(text).alias("n_chars"),
    )
    # Exploding a single-element array stops Spark from re-splitting the text for each statistic.
    return docs.withColumn(output_col, F.explode(F.array(split_text))).withColumn(
        output_col, F.struct(*(value.alias(key) for key, value in statistics.items()))
    )


def fit_rules(
    statistics: Statistics,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    rng: np.random.Generator,
    n_trees: int = 40,
) -> RuleEnsemble:
    """Generate rules with boosted trees and fit their weights by lasso logistic regression."""
    candidates: dict[bytes, Rule] = {}
    if len(set(labels)) > 1:
        for rule in sorted(
            _iter_boosted_tree_paths(statistics, labels, n_trees, rng), key=len
        ):
            candidates.setdefault(np.packbits(holds(rule, statistics)).tobytes(), rule)
    if not candidates:
        return RuleEnsemble(
            float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))), {}
        )

    # Deduplicate rows with the same rule matches and label, summing their weights.
    rows = np.column_stack(
        [*(holds(rule, statistics) for rule in candidates.values()), labels > 0]
    )
    _, unique_idx, inverse_idx = np.unique(
        np.packbits(rows, axis=1), axis=0, return_index=True, return_inverse=True
    )
    row_weights = np.bincount(inverse_idx, sample_weights) / sample_weights.sum()
    intercept, coefs = lasso_logistic(
        rows[unique_idx, :-1], rows[unique_idx, -1], row_weights, penalty
    )
    return RuleEnsemble(
        intercept, {r: float(w) for r, w in zip(candidates.values(), coefs) if w}
    )


def lasso_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalty: float,
    n_iter: int = 60,
) -> tuple[float, np.ndarray]:
    """Minimise the weighted log loss plus an L1 penalty by coordinate descent.

    Features must be binary. Return the unpenalised intercept and the coefficients.
    """
    supports = [np.arange(len(labels)), *map(np.flatnonzero, features.T)]
    coefs = np.zeros(len(supports))
    logits = np.zeros(len(labels))
    for _ in range(n_iter):
        abs_gradients = np.abs((sample_weights * (sigmoid(logits) - labels)) @ features)
        best_inactive = 1 + np.argmax(np.where(coefs[1:] == 0, abs_gradients, -1))
        for j in sorted({0, best_inactive, *np.flatnonzero(coefs)}) * 5:
            rows = supports[j]
            probs = sigmoid(logits[rows])
            gradient = sample_weights[rows] @ (probs - labels[rows])
            hessian = sample_weights[rows] @ (probs * (1 - probs)) + 1e-9
            unpenalised = coefs[j] - gradient / hessian
            thresholded = np.sign(unpenalised) * max(
                abs(unpenalised) - penalty * (j > 0) / hessian, 0
            )
            step = np.clip(thresholded - coefs[j], -1, 1)
            coefs[j] += step
            logits[rows] += step
    return float(coefs[0]), coefs[1:]


def _iter_boosted_tree_paths(
    statistics: Statistics, labels: np.ndarray, n_trees: int, rng: np.random.Generator
) -> Iterator[Rule]:
    """Yield the path to every non-root node, subsampling rows and features for each tree."""
    logits = np.zeros(len(labels))
    for _ in range(n_trees):
        residuals = labels - sigmoid(logits)
        names = rng.permutation(list(statistics))[: (len(statistics) + 2) // 2].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [
            ((), np.flatnonzero(rng.random(len(labels)) < 0.8))
        ]
        for path, rows in nodes:
            splits = [
                (*_find_best_split(statistics[n][rows], residuals[rows]), n)
                for n in names
            ]
            gain, threshold, name = max(splits)
            if len(path) < _TREE_DEPTH and gain > 1e-9:
                for above in (False, True):
                    child = (*path, Condition(name, threshold, above))
                    nodes.append(
                        (child, rows[(statistics[name][rows] > threshold) == above])
                    )
                    yield child
            elif path:
                logits[holds(path, statistics)] += residuals[rows].mean()


def _find_best_split(values: np.ndarray, residuals: np.ndarray) -> tuple[float, float]:
    """Return the gain (reduction in squared error) and threshold of the best split."""
    n_left = np.arange(_MIN_LEAF_ROWS, len(values) - _MIN_LEAF_ROWS + 1)
    if not len(n_left):
        return 0.0, 0.0
    order = np.argsort(values)
    values = values[order]
    sums = np.cumsum(residuals[order] - residuals.mean())
    gains = sums[n_left - 1] ** 2 * len(values) / (n_left * (len(values) - n_left))
    gains[values[n_left - 1] == values[n_left]] = 0
    best = n_left[gains.argmax()]
    return float(gains.max()), float(values[best - 1] + values[best]) / 2
