"""Mix sources to target weights using balanced sampling (the cube method).

A source with a sampling rate of 1.4 gets one copy of each document, and a second with probability
0.4. The flight phase (Deville and Tillé, 2004) runs a random walk on these inclusion probabilities
that preserves the expected word and document counts, until nearly all are 0 or 1. Blocks of a
source are processed in parallel, their undecided documents are merged for the next round, and the
landing phase rounds the last few to the best-balanced combination.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayfold.llm.documents import WORD_PATTERN, join_document_results
from assayfold.llm.scratch import ScratchDirectory
from assayfold.runtime import collect_bounded, materialize, create_small_dataframe

Source = str | None

# Source weights are set manually or by a function, and the targets are broadcast to every task.
MAX_SOURCES = 100_000

# Maximum undecided documents after the flight phase; the landing phase tries every combination.
LANDING_DOCS = 12


@dataclass(frozen=True)
class Mixture:
    """Configuration for a data mixture.

    ``weights`` gives each source's relative share of the words; unlisted sources are excluded. It
    may also be a function of the observed sources, sorted in code-point order with null last. The
    mixture has ``scale`` times the corpus word count and at most ``max_copies`` copies of any
    document. ``block_docs`` is the approximate number of documents per flight-phase block.
    """

    weights: Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]
    scale: float = 1.0
    max_copies: int = 3
    seed: int = 0
    block_docs: int = 1024


def draw_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Sample the number of copies of each document in ``docs(doc_id, text, source)``.

    The result has ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, ``copies``, and ``taken`` (total words across copies). It is deterministic for given
    rows and seed, regardless of row order or partitioning.

    Null text counts as zero words, and null is a valid source or id. Rows with the same id and
    source are sampled as a single document with their combined size.
    """
    spark = docs.sparkSession
    word_count = F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
    with ScratchDirectory(spark, "mixing") as scratch:
        doc_sizes = scratch.table(
            docs.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
        )
        plan = _plan(doc_sizes, mixture)
        sources = F.broadcast(
            create_small_dataframe(
                spark,
                plan,
                "name string, source_size long, target double, n_blocks long",
            )
        )
        rate = F.zeroifnull(F.try_divide("target", "source_size"))
        doc_hash = F.xxhash64("doc_id", "source", F.lit(mixture.seed))
        units = doc_sizes.join(
            sources, F.col("source").eqNullSafe(F.col("name"))
        ).select(
            *doc_sizes.columns,
            "source_size",
            "target",
            F.floor(rate).alias("certain"),
            (rate - F.floor(rate)).alias("chance"),
            doc_hash.alias("lot"),
            F.pmod(doc_hash, "n_blocks").alias("block"),
        )
        n_blocks = max((source["n_blocks"] for source in plan), default=1)
        copies = F.col("certain") + F.col("chance").cast("long")
        sampled = _draw_balanced_sample(
            units, n_blocks, mixture.block_docs, scratch
        ).select(
            *doc_sizes.columns,
            "source_size",
            "target",
            copies.alias("copies"),
            (copies * F.col("size")).alias("taken"),
        )
        return materialize(sampled, "mixture")


def mix_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Replicate each row by its :func:`draw_copies` count, adding a 1-based ``copy`` number."""
    sampled = draw_copies(docs, mixture).filter(F.col("copies") > 0)
    numbered = join_document_results(
        docs,
        sampled.select("doc_id", "source", "copies"),
        lambda result: {"copy": F.sequence(F.lit(1), result["copies"])},
        keys=("doc_id", "source"),
    )
    return numbered.withColumn("copy", F.explode("copy"))


def allocate_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, float], budget: float
) -> dict[Source, float]:
    """Allocate ``budget`` by weight, redistributing any excess over a cap to the other sources."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    targets = dict.fromkeys(caps, 0.0)
    sorted_sources = sorted(
        filter(weights.get, caps), key=lambda name: caps[name] / weights[name]
    )
    remaining_weights = np.cumsum([weights[name] for name in reversed(sorted_sources)])[
        ::-1
    ]
    for name, remaining_weight in zip(sorted_sources, remaining_weights):
        targets[name] = float(
            min(caps[name], budget * weights[name] / remaining_weight)
        )
        budget -= targets[name]
    return targets


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most ``LANDING_DOCS`` remain fractional.

    The word total, the document total and each probability's expectation are preserved. The two
    balancing constraints leave one degree of freedom per triple of documents. All triples are
    updated at once, each until one of its probabilities reaches 0 or 1.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > LANDING_DOCS:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_DOCS)
        triples = rng.permutation(undecided)[: 3 * n_triples].reshape(-1, 3)
        direction = np.cross(sizes[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        current = probs[triples]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            rng.random(n_triples) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        probs[triples] = np.where(
            np.abs(updated - updated.round()) < 1e-9, updated.round(), updated
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities to minimise word count error, then document count error."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))
    candidates = (
        np.arange(2 ** len(undecided))[:, None] >> np.arange(len(undecided))
    ) & 1
    errors = candidates - probs[undecided]
    best = np.lexsort(
        (np.abs(errors.sum(axis=1)), np.abs(errors @ sizes[undecided]).round())
    )[0]
    rounded = probs.copy()
    rounded[undecided] = candidates[best]
    return rounded


def _plan(doc_sizes: DataFrame, mixture: Mixture) -> list[dict]:
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("docs")
    )
    rows = collect_bounded(totals, MAX_SOURCES, "sources")
    rows.sort(key=lambda row: (row.source is None, row.source))
    weights = mixture.weights
    targets = allocate_capped_targets(
        weights([row.source for row in rows]) if callable(weights) else weights,
        {row.source: mixture.max_copies * row.words for row in rows},
        mixture.scale * sum(row.words for row in rows),
    )
    return [
        {
            "name": row.source,
            "source_size": row.words,
            "target": targets[row.source],
            "n_blocks": math.ceil(row.docs / mixture.block_docs),
        }
        for row in rows
    ]


def _draw_balanced_sample(
    units: DataFrame, n_blocks: int, block_docs: int, scratch: ScratchDirectory
) -> DataFrame:
    """Resolve every ``chance`` to 0 or 1, assuming at most ``n_blocks`` blocks per source."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("lot", "ascending"), ("doc_id", "ascending")])
        sizes = block["size"].to_numpy().astype(float)
        rng = np.random.default_rng([block["lot"][0].as_py() % 2**64, n_blocks])
        probs = run_flight_phase(block["chance"].to_numpy(), sizes, rng)
        probs = run_landing_phase(probs, sizes) if n_blocks == 1 else probs
        return block.set_column(block.column_names.index("chance"), "chance", [probs])

    sampled = units.groupBy("source", "block").applyInArrow(sample_block, units.schema)
    if n_blocks == 1:
        return sampled
    sampled = scratch.table(sampled)
    is_decided = F.col("chance").isin(0.0, 1.0)
    fan_in = max(block_docs // LANDING_DOCS, 2)
    merged = sampled.filter(~is_decided).withColumn(
        "block", F.floor(F.col("block") / fan_in)
    )
    remainder = _draw_balanced_sample(
        merged, math.ceil(n_blocks / fan_in), block_docs, scratch
    )
    return sampled.filter(is_decided).unionByName(remainder)
