"""Evaluate and rank all released ensembles in a single pass over the labelled compounds."""

from __future__ import annotations

import math
from statistics import fmean

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from assayfold.functions.cells import COMPARISON_DECIMALS
from assayfold.operators.metrics import METRICS, evaluate
from assayfold.operators.scoring import Ensemble
from assayfold.runtime import (
    collect_bounded,
    constant,
    get_parallelism,
    create_small_dataframe,
)
from assayfold.sources.manifests import Manifest, ModelRegistry

MAX_RELEASES = 1000

_RANKING_SCHEMA = (
    "manifest_path string, n_entries int, n_compounds bigint, claimed_score double, "
    + "".join(f"{name} double, " for name in METRICS)
    + "place int"
)


def rank_releases(
    compounds: DataFrame,
    checked_manifests: DataFrame,
    registry: ModelRegistry,
    batch_size: int,
) -> DataFrame:
    """Evaluate each valid manifest on ``compounds(smiles, pic50)`` and rank the manifests by score.

    ``claimed_score`` is the mean of a manifest's own finite fold scores. Tied scores share a
    ``place``, and NaN ranks last. The result is empty if there are no compounds.
    """
    releases = collect_bounded(
        checked_manifests.filter(F.col("status") == "ok"), MAX_RELEASES, "manifests"
    )
    release_metrics = (
        _evaluate_releases(compounds, releases, registry, batch_size)
        if releases
        else []
    )
    rank_keys = [
        -math.inf if math.isnan(row.score) else round(row.score, COMPARISON_DECIMALS)
        for row in release_metrics
    ]
    ranking = []
    for row, rank_key in zip(release_metrics, rank_keys):
        release = releases[row.release]
        scores = (entry.best_score for entry in release.folds)
        finite_scores = [
            score for score in scores if score is not None and math.isfinite(score)
        ]
        ranking.append(
            {
                "manifest_path": release.manifest_path,
                "n_entries": release.n_entries,
                "n_compounds": row.n_rows,
                "claimed_score": fmean(finite_scores) if finite_scores else None,
                "place": 1 + sum(other > rank_key for other in rank_keys),
                **row.asDict(),
            }
        )
    return create_small_dataframe(compounds.sparkSession, ranking, _RANKING_SCHEMA)


def _evaluate_releases(
    compounds: DataFrame, releases: list[Row], registry: ModelRegistry, batch_size: int
) -> list[Row]:
    """Return the metrics per ``release`` index. Models shared between releases run only once."""
    release_models = [
        [(row.max_len, entry.checkpoint) for entry in row.folds] for row in releases
    ]
    models = sorted(set().union(*release_models))
    checkpoints_by_path = registry.checkpoints({path for _, path in models})
    predictions = []
    for max_len in sorted({max_len for max_len, _ in models}):
        checkpoints = tuple(
            checkpoints_by_path[path] for length, path in models if length == max_len
        )
        ensemble = Ensemble(
            Manifest("", max_len, ()), checkpoints, batch_size=batch_size
        )
        predictions.append(ensemble.fold_predictions("smiles"))

    model_indices = constant(
        [sorted(map(models.index, members)) for members in release_models],
        "array<array<int>>",
    )
    scored = compounds.repartition(get_parallelism(compounds.sparkSession)).select(
        F.col("pic50").alias("label"), F.concat(*predictions).alias("by_model")
    )
    prediction_sum = F.aggregate(
        "members", F.lit(0.0), lambda acc, index: acc + F.get("by_model", index)
    )
    per_release = scored.select(
        "*", F.posexplode(model_indices).alias("release", "members")
    )
    per_release = per_release.withColumn(
        "prediction", prediction_sum / F.size("members")
    )
    return evaluate(per_release, ["release"]).collect()
