"""Batch inference on structures with the fold models of a released ensemble."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayfold.functions.cells import fill_null_group
from assayfold.functions.smiles import extract_structure
from assayfold.functions.units import to_ic50_nm
from assayfold.models.base import Predictor
from assayfold.models.inputs import InputBatch, list_array
from assayfold.models.loading import load_model
from assayfold.operators.joins import skew_safe_join
from assayfold.operators.structures import (
    compound_key,
    filter_valid,
    map_distinct,
    extract_valid_structures,
    with_structure,
)
from assayfold.runtime import BoundedBroadcast, materialize, get_parallelism
from assayfold.sources.manifests import (
    Checkpoint,
    Manifest,
    ModelRegistry,
    load_release,
)

ModelLoader = Callable[[Checkpoint, int], Predictor]

DEFAULT_BATCH_SIZE = 64

# Shortlists rank by potency rounded to this many decimals, breaking ties by structure.
_SHORTLIST_DECIMALS = 6


@dataclass(frozen=True)
class Ensemble:
    """The fold models of a manifest, exposed as column expressions.

    Each task loads the models once with ``loader(checkpoint, max_len)`` and runs all of them on
    batches of ``batch_size`` structures, so scoring takes a single pass and no shuffle.
    """

    manifest: Manifest
    checkpoints: tuple[Checkpoint, ...]
    loader: ModelLoader = load_model
    batch_size: int = DEFAULT_BATCH_SIZE

    def __post_init__(self) -> None:
        if self.batch_size < 1:
            raise ValueError(f"the batch size must be positive, not {self.batch_size}")

    @classmethod
    def load(
        cls,
        registry: ModelRegistry,
        manifest_path: str,
        loader: ModelLoader = load_model,
        batch_size: int = DEFAULT_BATCH_SIZE,
    ) -> Ensemble:
        """Load an ensemble, raising if its manifest or any of its checkpoints is invalid."""
        return cls(*load_release(registry, manifest_path), loader, batch_size)

    def fold_predictions(self, structure: Column | str) -> Column:
        """Return each fold model's predicted pIC50 for a valid structure, or null for null input."""
        return self._udf("array<double>", list_array)(structure)

    def pic50(self, structure: Column | str) -> Column:
        """Return the mean of :meth:`fold_predictions`, independent of manifest entry order."""
        return self._udf(
            "double", lambda predictions: pa.array(np.sort(predictions).mean(axis=1))
        )(structure)

    def _udf(
        self, return_type: str, postprocess: Callable[[np.ndarray], pa.Array]
    ) -> Callable[..., Column]:
        checkpoints = BoundedBroadcast(self.checkpoints, "the ensemble's checkpoints")
        loader = self.loader
        batch_size = self.batch_size
        max_len = self.manifest.max_len
        models: list[Predictor] = []

        def predict(structures: pa.Array) -> pa.Array:
            if not models:
                models.extend(
                    loader(checkpoint, max_len) for checkpoint in checkpoints.value
                )
            predictions = np.empty((len(structures), len(models)))
            for start in range(0, len(structures), batch_size):
                batch = InputBatch(structures[start : start + batch_size])
                for model_index, model in enumerate(models):
                    predictions[start : start + batch_size, model_index] = np.ravel(
                        model.predict(batch)
                    )
            return postprocess(predictions)

        @F.arrow_udf(return_type)
        def ensemble_predictions(structures: pa.Array) -> pa.Array:
            return map_distinct(structures, predict)

        return ensemble_predictions


def with_scores(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Add the predicted ``pic50`` and ``ic50_nm`` for ``smiles`` as written, or null if invalid."""
    scored = with_structure(df).withColumn("pic50", ensemble.pic50("structure"))
    return scored.withColumn("ic50_nm", to_ic50_nm(F.col("pic50"))).drop("structure")


def with_compound_scores(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Like :func:`with_scores`, but first replace ``smiles`` with its compound's minimum SMILES.

    Each compound is scored once, so all its SMILES variants get the same values. The scores are
    materialized before the join; otherwise Spark might compute them inside a broadcast exchange,
    subject to the broadcast timeout.
    """
    keyed = (
        with_structure(df)
        .drop("smiles")
        .withColumn("compound", compound_key("structure"))
    )
    keyed = materialize(keyed, "compound-keys")
    compounds = _repartition_for_inference(
        keyed.groupBy("compound").agg(F.min("structure").alias("smiles"))
    )
    compounds = materialize(
        compounds.withColumn("pic50", ensemble.pic50("smiles")), "compounds"
    )
    scored = skew_safe_join(keyed.drop("structure"), compounds, ["compound"]).drop(
        "compound"
    )
    return scored.withColumn("ic50_nm", to_ic50_nm(F.col("pic50")))


def scores_per_entry(df: DataFrame, ensemble: Ensemble) -> DataFrame:
    """Explode each row into one per manifest entry, with ``entry_no``, ``fold`` and ``pred``."""
    folds = F.array(
        *(F.lit(entry.fold).cast("int") for entry in ensemble.manifest.entries)
    )
    scored = with_structure(df).withColumn(
        "pred", ensemble.fold_predictions("structure")
    )
    entries = scored.select(
        *df.columns, F.posexplode(folds).alias("entry_no", "fold"), "pred"
    )
    return entries.withColumns(
        {"pred": F.get("pred", "entry_no"), "entry_no": F.col("entry_no") + 1}
    )


def select_top_candidates(
    candidates: DataFrame, ensemble: Ensemble, top_k: int
) -> DataFrame:
    """Return the ``top_k`` most potent distinct structures of each deck.

    Spark applies the rank limit map-side, so only ``top_k`` rows per deck and task are shuffled.
    """
    grouped = candidates.groupBy(
        fill_null_group("deck"), extract_structure("smiles").alias("structure")
    )
    deduplicated = grouped.agg(
        F.min("cand_id").alias("cand_id"), F.count("*").alias("n_candidates")
    )
    scored = filter_valid(_repartition_for_inference(deduplicated)).withColumn(
        "pic50", ensemble.pic50("structure")
    )
    potency = F.round("pic50", _SHORTLIST_DECIMALS)
    rank_window = Window.partitionBy("deck").orderBy(potency.desc(), "structure")
    ranked = scored.withColumn("place", F.row_number().over(rank_window))
    return ranked.filter(F.col("place") <= top_k).select(
        "deck",
        "place",
        "structure",
        "cand_id",
        "n_candidates",
        "pic50",
        to_ic50_nm(F.col("pic50")).alias("ic50_nm"),
    )


def compare_releases(
    candidates: DataFrame, previous: Ensemble, current: Ensemble
) -> DataFrame:
    """Summarise the prediction differences between two ensembles per deck, in one pass."""
    scored = extract_valid_structures(candidates).withColumns(
        {"previous": previous.pic50("structure"), "current": current.pic50("structure")}
    )
    abs_diff = F.abs(F.col("current") - F.col("previous"))
    return scored.groupBy(fill_null_group("deck")).agg(
        F.count("*").alias("n_scored"),
        F.avg("previous").alias("mean_previous"),
        F.avg("current").alias("mean_current"),
        F.avg(abs_diff).alias("mean_abs_shift"),
        F.max(abs_diff).alias("max_abs_shift"),
        F.count_if(abs_diff > 1).alias("n_tenfold"),
    )


def _repartition_for_inference(df: DataFrame) -> DataFrame:
    """Repartition to full parallelism. Spark sizes partitions by bytes, ignoring inference cost."""
    return df.repartition(get_parallelism(df.sparkSession))
