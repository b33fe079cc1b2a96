"""Training job that builds cross-validated fold models and a manifest from raw measurements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.jobs.cross_validation import CrossValidation, Release
from assayfold.models.base import Network
from assayfold.models.inputs import Tokenizer
from assayfold.models.pooled import PooledNetwork
from assayfold.operators.curation import (
    load_canonicalizer,
    compound_medians,
    medians_by_key,
    with_label,
)
from assayfold.operators.encoding import learn_vocabulary, read_vocabulary
from assayfold.operators.folds import assign_scaffold_folds
from assayfold.operators.structures import extract_valid_structures
from assayfold.runtime import materialize, get_parallelism
from assayfold.sources.configs import TrainConfig, TrainSettings
from assayfold.sources.csv_files import read_assay_csv
from assayfold.sources.manifests import FileRegistry
from assayfold.sources.tables import is_table
from assayfold.training.epochs import Learner
from assayfold.training.examples import TrainingSet
from assayfold.training.least_squares import ConjugateGradient, compute_training_errors
from assayfold.training.minibatch import NetworkLearner

_FROM_SCRATCH_MODELS = (ConjugateGradient.name, PooledNetwork.architecture)


def run_training(
    spark: SparkSession, config: TrainConfig, vocab: DataFrame | None = None
) -> Release:
    """Curate the configured dataset, split by scaffold, then train and release a model per fold."""
    if is_table(config.dataset_path):
        raw_assays = spark.read.parquet(config.dataset_path)
    else:
        raw_assays = read_assay_csv(spark, config.dataset_path)
    return train_on_structures(split_compounds(raw_assays, config), config, vocab)


def split_compounds(raw_assays: DataFrame, settings: TrainSettings) -> TrainingSet:
    """Aggregate raw measurements per compound and assign each scaffold to a single fold.

    Compounds are matched by molecular graph unless the settings specify a canonicalizer.
    """
    if settings.canonicalizer is None:
        compounds = compound_medians(with_label(raw_assays))
    else:
        medians = medians_by_key(
            with_label(raw_assays), load_canonicalizer(settings.canonicalizer)
        )
        compounds = extract_valid_structures(
            medians.withColumnRenamed("parent", "smiles")
        )
    compounds = compounds.repartition(
        get_parallelism(raw_assays.sparkSession), "smiles"
    )
    with_folds = assign_scaffold_folds(
        compounds, "smiles", settings.n_folds, settings.seed
    )
    examples = with_folds.select(
        "smiles", "fold", F.col("smiles").alias("input"), F.col("pic50").alias("label")
    )
    return TrainingSet.of(materialize(examples, "examples"))


def train_on_structures(
    data: TrainingSet, settings: TrainSettings, vocab: DataFrame | None = None
) -> Release:
    """Cross-validate the sequence model specified by ``settings.model_name``.

    If ``vocab`` is omitted, the vocabulary is built from all tokens in the data.
    """
    return CrossValidation(
        data, _build_learner(data, settings, vocab), settings
    ).finish()


def _build_learner(
    data: TrainingSet, settings: TrainSettings, vocab: DataFrame | None
) -> Learner:
    model_name = settings.model_name or ConjugateGradient.name
    if model_name not in _FROM_SCRATCH_MODELS:
        pretrained = _load_pretrained(
            data.rows.sparkSession, model_name, settings.max_len
        )
        return NetworkLearner(pretrained, data, settings)
    vocabulary = (
        learn_vocabulary(data.structures) if vocab is None else read_vocabulary(vocab)
    )
    tokenizer = Tokenizer(tuple(vocabulary), settings.max_len)
    if model_name == PooledNetwork.architecture:
        return NetworkLearner(
            PooledNetwork.fresh(tokenizer, settings.seed), data, settings
        )
    return ConjugateGradient(
        compute_training_errors(data, tokenizer), settings.weight_decay
    )


def _load_pretrained(spark: SparkSession, path: str, max_len: int) -> Network:
    checkpoint = FileRegistry(spark).checkpoints([path]).get(path, {})
    if checkpoint.get("architecture") != PooledNetwork.architecture:
        names = ", ".join(_FROM_SCRATCH_MODELS)
        raise ValueError(
            f"model_name must be {names} or a network's checkpoint, not {path!r}"
        )
    return PooledNetwork.from_checkpoint(checkpoint, max_len)
