"""Job settings and parsers for flat ``key: value`` config files.

``#`` at the start of a line or after whitespace begins a comment. Values are stripped of
surrounding whitespace and one pair of quotes. Duplicate keys resolve to the last occurrence, and
empty values are treated as unset.
"""

from __future__ import annotations

import math
import re
from dataclasses import MISSING, dataclass, field, fields
from typing import Any, TypeVar, get_args, get_type_hints

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayfold.functions.cells import NUMBER_PATTERN, finite_or_null, parse_number

DEFAULT_MAX_LEN = 256

# These patterns behave the same in Java and Python. _SETTING_PATTERN captures key, quote and value.
_COMMENT_OR_CR_PATTERN = r"[ \t]#[^\n]*|\r(?![^\n])"
_SETTING_PATTERN = (
    r"""(?<![^\n])([A-Za-z0-9_]+):(?:[ \t]+(["']?)([^\n]*?)\2)?[ \t]*(?![^\n])"""
)
_INTEGER_PATTERN = r"[0-9]{1,9}"


@dataclass(frozen=True, kw_only=True)
class TrainSettings:
    """Training settings for fold models, including where checkpoints and reports are written.

    ``model_name`` is an architecture, or the path of a checkpoint to fine-tune. ``lr_cycles`` is
    the number of cosine cycles in a schedule with restarts. ``canonicalizer`` names a chemistry
    toolkit function, as ``module:function``, that produces canonical SMILES in place of the
    built-in graph matching. Each network training step is a Spark job, so the batch size grows
    beyond ``train_batch_size`` when an epoch would otherwise exceed ``max_steps_per_epoch``.
    """

    model_name: str | None = None
    output_root: str = "./outputs"
    lr_scheduler_type: str = "cosine_with_restarts"
    seed: int = 42
    n_folds: int = 5
    max_len: int = DEFAULT_MAX_LEN
    train_batch_size: int = 32
    eval_batch_size: int = 64
    num_epochs: int = 10
    save_total_limit: int = 2
    learning_rate: float = 2e-5
    weight_decay: float = 0.01
    warmup_ratio: float = 0.1
    lr_cycles: int = field(default=1, metadata={"tabulated": False})
    max_steps_per_epoch: int = field(default=8, metadata={"tabulated": False})
    canonicalizer: str | None = field(default=None, metadata={"tabulated": False})


@dataclass(frozen=True, kw_only=True)
class TrainConfig(TrainSettings):
    """Config for a training job on CSV files, or on a Parquet table like ``assays``."""

    dataset_path: str


@dataclass(frozen=True, kw_only=True)
class ScoreConfig:
    """Config for a scoring job on CSV files, or on a Parquet table like ``candidates``.

    Rows keep their input order unless an integer ``order_column`` is set. ``canonicalizer`` must
    match the one recorded in the manifest, if any.
    """

    manifest_path: str
    test_csv_path: str
    submission_name: str | None = None
    eval_batch_size: int = 64
    order_column: str | None = None
    canonicalizer: str | None = None


Config = TypeVar("Config", TrainConfig, ScoreConfig)


def parse_config(text: str, config_cls: type[Config]) -> Config:
    """Parse the text of a config file, ignoring unknown keys.

    Raises ``ValueError`` if a required key is missing or a value has the wrong type.
    """
    cleaned_text = re.sub(_COMMENT_OR_CR_PATTERN, "", text)
    raw_values = {
        key: value for key, _, value in re.findall(_SETTING_PATTERN, cleaned_text)
    }
    values = {}
    type_hints = get_type_hints(config_cls)
    for setting in fields(config_cls):
        key = setting.name
        if raw_values.get(key):
            values[key] = _convert_setting(key, raw_values[key], type_hints[key])
        elif setting.default is MISSING:
            raise ValueError(f"the config must set {key}")
    return config_cls(**values)


def extract_config_values(
    run_configs: DataFrame, job: str, keys: list[str]
) -> DataFrame:
    """Return ``run_id`` and each key's string value (null if unset) for the configs of a job."""
    configs = run_configs.filter(F.col("job") == job).select(
        "run_id",
        F.regexp_replace("yaml_text", _COMMENT_OR_CR_PATTERN, "").alias("lines"),
    )
    reversed_settings = configs.select(
        "run_id",
        F.reverse(F.regexp_extract_all("lines", F.lit(_SETTING_PATTERN), 1)).alias(
            "keys"
        ),
        F.reverse(F.regexp_extract_all("lines", F.lit(_SETTING_PATTERN), 3)).alias(
            "values"
        ),
    )

    def get_value(key: str) -> Column:
        value = F.get("values", F.array_position("keys", key).cast("int") - 1)
        return F.when(value != "", value).alias(key)

    return reversed_settings.select(
        "run_id", _projection_barrier(*map(get_value, keys))
    )


def resolve_train_configs(run_configs: DataFrame) -> DataFrame:
    """Return each training config's ``status`` and, if that is 'ok', its typed settings."""
    defaults = {"dataset_path": None} | {
        setting.name: setting.default
        for setting in fields(TrainSettings)
        if setting.metadata.get("tabulated", True)
    }
    typed_configs = extract_config_values(run_configs, "train", list(defaults)).select(
        "run_id",
        _projection_barrier(
            *(
                _cast_to_default_type(F.col(key), value).alias(key)
                for key, value in defaults.items()
            )
        ),
    )
    cast_failures = [
        F.isnull(key) for key, default in defaults.items() if default is not None
    ]
    status = (
        F.when(F.isnull("dataset_path"), "no_dataset_path")
        .when(F.greatest(*cast_failures), "bad_value")
        .otherwise("ok")
    )
    settings = [
        F.when(F.col("status") == "ok", F.col(key)).alias(key) for key in defaults
    ]
    return typed_configs.withColumn("status", status).select(
        "run_id", "status", _projection_barrier(*settings)
    )


def get_runnable_train_configs(run_configs: DataFrame) -> DataFrame:
    """Return the resolved training configs whose status is 'ok'."""
    return resolve_train_configs(run_configs).filter(F.col("status") == "ok")


def _projection_barrier(*columns: Column) -> Column:
    """Project expressions so that they are not inlined into downstream filters and joins.

    With this many keys, the optimiser would otherwise spend seconds on the duplicated expressions.
    """
    return F.inline(F.array(F.struct(*columns)))


def _cast_to_default_type(raw_value: Column, default: Any) -> Column:
    """Cast a value to the type of its default, returning the default if unset and null if invalid."""
    if isinstance(default, int):
        value = F.when(
            raw_value.rlike(rf"\A{_INTEGER_PATTERN}\z"), raw_value.try_cast("int")
        )
    elif isinstance(default, float):
        value = finite_or_null(parse_number(raw_value))
    else:
        value = raw_value
    return F.when(raw_value.isNull(), F.lit(default)).otherwise(value)


def _convert_setting(key: str, raw_value: str, type_hint: Any) -> Any:
    """Convert a value to its setting's declared type, unwrapping optional types."""
    target_type, *_ = get_args(type_hint) or (type_hint,)
    if target_type is str:
        return raw_value
    if target_type is bool and raw_value.lower() in ("true", "false"):
        return raw_value.lower() == "true"
    if target_type is int and re.fullmatch(_INTEGER_PATTERN, raw_value):
        return int(raw_value)
    if (
        target_type is float
        and re.fullmatch(NUMBER_PATTERN, raw_value)
        and math.isfinite(float(raw_value))
    ):
        return float(raw_value)
    raise ValueError(f"{key} must be of type {target_type.__name__}, not {raw_value!r}")
