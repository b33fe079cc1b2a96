"""Manifests: JSON documents that list a training run's fold models for use in scoring."""

from __future__ import annotations

import json
import math
import posixpath
import time
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, fields
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assayfold.runtime import MAX_FOLDS, check_broadcast_size, collect_bounded
from assayfold.sources.configs import DEFAULT_MAX_LEN
from assayfold.sources.files import SharedPath

MANIFEST_NAME = "manifest.json"
DEFAULT_SUBMISSION_NAME = "submission.csv"

Checkpoint = Mapping[str, Any]


class ManifestError(ValueError):
    """Raised when a manifest cannot be used for scoring; ``status`` holds the reason."""

    def __init__(self, path: str, status: str) -> None:
        super().__init__(f"cannot score with manifest {path}: {status}")
        self.status = status


@dataclass(frozen=True)
class ManifestEntry:
    """One fold model of an ensemble."""

    fold: int | None
    best_epoch: float | None
    best_score: float | None
    checkpoint: str | None


@dataclass(frozen=True)
class Manifest:
    """A released ensemble and the ``canonicalizer`` applied to its training SMILES, if any."""

    model_name: str
    max_len: int
    entries: tuple[ManifestEntry, ...]
    submission_name: str | None = None
    canonicalizer: str | None = None

    def to_json(self) -> str:
        """Serialise the manifest to standard JSON, writing non-finite scores as null."""
        folds = [asdict(entry) for entry in self.entries]
        for fold in folds:
            if fold["best_score"] is not None and not math.isfinite(fold["best_score"]):
                fold["best_score"] = None
        document = {
            "created_at": int(time.time()),
            "model_name": self.model_name,
            "max_len": self.max_len,
            "n_folds": len(folds),
            "folds": folds,
        }
        optional_fields = {
            "submission_name": self.submission_name,
            "canonicalizer": self.canonicalizer,
        }
        document |= {
            key: value for key, value in optional_fields.items() if value is not None
        }
        return json.dumps(document, indent=2, allow_nan=False)

    def publish(self, path: SharedPath) -> None:
        """Write the manifest to ``path`` atomically."""
        path.publish(lambda staging_path: staging_path.write_text(self.to_json()))


class ModelRegistry(Protocol):
    """Storage interface for manifests and checkpoints."""

    def manifest_text(self, path: str) -> str | None:
        """Return the manifest text at ``path``, or None if it doesn't exist."""

    def checkpoints(self, paths: Collection[str]) -> dict[str, Checkpoint]:
        """Return the requested checkpoints keyed by path, omitting any that don't exist."""

    def beside(self, path: str, name: str) -> str:
        """Return the path for an output called ``name`` next to the manifest at ``path``."""


@dataclass(frozen=True)
class FileRegistry:
    """Registry backed by the manifest and checkpoint files written by a training run.

    A manifest is a file, or a Spark output directory with a single part file. Every checkpoint
    includes a ``uri`` to load it from, and JSON checkpoints also include their ``model`` fields.
    """

    spark: SparkSession

    def manifest_text(self, path: str) -> str | None:
        manifest_path = SharedPath(self.spark, path)
        if manifest_path.is_file():
            return manifest_path.read_text()
        part_files = [
            name for name in manifest_path.names() if name.startswith("part-")
        ]
        return (
            (manifest_path / part_files[0]).read_text()
            if len(part_files) == 1
            else None
        )

    def checkpoints(self, paths: Collection[str]) -> dict[str, Checkpoint]:
        files = {path: SharedPath(self.spark, path) for path in paths}
        checkpoints_by_path = {
            path: {"uri": file.uri()} for path, file in files.items() if file.exists()
        }
        json_paths = [
            path
            for path in checkpoints_by_path
            if path.endswith(".json") and files[path].is_file()
        ]
        check_broadcast_size(
            sum(files[path].size() for path in json_paths), "the JSON checkpoints"
        )
        for path in json_paths:
            checkpoints_by_path[path] |= json.loads(files[path].read_text()).get(
                "model", {}
            )
        return {
            path: checkpoint | {"ckpt_path": path}
            for path, checkpoint in checkpoints_by_path.items()
        }

    def beside(self, path: str, name: str) -> str:
        is_file = SharedPath(self.spark, path).is_file()
        return posixpath.join(posixpath.dirname(path) if is_file else path, name)


@dataclass(frozen=True)
class TableRegistry:
    """Registry backed by the ``manifests`` and ``checkpoints`` tables, with outputs under ``root``."""

    manifest_table: DataFrame
    checkpoint_table: DataFrame
    root: str = ""

    def manifest_text(self, path: str) -> str | None:
        row = self.manifest_table.filter(F.col("manifest_path") == path).first()
        return None if row is None else row.json_text

    def checkpoints(self, paths: Collection[str]) -> dict[str, Checkpoint]:
        matched_df = self.checkpoint_table.filter(F.col("ckpt_path").isin(*paths))
        n_bytes = matched_df.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        check_broadcast_size(n_bytes or 0, "the checkpoints")
        rows = collect_bounded(matched_df, len(paths), "checkpoints, one per path")
        return {row.ckpt_path: row.asDict(recursive=True) for row in rows}

    def beside(self, path: str, name: str) -> str:
        return posixpath.join(self.root, posixpath.dirname(path), name)


def load_release(
    registry: ModelRegistry, path: str
) -> tuple[Manifest, tuple[Checkpoint, ...]]:
    """Load a manifest and each entry's checkpoint, raising ``ManifestError`` if validation fails."""
    manifest = _parse_manifest(path, registry.manifest_text(path))
    checkpoints_by_path = registry.checkpoints(
        {entry.checkpoint for entry in manifest.entries} - {None, ""}
    )
    for entry in manifest.entries:
        if not entry.checkpoint:
            raise ManifestError(path, "no_checkpoint")
        if entry.checkpoint not in checkpoints_by_path:
            raise ManifestError(path, "checkpoint_not_found")
    return manifest, tuple(
        checkpoints_by_path[entry.checkpoint] for entry in manifest.entries
    )


def _parse_manifest(path: str, text: str | None) -> Manifest:
    if text is None:
        raise ManifestError(path, "manifest_not_found")
    try:
        document = {
            key: value for key, value in json.loads(text).items() if value is not None
        }
    except (ValueError, AttributeError) as error:
        raise ManifestError(path, "bad_json") from error
    if "model_name" not in document:
        raise ManifestError(path, "no_model_name")
    if not document.get("folds"):
        raise ManifestError(path, "no_folds")
    if len(document["folds"]) > MAX_FOLDS:
        raise ManifestError(path, "too_many_folds")
    entries = tuple(
        ManifestEntry(
            *((entry or {}).get(field.name) for field in fields(ManifestEntry))
        )
        for entry in document["folds"]
    )
    return Manifest(
        document["model_name"],
        document.get("max_len", DEFAULT_MAX_LEN),
        entries,
        document.get("submission_name"),
        document.get("canonicalizer"),
    )
