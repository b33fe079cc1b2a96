"""Resumable batch scoring for libraries too large to score in a single run."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame

from assayfold.operators.ordering import split_by_range, compute_range_boundaries
from assayfold.operators.scoring import Ensemble, with_scores
from assayfold.runtime import spread
from assayfold.sources.store import AppendOnlyTable

_SCORES_SCHEMA = (
    "cand_id bigint, ext_id string, deck string, pic50 double, ic50_nm double"
)


class ScreeningJob:
    """Scores ``candidates`` one ``cand_id`` range at a time, appending the results to ``path``.

    The first run computes the range boundaries and saves them with the scores. Resumed runs reuse
    them regardless of ``n_batches``, so each candidate is written exactly once.
    """

    def __init__(
        self, candidates: DataFrame, ensemble: Ensemble, path: str, n_batches: int
    ) -> None:
        self.ensemble = ensemble
        self.scores = AppendOnlyTable(candidates.sparkSession, path, _SCORES_SCHEMA)
        checkpoints = [entry.checkpoint for entry in ensemble.manifest.entries]
        plan_file = self.scores.root / "_plan.json"
        if not plan_file.exists():
            plan = {
                "checkpoints": checkpoints,
                "cuts": compute_range_boundaries(candidates, "cand_id", n_batches),
            }
            plan_file.publish(lambda tmp_path: tmp_path.write_text(json.dumps(plan)))
        plan = json.loads(plan_file.read_text())
        if plan["checkpoints"] != checkpoints:
            raise ValueError(f"{path} holds the scores of another ensemble")
        self.batches = split_by_range(candidates, "cand_id", plan["cuts"])

    def pending(self) -> list[int]:
        """Return the IDs of the batches that have not been written yet."""
        return [
            batch_id
            for batch_id in range(len(self.batches))
            if batch_id not in self.scores
        ]

    def run(self, max_batches: int | None = None) -> None:
        """Score the pending batches, up to ``max_batches`` if given."""
        for batch_id in self.pending()[:max_batches]:
            self.scores.append(
                batch_id, with_scores(spread(self.batches[batch_id]), self.ensemble)
            )
