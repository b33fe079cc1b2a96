"""Learning-rate schedules with linear warm-up followed by decay."""

from __future__ import annotations

import math
from dataclasses import dataclass


def _cosine_decay(phase: float) -> float:
    return 0.5 * (1 + math.cos(math.pi * phase))


# Each function maps decay progress (0 to 1) and the cycle count to a learning-rate multiplier.
_DECAY_FUNCTIONS = {
    "constant": lambda progress, cycles: 1.0,
    "constant_with_warmup": lambda progress, cycles: 1.0,
    "linear": lambda progress, cycles: 1 - progress,
    "polynomial": lambda progress, cycles: 1 - progress,
    "cosine": lambda progress, cycles: _cosine_decay(progress),
    "cosine_with_restarts": lambda progress, cycles: _cosine_decay(
        progress * cycles % 1
    )
    * (progress < 1),
}
SCHEDULE_TYPES = (*_DECAY_FUNCTIONS, "inverse_sqrt")


@dataclass(frozen=True)
class Schedule:
    """A learning-rate schedule; ``cycles`` applies only to ``cosine_with_restarts``."""

    kind: str
    peak: float
    warmup_ratio: float
    cycles: int = 1

    def __post_init__(self) -> None:
        if self.kind not in SCHEDULE_TYPES:
            raise ValueError(
                f"unknown schedule {self.kind!r}; choose from {', '.join(SCHEDULE_TYPES)}"
            )
        if self.kind == "inverse_sqrt" and self.warmup_ratio <= 0:
            raise ValueError(
                "inverse_sqrt takes its time scale from the warm-up, so it needs one"
            )

    def rate(self, progress: float) -> float:
        """Return the learning rate at ``progress``, the fraction of training completed."""
        if self.kind != "constant" and progress < self.warmup_ratio:
            return self.peak * progress / self.warmup_ratio
        if self.kind == "inverse_sqrt":
            return self.peak * math.sqrt(self.warmup_ratio / progress)
        decay_progress = (progress - self.warmup_ratio) / max(
            1 - self.warmup_ratio, 1e-12
        )
        return self.peak * _DECAY_FUNCTIONS[self.kind](
            min(decay_progress, 1.0), self.cycles
        )
