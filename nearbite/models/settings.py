"""Settings for alternating least squares (ALS)."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters and execution settings.

    ``reg_param`` is the L2 regularisation strength, scaled by each vector's rating count. With ``implicit``, ratings
    are interaction strengths weighted by ``alpha``, and unrated pairs count as weak negative feedback. ``partitions``
    is the number of solver tasks, chosen by Spark by default; it does not affect the fitted model.
    """

    rank: int = 10
    max_iter: int = 5
    reg_param: float = 0.01
    nonnegative: bool = False
    implicit: bool = False
    alpha: float = 1.0
    seed: int = 42
    partitions: int | None = None

    def __post_init__(self):
        if self.rank < 1 or self.max_iter < 1 or not self.reg_param > 0:
            raise ValueError("rank, max_iter and reg_param must be positive")


# Fast to train, but overfits: low training error and poor accuracy on held-out ratings.
QUICK = AlsSettings()
# Midpoint of the tuning grid; generalises well to held-out ratings.
REGULARISED = AlsSettings(rank=13, max_iter=19, reg_param=0.18, nonnegative=True)
# For implicit feedback (visit counts instead of star ratings).
IMPLICIT = AlsSettings(reg_param=3.0, implicit=True, alpha=20.0)
