"""Dense, per-id reference implementations for validating the distributed solvers."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd

Vectors = dict[str, np.ndarray]


def solve_ridge_factors(
    ratings: pd.DataFrame, side: str, fixed_factors: Vectors, reg_param: float
) -> Vectors:
    """For each id of ``side``, fit a ridge regression of its ratings on the other side's ``fixed_factors``."""
    other_id_col = "business_id" if side == "user" else "user_id"
    factors = {}
    for entity_id, group in ratings.groupby(f"{side}_id"):
        design = np.array(
            [fixed_factors[other_id] for other_id in group[other_id_col]], float
        )
        penalty = reg_param * len(group) * np.eye(design.shape[1])
        factors[entity_id] = np.linalg.solve(
            design.T @ design + penalty, design.T @ group.stars.to_numpy(float)
        )
    return factors


def predictions(pairs: pd.DataFrame, users: Vectors, businesses: Vectors) -> np.ndarray:
    return np.array(
        [
            users[user] @ businesses[business]
            for user, business in zip(pairs.user_id, pairs.business_id)
        ]
    )


def drop_cold_start_rows(
    held_out: pd.DataFrame, training: pd.DataFrame
) -> pd.DataFrame:
    return held_out[
        held_out.user_id.isin(training.user_id)
        & held_out.business_id.isin(training.business_id)
    ]


def rmse(actual, predicted) -> float:
    return float(
        np.sqrt(
            np.mean(np.square(np.asarray(actual, float) - np.asarray(predicted, float)))
        )
    )


def top_k_per_row(scores: np.ndarray, k: int) -> list[tuple]:
    """Return each row's top ``k`` finite entries as (row, rank, column), breaking ties by lowest column index."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return [
        (i, rank + 1, j)
        for i, row in enumerate(order)
        for rank, j in enumerate(row)
        if scores[i, j] > -np.inf
    ]


def load_latest_factors(output_dir: Path) -> tuple[Vectors, Vectors]:
    """Load the user and business factors from the latest published model version."""
    version_dir = max((output_dir / "model").glob("v*"))

    def load_factors(side: str) -> Vectors:
        keys, factors = (
            pd.read_parquet(version_dir / f"saved_{side}_{part}.parquet")
            for part in ("keys", "factors")
        )
        joined = keys.merge(factors)
        return {
            entity_id: features.astype(float)
            for entity_id, features in zip(joined[f"{side}_id"], joined.features)
        }

    return load_factors("user"), load_factors("business")


def assert_top_k_recommendations(
    recommendations: pd.DataFrame, users: Vectors, businesses: Vectors, k: int
) -> None:
    """Assert that each listed user has their top ``k`` scores in order, and that each score matches its business."""
    scores = recommendations.pivot(index="user_id", columns="rank", values="score")
    all_scores = (
        np.array([users[user] for user in scores.index])
        @ np.array(list(businesses.values())).T
    )
    assert np.allclose(scores, -np.sort(-all_scores, axis=1)[:, :k])
    assert np.allclose(
        recommendations.score, predictions(recommendations, users, businesses)
    )
