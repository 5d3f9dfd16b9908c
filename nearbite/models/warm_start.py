"""Warm-start training: refit a model on new ratings, initialised from its existing business factors."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.models.factor_model import FactorModel
from nearbite.models.settings import AlsSettings
from nearbite.models.training import EncodedRatings
from nearbite.operators.encoding import SIDES
from nearbite.sources.history import VersionStore
from nearbite.workspace import materialize, run_concurrently


def fit_warm_start(
    encoded_ratings: EncodedRatings,
    business_factors: DataFrame,
    settings: AlsSettings,
    checkpoints: VersionStore,
) -> tuple[FactorModel, list[float | None]]:
    """Run ``max_iter`` ALS iterations, and return the model and the training RMSE after each iteration.

    ``business_factors`` must have ``features`` for every rated ``business_id``. Each iteration solves exactly for users
    and then businesses, and is saved as a version in ``checkpoints``. Iterations that are already saved are skipped.
    """
    initial_factors = encoded_ratings.dictionaries.of("business").join(
        business_factors.select("business_id", "features"), "business_id"
    )
    n_completed = checkpoints.next_number()
    business_vectors, sum_squared_stars = run_concurrently(
        business_factors.sparkSession,
        lambda: (
            checkpoints[n_completed - 1].read("business")
            if n_completed
            else materialize(initial_factors)
        ),
        lambda: encoded_ratings.rows.agg(F.expr("sum(pow(stars, 2))")).first()[0],
    )
    for iteration in range(n_completed, settings.max_iter):
        with checkpoints.writing(iteration) as checkpoint:
            user_vectors = checkpoint.table(
                "user", encoded_ratings.solve("user", business_vectors, settings)
            )
            business_vectors = checkpoint.table(
                "business",
                encoded_ratings.solve("business", user_vectors, settings),
                explained=F.sum("explained"),
            )
            explained = checkpoint.figures.pop("explained")
            checkpoint.figures["rmse"] = (
                math.sqrt(max(0, sum_squared_stars - explained) / encoded_ratings.count)
                if encoded_ratings.count
                else None
            )

    factors = {side: checkpoints[settings.max_iter - 1].read(side) for side in SIDES}
    return encoded_ratings.as_model(factors, settings), [
        checkpoints[i].read_report()["rmse"] for i in range(settings.max_iter)
    ]
