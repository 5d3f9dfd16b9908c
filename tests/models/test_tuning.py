from __future__ import annotations

import re

from nearbite.models.settings import AlsSettings
from nearbite.models.training import EncodedRatings, fit, namespace_ids
from nearbite.workspace import materialize
from tests.runs import recorded_plans, settings


def test_ratings_replicated_across_folds_are_not_broadcast(spark):
    ratings = spark.range(0, 300, 1, 1).selectExpr(
        "id AS user_id", "id % 7 AS business_id", "int(1 + id % 5) AS stars"
    )
    fold_ratings = materialize(ratings).selectExpr(
        "*", "explode(sequence(1, 50)) AS fold"
    )
    with recorded_plans() as plans:
        encoded = EncodedRatings.of(namespace_ids(fold_ratings, "fold"))
    assert not re.search(r"BroadcastExchange\nInput .*stars", "".join(plans))
    assert encoded.rows.dropna().count() == encoded.count == 300 * 50


def test_large_id_mapping_is_not_broadcast_even_if_small_on_disk(spark):
    ratings = spark.range(30_000).selectExpr(
        "string(id) AS user_id", "string(id % 7) AS business_id", "3 AS stars"
    )
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}
    ), recorded_plans() as plans:
        model = fit(ratings, AlsSettings(rank=2, max_iter=1))
    assert not re.search(r"BroadcastExchange\nInput .*user_id", "".join(plans))
    assert model.users.count() == 30_000
