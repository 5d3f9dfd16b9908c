"""Jobs that promote and publish models. The serving jobs load the latest version in the ``model`` folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.models.factor_model import FactorModel
from nearbite.models.mllib_folders import import_model
from nearbite.models.settings import REGULARISED, AlsSettings
from nearbite.models.training import fit
from nearbite.operators.encoding import SIDES, select_entities
from nearbite.operators.joins import union_by_name
from nearbite.operators.ratings import TrainTestSplit, deduplicate_reviews
from nearbite.plans.inputs import read_ratings_with_site
from nearbite.sources.csv_files import read_csv
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.schemas import INDEXED_RATING_SCHEMA, RATING_SCHEMA
from nearbite.sources.tables import InputSource
from nearbite.workspace import materialize, materialize_with_metrics, tidy


@tidy
def retrain_and_promote(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = REGULARISED,
) -> DataFrame:
    """Train a candidate model on all restaurants, and promote it only if its RMSE is lower than the saved model's.

    Both are evaluated on the held-out reviews that both can score, which are returned. Both are saved as versions in
    ``contenders``, the saved model first. The selected model is published atomically as the latest version in ``model``.
    """
    writer = OutputWriter(spark, output)
    ratings = read_ratings_with_site(spark, data)
    train = materialize(ratings.where(split.is_train()).select(*RATING_SCHEMA, "site"))
    models = {
        "saved": FactorModel.load(spark, data),
        "candidate": fit(train, als, by_site=True),
    }
    scored = deduplicate_reviews(
        ratings.where(~split.is_train()), "user_id", "business_id", "stars"
    )
    has_both_scores = "saved_score IS NOT NULL AND candidate_score IS NOT NULL"
    metric_exprs = {}
    for name, model in models.items():
        model.save(writer / "contenders", role=name)
        scored = model.score(scored, f"{name}_score")
        metric_exprs[f"{name}_rmse"] = F.expr(
            f"sqrt(avg(if({has_both_scores}, pow(stars - {name}_score, 2), NULL)))"
        )
        metric_exprs[f"n_unscored_by_{name}"] = F.count_if(F.isnull(f"{name}_score"))
    scored, metrics = materialize_with_metrics(scored, **metric_exprs)

    promoted = (
        metrics["saved_rmse"] is not None
        and metrics["candidate_rmse"] < metrics["saved_rmse"]
    )
    live_model = models["candidate" if promoted else "saved"].published(
        writer / "model"
    )
    writer.report(promoted=promoted, **metrics)
    return live_model.score(
        scored.where(has_both_scores).withColumn("promoted", F.lit(promoted)),
        "live_score",
    )


@tidy
def import_mllib_model(
    spark: SparkSession,
    data: InputSource,
    *,
    model_folder: str,
    coded_ratings: str,
    output: Folder = None,
) -> DataFrame:
    """Publish a saved MLlib ALS model as the latest version in ``model``, and return one row per factor value.

    Ids are recovered from ``coded_ratings``, a CSV with ``user_id``, ``business_id``, ``int_user_id`` and
    ``int_business_id``. Indices with no id or no factor vector are dropped and counted in the report.
    """
    writer = OutputWriter(spark, output)
    index_exprs = (f"bigint(int_{side}_id) AS {side}_idx" for side in SIDES)
    id_mappings = read_csv(spark, coded_ratings, INDEXED_RATING_SCHEMA).selectExpr(
        "user_id", "business_id", *index_exprs
    )
    model, unmatched_counts = import_model(spark, model_folder, id_mappings)
    live_model = model.published(writer / "model")
    writer.report(rank=model.rank, **unmatched_counts)

    def explode_factors(side: str) -> DataFrame:
        factors = live_model.sides()[side].join(
            model.sides()[side].select(f"{side}_idx", "n_ratings"), f"{side}_idx"
        )
        explode_expr = "posexplode(CAST(features AS array<double>)) AS (dim, value)"
        return select_entities(
            factors, side, f"{side}_idx AS idx", "n_ratings", explode_expr
        )

    return union_by_name(map(explode_factors, SIDES)).select(
        "side", "entity_id", "dim", "idx", "value", "n_ratings"
    )
