"""Train a separate recommender for each market."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.functions.geo import site
from nearbite.models.evaluation import compute_errors
from nearbite.models.factor_model import FactorModel
from nearbite.models.settings import REGULARISED, AlsSettings
from nearbite.models.training import fit, namespace_ids
from nearbite.operators.ratings import (
    TrainTestSplit,
    filter_complete_ratings,
    join_reviews_to_markets,
)
from nearbite.plans.inputs import REVIEW_KEYS
from nearbite.plans.markets import MARKET_INPUTS
from nearbite.sources.outputs import Folder, OutputWriter, write_partitions
from nearbite.sources.schemas import RATING_SCHEMA
from nearbite.sources.tables import InputSource, read_tables, get_table_fingerprints
from nearbite.workspace import (
    map_concurrently,
    discard,
    materialize,
    run_concurrently,
    tidy,
)

_PREDICTION_SCHEMA = "market_id bigint, review_id string, stars int, prediction double"


@tidy
def market_models(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    split: TrainTestSplit = TrainTestSplit(),
    als: AlsSettings = REGULARISED,
    markets_per_fit: int = 32,
) -> DataFrame:
    """Train a model for each market on its ratings alone, and predict the held-out reviews that it can score.

    ``markets/<market_id>`` holds a market's model (readable with :meth:`FactorModel.load`), predictions and error
    metrics. Markets without training ratings are skipped. An interrupted run resumes with the unfinished markets.

    Up to ``markets_per_fit`` markets are batched into one fit, so large markets are distributed across the cluster and
    small ones do not need their own Spark jobs.
    """
    writer = OutputWriter(spark, output)
    reviews, businesses, markets = read_tables(spark, data, *MARKET_INPUTS)
    markets_root = writer.resumed(
        "markets",
        inputs=get_table_fingerprints(spark, data, *MARKET_INPUTS),
        split=split,
        als=als,
    )
    market_ids = sorted(row.market_id for row in markets.select("market_id").collect())
    market_writers = {
        market_id: markets_root / str(market_id) for market_id in market_ids
    }
    pending_ids = [
        market_id
        for market_id, market_writer in market_writers.items()
        if not market_writer.is_finished()
    ]
    for start in range(0, len(pending_ids), markets_per_fit):
        batch_ids = pending_ids[start : start + markets_per_fit]
        batch_markets = markets.where(F.col("market_id").isin(*batch_ids))
        ratings = filter_complete_ratings(
            join_reviews_to_markets(
                reviews, businesses.withColumn("site", site()), batch_markets, "site"
            )
        )
        # Each split is joined separately, so review ids are carried through only for the held-out ratings.
        training = materialize(
            ratings.where(split.is_train()).select(*RATING_SCHEMA, "market_id", "site")
        )
        held_out = ratings.where(~split.is_train()).select(
            *REVIEW_KEYS, "stars", "market_id"
        )
        _train_combined_model(
            training,
            held_out,
            {market_id: market_writers[market_id] for market_id in batch_ids},
            als,
        )
        discard(training)

    reports = {
        market_id: market_writer.read_report()
        for market_id, market_writer in market_writers.items()
    }
    trained_ids = [
        market_id for market_id, report in reports.items() if report["n_train"]
    ]
    writer.report(
        rmse={market_id: reports[market_id].get("rmse") for market_id in trained_ids},
        skipped=[
            market_id for market_id in market_writers if market_id not in trained_ids
        ],
    )
    paths = [
        (market_writers[market_id].location / "predictions.parquet").path
        for market_id in trained_ids
    ]
    return (
        spark.read.schema(_PREDICTION_SCHEMA)
        .parquet(*paths)
        .where("prediction IS NOT NULL")
    )


def _train_combined_model(
    training: DataFrame,
    held_out: DataFrame,
    market_writers: dict[int, OutputWriter],
    als: AlsSettings,
) -> None:
    spark = training.sparkSession
    model, train_counts = run_concurrently(
        spark,
        lambda: fit(namespace_ids(training, "market_id"), als, by_site=True),
        lambda: dict(training.groupBy("market_id").count().collect()),
    )
    scored = model.score(namespace_ids(held_out.distinct(), "market_id"))
    scored = materialize(scored.select("market_id", "review_id", "stars", "prediction"))
    tables = {
        **_tables_by_scope(model),
        "predictions": scored.withColumn("scope", F.col("market_id")),
    }

    def write_table(name: str) -> None:
        targets = {
            market_id: market_writers[market_id].location / f"{name}.parquet"
            for market_id in train_counts
        }
        write_partitions(tables[name].hint("rebalance", "scope"), "scope", targets)

    map_concurrently(spark, write_table, tables if train_counts else [])
    metrics_by_market = {
        row.market_id: row.asDict()
        for row in compute_errors(scored, "market_id").collect()
    }

    def write_report(market_id: int) -> None:
        metrics = metrics_by_market.get(market_id, {})
        market_writers[market_id].report(
            settings=asdict(als), n_train=train_counts.get(market_id, 0), **metrics
        )

    map_concurrently(spark, write_report, market_writers)


def _tables_by_scope(model: FactorModel) -> dict[str, DataFrame]:
    """Return the model's tables with each namespaced id unpacked into the original id and its ``scope``."""
    users, businesses = (
        vectors.withColumns(
            {"scope": F.col(f"{side}_id.scope"), f"{side}_id": F.col(f"{side}_id.id")}
        )
        for side, vectors in model.sides().items()
    )
    return FactorModel(users, businesses, model.rank).tables("scope")
