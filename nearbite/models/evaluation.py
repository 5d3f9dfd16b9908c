"""Evaluation metrics for rating predictions and ranked recommendations."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.models.factor_model import FactorModel
from nearbite.operators.encoding import SIDES
from nearbite.operators.joins import skew_join


def error_metrics() -> dict[str, Column]:
    """Return aggregate expressions over ``stars`` and ``prediction``. RMSE and MAE exclude null predictions."""
    metrics = {
        "n_scored": "count(prediction)",
        "n_dropped": "count(*) - count(prediction)",
        "rmse": "sqrt(avg(pow(stars - prediction, 2)))",
        "mae": "avg(abs(stars - prediction))",
    }
    return {name: F.expr(sql).alias(name) for name, sql in metrics.items()}


def compute_errors(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute :func:`error_metrics` per group, or over all rows if no ``group_cols`` are given."""
    return predictions.groupBy(*group_cols).agg(*error_metrics().values())


@dataclass(frozen=True)
class FitMetrics:
    """Row counts and RMSE for a model's training ratings and the held-out ratings it can score."""

    n_train: int
    n_scored: int
    n_dropped: int
    train_rmse: float | None
    test_rmse: float | None

    @classmethod
    def reported(cls, report: dict) -> FitMetrics:
        """Read the metrics from a training job's report."""
        return cls(**{field.name: report[field.name] for field in fields(cls)})

    def columns(self, *names: str) -> list[Column]:
        """Return the named metrics as literal columns."""
        return [
            F.lit(getattr(self, name))
            .cast("bigint" if name.startswith("n_") else "double")
            .alias(name)
            for name in names
        ]


def evaluate_fit(model: FactorModel, ratings: DataFrame) -> FitMetrics:
    """Evaluate a model on the train and test splits, as marked by ``is_train``, in one pass."""
    metrics_by_split = {
        row.is_train: row.asDict()
        for row in compute_errors(model.score(ratings), "is_train").collect()
    }
    train = metrics_by_split.get(True, {})
    test = metrics_by_split.get(False, {})
    return FitMetrics(
        train.get("n_scored", 0),
        test.get("n_scored", 0),
        test.get("n_dropped", 0),
        train.get("rmse"),
        test.get("rmse"),
    )


def mean_predictor_errors(ratings: DataFrame) -> DataFrame:
    """Compute errors for the global, user and business training-mean baselines, one row per ``predictor``.

    As with a factor model, only held-out ratings whose user and business both appear in the training set are scored.
    """
    train_df = ratings.where("is_train")
    test_df = ratings.where("NOT is_train")
    test_df = test_df.withColumn("global_mean", train_df.agg(F.avg("stars")).scalar())
    for side in SIDES:
        means = train_df.groupBy(f"{side}_id").agg(F.avg("stars").alias(f"{side}_mean"))
        test_df = skew_join(test_df, means, f"{side}_id")
    metric_structs = (
        f"named_struct('predictor', '{predictor}', 'n_scored', count(*),"
        f" 'rmse', sqrt(avg(pow(stars - {predictor}, 2))), 'mae', avg(abs(stars - {predictor})))"
        for predictor in ("global_mean", "user_mean", "business_mean")
    )
    return test_df.agg(
        F.expr(f"array({', '.join(metric_structs)})").alias("rows")
    ).select(F.inline("rows"))


def ranking_metrics(
    ranked_df: DataFrame, relevant_df: DataFrame, k: int, *, with_hits: bool = False
) -> DataFrame:
    """Compute precision, recall and NDCG at ``k`` for each user with at least one relevant business.

    ``relevant_df`` must be unique on ``user_id`` and ``business_id``. ``with_hits`` adds ``hit_ranks``, the ranks of
    the relevant businesses in each user's list.
    """
    # Shuffle each list as one row. Joining on both ids would spread it across partitions and repeat the user id.
    ranked_lists = ranked_df.groupBy("user_id").agg(
        F.expr("collect_list(struct(business_id, rank)) AS _entries")
    )
    ranks = F.expr(
        "transform(filter(_entries, entry -> entry.business_id = business_id), entry -> entry.rank)"
    )
    ideal_dcg = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    return (
        relevant_df.join(ranked_lists, "user_id", "left")
        .withColumn("rank", F.explode_outer(ranks))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_liked"),
            F.count("rank").alias("n_hits"),
            F.expr("zeroifnull(sum(1 / log2(rank + 1)))").alias("gain"),
            F.collect_list("rank").alias("hit_ranks"),
        )
        .withColumn(
            "ideal_gain", F.get(ideal_dcg, F.expr(f"int(least(n_liked, {k})) - 1"))
        )
        .selectExpr(
            "user_id",
            "n_liked",
            "n_hits",
            f"n_hits / {k} AS precision_at_{k}",
            f"n_hits / n_liked AS recall_at_{k}",
            f"gain / ideal_gain AS ndcg_at_{k}",
            *(["sort_array(hit_ranks) AS hit_ranks"] if with_hits else []),
        )
    )
