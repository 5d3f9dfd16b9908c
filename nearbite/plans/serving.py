"""Jobs that serve ranked recommendations from the saved model without retraining. Ties are broken by ascending id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.models.factor_model import FactorModel, as_vectors, load_vectors
from nearbite.models.settings import QUICK, AlsSettings
from nearbite.models.training import fold_in, compute_score_contributions
from nearbite.operators.encoding import SIDES, decode
from nearbite.operators.joins import skew_join
from nearbite.operators.ratings import get_restaurant_ids
from nearbite.operators.search import DotProduct, top_matches
from nearbite.plans.inputs import read_model_and_tables, read_submissions
from nearbite.sources.csv_files import read_csv
from nearbite.sources.history import KeyedTable
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.recommendation_documents import (
    explode_score_documents,
    flatten_lists,
    serialize_lists,
    parse_encoded_lists,
    build_score_documents,
)
from nearbite.sources.schemas import ENCODED_LIST_SCHEMA
from nearbite.sources.tables import InputSource, read_tables
from nearbite.workspace import materialize, run_concurrently, tidy


@tidy
def recommend_all_users(
    spark: SparkSession, data: InputSource, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` businesses for every user in the model, including those already rated."""
    return FactorModel.load(spark, data).recommend(k)


@tidy
def approx_recommendations(
    spark: SparkSession,
    data: InputSource,
    *,
    k: int = 10,
    hit_share: float = 0.96,
    sample_share: float = 0.1,
) -> DataFrame:
    """Return an approximate top ``k`` for every user, with a recall of roughly ``hit_share`` or higher.

    Candidates are the businesses in the exact top ``k`` of a ``sample_share`` fraction of users; the sample grows if
    it is too small. In a large catalogue, the candidate set is a small subset of all businesses. Scores are exact.
    """
    return (
        FactorModel.load(spark, data)
        .shortlisted(k, hit_share, sample_share)
        .recommend(k)
    )


@tidy
def recommend_unrated(
    spark: SparkSession, data: InputSource, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` businesses for every user, excluding those already reviewed."""
    model, reviews = read_model_and_tables(spark, data, "reviews")
    return model.recommend(k, exclude=reviews)


@tidy
def restaurant_audience(
    spark: SparkSession, data: InputSource, *, k: int = 10
) -> DataFrame:
    """Return the ``k`` users with the highest predicted scores for each restaurant."""
    model, businesses = read_model_and_tables(spark, data, "businesses")
    return model.for_businesses(get_restaurant_ids(businesses)).audience(k)


@tidy
def recommend_from_saved_model(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    user_id: str | None = None,
    k: int = 5,
) -> DataFrame:
    """Export every user's top ``k`` with both the ids and the model's indices.

    Writes ``recommendations.csv`` with each user's index and encoded list, and ``chosen_user.json`` with the scores for
    ``user_id``, which defaults to the smallest user id.
    """
    writer = OutputWriter(spark, output)
    recommendations = FactorModel.load(spark, data).recommend(k, with_codes=True)
    recommendations = recommendations.select(
        "user_id", "rank", "business_id", "score", "user_idx", "business_idx"
    )
    recommendations = writer.table(
        "lists", recommendations, first_user_id=F.min("user_id")
    )
    first_user_id = writer.figures.pop("first_user_id")
    user_id = first_user_id if user_id is None else user_id
    run_concurrently(
        spark,
        lambda: writer.csv(
            recommendations=serialize_lists(
                recommendations, ["user_idx"], "business_idx"
            )
        ),
        lambda: writer.json(
            "chosen_user",
            build_score_documents(
                recommendations.where(F.col("user_id") == user_id), ["user_id"]
            ),
        ),
    )
    writer.report(chosen_user_id=user_id)
    return recommendations


@tidy
def export_coded_lists(
    spark: SparkSession, data: InputSource, *, output: Folder = None, k: int = 5
) -> DataFrame:
    """Write each user's code and coded top ``k`` to ``recommendations.csv``, and return the rows of that file."""
    writer = OutputWriter(spark, output)
    recommendations = FactorModel.load(spark, data).recommend(k, with_codes=True)
    (path,) = writer.csv(
        recommendations=serialize_lists(recommendations, ["user_idx"], "business_idx")
    )
    writer.report()
    return read_csv(spark, path, ENCODED_LIST_SCHEMA)


@tidy
def decode_exported_lists(
    spark: SparkSession, data: InputSource, *, exported: str
) -> DataFrame:
    """Flatten the encoded lists in the file ``exported`` to one row per entry, decoded to the saved model's ids."""
    recommendations = flatten_lists(
        parse_encoded_lists(read_csv(spark, exported, ENCODED_LIST_SCHEMA))
    )
    for side, dictionary in zip(
        SIDES, read_tables(spark, data, *(f"saved_{side}_keys" for side in SIDES))
    ):
        recommendations = decode(recommendations, dictionary, side)
    return recommendations.select("user_id", "rank", "business_id", "score")


@tidy
def export_score_documents(
    spark: SparkSession, data: InputSource, *, output: Folder = None, k: int = 5
) -> DataFrame:
    """Write every user's top ``k`` to ``recommendations.json``, and return one row per recommendation."""
    writer = OutputWriter(spark, output)
    documents = writer.json(
        "recommendations",
        build_score_documents(recommend_all_users(spark, data, k=k), ["user_id"]),
    )
    writer.report()
    return _flatten_documents(documents)


@tidy
def score_maps(spark: SparkSession, data: InputSource, *, k: int = 5) -> DataFrame:
    """Return every user's top ``k`` in the app's format: a JSON string mapping business id to score."""
    documents = build_score_documents(
        recommend_all_users(spark, data, k=k), ["user_id"]
    )
    return documents.select(
        "user_id", F.to_json("recommendations").alias("recommendations")
    )


@tidy
def recommend_for_users(
    spark: SparkSession, data: InputSource, *, output: Folder = None, k: int = 5
) -> DataFrame:
    """Export the top ``k`` for the users in ``rec_requests`` as JSON documents for the app.

    Writes ``recommendations.json`` and returns one row per recommendation. Users missing from the model are written to
    ``unknown_users.parquet``.
    """
    writer = OutputWriter(spark, output)
    model, requests = read_model_and_tables(spark, data, "rec_requests")
    unknown_users = (
        requests.select("user_id")
        .dropna()
        .distinct()
        .join(model.users, "user_id", "left_anti")
    )
    documents, _ = run_concurrently(
        spark,
        lambda: writer.json(
            "recommendations",
            build_score_documents(model.for_users(requests).recommend(k), ["user_id"]),
        ),
        lambda: writer.store(unknown_users=unknown_users),
    )
    writer.report()
    return _flatten_documents(documents)


@tidy
def fold_in_submitters(
    spark: SparkSession,
    data: InputSource,
    *,
    reg_param: float = QUICK.reg_param,
    k: int = 5,
) -> DataFrame:
    """Return each submitter's top ``k`` without retraining, using fold-in to fit user factors to their ratings."""
    return _recommend_with_fold_in(*_read_fold_in_inputs(spark, data, reg_param), k)


@tidy
def explain_recommendations(
    spark: SparkSession,
    data: InputSource,
    *,
    reg_param: float = QUICK.reg_param,
    k: int = 5,
) -> DataFrame:
    """Explain each submitter's top ``k`` by decomposing every score into contributions from the businesses they rated.

    A contribution is the score that would remain if all the user's other ratings were 0 stars. It may be negative.
    """
    ratings, business_factors, settings = _read_fold_in_inputs(spark, data, reg_param)
    recommendations = materialize(
        _recommend_with_fold_in(ratings, business_factors, settings, k).drop(
            "n_ratings"
        )
    )
    return compute_score_contributions(
        ratings, recommendations, business_factors, settings
    )


@tidy
def stale_recs_refresh(
    spark: SparkSession, data: InputSource, *, output: Folder = None, k: int = 5
) -> DataFrame:
    """Refresh stored recommendations that reference removed or non-restaurant businesses, and return the changes.

    The first run stores every user's top ``k`` in the ``lists`` table. Only users with a stale entry are recomputed,
    and only changed rows are upserted. A rank that can no longer be filled gets a null business and score.
    """
    writer = OutputWriter(spark, output)
    model, businesses = read_model_and_tables(spark, data, "businesses")
    table = KeyedTable(writer / "lists", ["user_id", "rank"])
    stored = table.read() if table.exists() else table.upsert(model.recommend(k))
    restaurant_ids = get_restaurant_ids(businesses)
    stale = skew_join(stored, restaurant_ids, "business_id", "left_anti")
    refreshed = model.for_users(stale).for_businesses(restaurant_ids).recommend(k)
    changes = (
        stored.join(stale.select("user_id"), "user_id", "left_semi")
        .selectExpr("user_id", "rank", "business_id AS old_business_id")
        .join(
            refreshed.toDF("user_id", "rank", "new_business_id", "new_score"),
            ["user_id", "rank"],
            "full",
        )
        .where("old_business_id IS DISTINCT FROM new_business_id")
    )
    changes = writer.table("changes", changes)
    table.upsert(changes.drop("old_business_id").toDF(*stored.columns))
    writer.report()
    return changes


def _read_fold_in_inputs(
    spark: SparkSession, data: InputSource, reg_param: float
) -> tuple[DataFrame, DataFrame, AlsSettings]:
    ((business_factors,), rank), submissions = run_concurrently(
        spark,
        lambda: load_vectors(spark, data, ["business"]),
        lambda: read_submissions(spark, data),
    )
    return (
        submissions.ratings(),
        business_factors,
        AlsSettings(rank=rank, reg_param=reg_param),
    )


def _recommend_with_fold_in(
    ratings: DataFrame, business_factors: DataFrame, settings: AlsSettings, k: int
) -> DataFrame:
    user_vectors = fold_in(ratings, business_factors, settings).selectExpr(
        "user_id", "n_ratings", "features AS vector"
    )
    recommendations = top_matches(
        user_vectors, as_vectors(business_factors, "business"), DotProduct(), k
    )
    return recommendations.select(
        "user_id", "rank", "business_id", "score", "n_ratings"
    )


def _flatten_documents(documents: DataFrame) -> DataFrame:
    return explode_score_documents(documents).select(
        "user_id", "business_id", "score", "rank", "key_position"
    )
