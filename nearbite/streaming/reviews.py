"""Streaming jobs that maintain review tables. Reviews are deduplicated, with no limit on late arrival."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.models.factor_model import FactorModel
from nearbite.operators.joins import broadcast_limit, estimate_key_bytes, skew_join
from nearbite.operators.ratings import (
    IS_LIKED,
    LOCAL_AREA,
    HAS_VALID_STARS,
    filter_complete_ratings,
    local_restaurants,
    get_restaurant_ids,
)
from nearbite.operators.spatial import Circle
from nearbite.sources.history import VersionStore, KeyedTable
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.review_files import write_parsed_records
from nearbite.sources.tables import InputSource, read_table
from nearbite.streaming.runner import TriggerSettings, read_input_stream, store_batches
from nearbite.workspace import (
    map_concurrently,
    materialize,
    materialize_with_metrics,
    tidy,
)

_RATINGS = "review_id string, business_id string, user_id string, stars int, date date"
_SCORES = "business_id string, n_ratings bigint, n_liked bigint, mean_stars double, last_date date"
_MONTHS = "month_start date, n_scored bigint, n_dropped bigint, squared_error double, rmse double"
_LEDGER = "file_id bigint, n_sound bigint, n_rejected bigint, stars_sum bigint, last_date date"


@tidy
def stream_local_ratings(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    area: Circle = LOCAL_AREA,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Append an area's new training ratings to ``batches`` and return all ratings written so far."""
    writer = OutputWriter(spark, output)
    batches = VersionStore(writer / "batches")
    local_ids = (
        local_restaurants(read_table(spark, data, "businesses"), area)
        .select("business_id")
        .distinct()
    )
    ratings = filter_complete_ratings(read_input_stream(spark, data, "reviews", pace))
    local_filter = _BusinessFilter(local_ids)
    ratings = local_filter.in_stream(
        ratings.select("review_id", "business_id", "user_id", "stars", "date")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with batches.writing(batch_id) as version:
            version.store(ratings=local_filter.in_batch(batch_df))

    store_batches(ratings.dropDuplicates(["review_id"]), batches, pace, write_batch)
    return batches.read_all("ratings", _RATINGS)


@tidy
def stream_restaurant_scores(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Upsert each restaurant's rating counts, mean stars and latest review date into the ``scores`` table."""
    writer = OutputWriter(spark, output)
    scores = KeyedTable(writer / "scores", ["business_id"])
    restaurant_filter = _BusinessFilter(
        get_restaurant_ids(read_table(spark, data, "businesses"))
    )
    reviews = read_input_stream(spark, data, "reviews", pace).where(HAS_VALID_STARS)
    rating_stats = (
        restaurant_filter.in_stream(
            reviews.select("review_id", "business_id", "stars", "date")
        )
        .dropDuplicates(["review_id"])
        .groupBy("business_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_if(F.expr(IS_LIKED)).alias("n_liked"),
            F.avg("stars").alias("mean_stars"),
            F.max("date").alias("last_date"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores.upsert(restaurant_filter.in_batch(batch_df), batch_id)

    store_batches(rating_stats, scores.history, pace, upsert_batch, mode="update")
    return scores.read(_SCORES)


@tidy
def stream_model_drift(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Track the saved model's RMSE and cold-start drop count by review month, to help decide when to retrain.

    Each version in ``monthly_errors`` adds one micro-batch to the running totals of the previous version.
    """
    writer = OutputWriter(spark, output)
    versions = VersionStore(writer / "monthly_errors")
    model = FactorModel.load(spark, data)
    # Materialize once, or every batch would rejoin keys to factors and be shuffled before Spark knows the model's size.
    users, businesses = map_concurrently(
        spark, materialize, [model.users, model.businesses]
    )
    model = replace(model, users=users, businesses=businesses)
    reviews = read_input_stream(spark, data, "reviews", pace).where(
        "stars IS NOT NULL AND date IS NOT NULL"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        errors = model.score(batch_df).selectExpr(
            "month_start",
            "bigint(prediction IS NOT NULL) AS n_scored",
            "bigint(prediction IS NULL) AS n_dropped",
            "pow(stars - prediction, 2) AS squared_error",
        )
        if batch_id:
            errors = errors.unionByName(
                versions[batch_id - 1].read("months").drop("rmse")
            )
        monthly_totals = errors.groupBy("month_start").agg(
            *(F.sum(name).alias(name) for name in errors.columns[1:])
        )
        with versions.writing(batch_id) as version:
            version.table(
                "months",
                monthly_totals.withColumn(
                    "rmse", F.expr("sqrt(try_divide(squared_error, n_scored))")
                ),
            )

    ratings = reviews.select("review_id", "user_id", "business_id", "stars", "date")
    # Truncate early: months have lower cardinality than dates, so they compress better in downstream shuffles.
    ratings_by_month = ratings.withColumn("month_start", F.trunc("date", "month")).drop(
        "date"
    )
    store_batches(
        ratings_by_month.dropDuplicates(["review_id"]), versions, pace, write_batch
    )
    latest_version = versions.latest()
    monthly_metrics = (
        latest_version.read("months")
        if latest_version
        else versions.read_all("months", _MONTHS)
    )
    return monthly_metrics.drop("squared_error")


@tidy
def stream_review_files(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Ingest each review CSV file exactly once as it arrives, and return per-file ingestion statistics.

    Each version in ``batches`` holds the typed ``reviews``, ``quarantine`` and ``ledger`` tables for one micro-batch.
    """
    writer = OutputWriter(spark, output)
    batches = VersionStore(writer / "batches")

    def write_batch(files: DataFrame, batch_id: int) -> None:
        with batches.writing(batch_id) as version:
            records = write_parsed_records(files, version)
            file_stats = records.groupBy("file_id").agg(
                F.expr("count_if(status = 'ok')").alias("n_sound"),
                F.expr("count_if(status NOT IN ('ok', 'header'))").alias("n_rejected"),
                F.zeroifnull(F.sum("stars")).alias("stars_sum"),
                F.max("date").alias("last_date"),
            )
            version.table("ledger", file_stats)

    store_batches(
        read_input_stream(spark, data, "review_files", pace), batches, pace, write_batch
    )
    return batches.read_all("ledger", _LEDGER)


class _BusinessFilter:
    """Filter rows to the businesses in ``ids``. Must be applied to both the stream and its micro-batches.

    If the IDs fit in a broadcast, the stream is filtered, keeping other businesses out of the state store. Otherwise
    each micro-batch is filtered, where AQE splits skewed partitions so the IDs do not need to be replicated.
    """

    def __init__(self, ids: DataFrame):
        self._ids, metrics = materialize_with_metrics(
            ids, n_bytes=F.zeroifnull(F.sum(estimate_key_bytes("business_id")))
        )
        self._are_few = metrics["n_bytes"] <= max(0, broadcast_limit(ids.sparkSession))

    def in_stream(self, rows: DataFrame) -> DataFrame:
        if not self._are_few:
            return rows
        return rows.join(F.broadcast(self._ids), "business_id", "left_semi").select(
            rows.columns
        )

    def in_batch(self, rows: DataFrame) -> DataFrame:
        return (
            rows
            if self._are_few
            else skew_join(rows, self._ids.hint("merge"), "business_id", "left_semi")
        )
