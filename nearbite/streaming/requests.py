"""Streaming jobs for recommendation requests. Requests are deduplicated by ID, with no limit on late arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.models.factor_model import FactorModel
from nearbite.operators.joins import skew_join
from nearbite.sources.history import VersionStore
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.recommendation_documents import (
    explode_score_documents,
    build_score_documents,
)
from nearbite.sources.submissions import Submissions
from nearbite.sources.tables import InputSource
from nearbite.streaming.runner import (
    TriggerSettings,
    append_to_table,
    read_input_stream,
    read_submission_stream,
    store_batches,
)
from nearbite.workspace import materialize, run_concurrently, tidy

_RESPONSE_SCHEMA = (
    "recommendations map<string, double>, request_id bigint, user_id string"
)
_MICROS_PER_SECOND = 1_000_000


@tidy
def stream_request_recommendations(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    k: int = 5,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Serve each request its user's top ``k`` from the saved model, and return one row per recommendation served.

    Each version in ``outbox`` holds one micro-batch: a JSON document per response, plus the ``unanswered`` requests.
    """
    writer = OutputWriter(spark, output)
    outbox = VersionStore(writer / "outbox")
    model = FactorModel.load(spark, data)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        requests = materialize(batch_df)

        def build_responses() -> DataFrame:
            documents = build_score_documents(
                model.for_users(requests).recommend(k), ["user_id"]
            )
            return skew_join(requests, documents, "user_id").select(
                "recommendations", "request_id", "user_id"
            )

        with outbox.writing(batch_id) as version:
            run_concurrently(
                spark,
                lambda: version.json("answers", build_responses()),
                lambda: version.table(
                    "unanswered",
                    skew_join(requests, model.users, "user_id", "left_anti"),
                ),
            )

    store_batches(_read_request_stream(spark, data, pace), outbox, pace, write_batch)
    recommendations = explode_score_documents(
        outbox.read_all("answers", _RESPONSE_SCHEMA, "json")
    )
    return recommendations.select(
        "request_id", "rank", "user_id", "business_id", "score"
    )


@tidy
def stream_requests_after_submission(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    within_seconds: int = 3_600,
    pace: TriggerSettings = TriggerSettings(),
) -> DataFrame:
    """Join requests to the same user's recent submissions, to flag responses that need a fresher model.

    Time is divided into buckets of ``within_seconds``, and each submission is replicated to its own bucket and the
    next. Joining on user and bucket reduces skew from highly active users. Appends to ``matches.parquet``.
    """
    window_micros = within_seconds * _MICROS_PER_SECOND
    requests = _read_request_stream(spark, data, pace).where("user_id IS NOT NULL")
    request_events = requests.select(
        "request_id", "user_id", _to_epoch_micros("requested_at").alias("asked_at")
    )
    submissions = Submissions(read_submission_stream(spark, data, pace)).well_formed()
    submissions = submissions.withColumns(
        {"sent_at": _to_epoch_micros("sent_at"), "n_entries": F.array_size("entries")}
    ).drop("entries")
    bucket_start = f"sent_at - pmod(sent_at, {window_micros})"
    bucketed_submissions = submissions.withColumn(
        "slot",
        F.expr(f"explode(array({bucket_start}, {bucket_start} + {window_micros}))"),
    )
    matches = (
        request_events.withColumn(
            "slot", F.expr(f"asked_at - pmod(asked_at, {window_micros})")
        )
        .join(bucketed_submissions, ["user_id", "slot"])
        .where(f"asked_at >= sent_at AND asked_at < sent_at + {window_micros}")
        .withColumn(
            "wait_seconds", F.expr(f"(asked_at - sent_at) DIV {_MICROS_PER_SECOND}")
        )
        .select("request_id", "submission_id", "user_id", "wait_seconds", "n_entries")
    )
    return append_to_table(matches, OutputWriter(spark, output), pace, "matches")


def _read_request_stream(
    spark: SparkSession, data: InputSource, pace: TriggerSettings
) -> DataFrame:
    requests = read_input_stream(spark, data, "rec_requests", pace).select(
        "request_id", "user_id", "requested_at"
    )
    return requests.dropDuplicates(["request_id"])


def _to_epoch_micros(column: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch, independent of the session time zone."""
    seconds = f"unix_date(date({column})) * 86400L + hour({column}) * 3600 + minute({column}) * 60"
    return F.expr(
        f"({seconds}) * {_MICROS_PER_SECOND} + bigint(extract(SECOND FROM {column}) * {_MICROS_PER_SECOND})"
    )
