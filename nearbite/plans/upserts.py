"""Jobs that upsert incoming data into stored tables.

Each job maintains its table in its output folder. The first run initialises the table from the data folder; every run
then merges the incoming data. Runs are atomic, and rerunning on the same input changes no values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.operators.encoding import SIDES, select_entities, encode_new_ids
from nearbite.operators.joins import skew_join, union_by_name
from nearbite.operators.ranking import latest_per_key
from nearbite.operators.ratings import filter_complete_ratings, deduplicate_reviews
from nearbite.plans.inputs import REVIEW_KEYS
from nearbite.sources.business_lines import (
    parse_business_lines,
    get_latest_businesses,
    get_rejected_lines,
)
from nearbite.sources.history import VersionStore, KeyedTable
from nearbite.sources.outputs import Folder, OutputWriter, counts_by
from nearbite.sources.review_files import (
    parse_review_files,
    get_valid_records,
    get_rejected_records,
)
from nearbite.sources.schemas import BUSINESS_SCHEMA
from nearbite.sources.submissions import RECENCY_COLUMNS, Submissions
from nearbite.sources.tables import InputSource, read_tables
from nearbite.workspace import (
    discard,
    materialize,
    run_concurrently,
    repartition_if_needed,
    tidy,
)

_LISTING_ACTIONS = ("inserted", "updated", "unchanged", "absent")
_RECORD_RECENCY_COLUMNS = ("landed_at", "file_id", "record_no")
_RATING_KEYS = ["user_id", "business_id"]
# Nulls sort as oldest, so submitted ratings always take precedence over reviews.
_RATING_RECENCY_COLUMNS = (*RECENCY_COLUMNS, "date", "review_id")


@tidy
def business_catalog_upsert(
    spark: SparkSession, data: InputSource, *, output: Folder = None
) -> DataFrame:
    """Upsert a new release of the business listing and return each business with its merge action.

    The last valid line for a business overwrites all its values. Businesses missing from the release are retained.
    Only inserted and updated rows are written to the ``listing`` table.
    """
    writer = OutputWriter(spark, output)
    businesses, lines = read_tables(spark, data, "businesses", "business_lines")
    listing = KeyedTable(writer / "listing", ["business_id"])
    existing_df, parsed_df = run_concurrently(
        spark,
        lambda: listing.starting_from(businesses.distinct()),
        lambda: materialize(parse_business_lines(repartition_if_needed(lines))),
    )
    values_expr = f"struct({', '.join(name for name in BUSINESS_SCHEMA if name != 'business_id')})"
    action_expr = """CASE
        WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'absent' WHEN old = new THEN 'unchanged' ELSE 'updated'
        END AS action"""
    merged_df = (
        existing_df.selectExpr("business_id", f"{values_expr} AS old")
        .join(
            get_latest_businesses(parsed_df).selectExpr(
                "business_id", f"{values_expr} AS new"
            ),
            "business_id",
            "full",
        )
        .selectExpr("business_id", "coalesce(new, old) AS merged", action_expr)
        .select("business_id", "merged.*", "action")
    )
    merged_df = writer.table(
        "actions", merged_df, **counts_by("action", _LISTING_ACTIONS)
    )
    listing.upsert(
        merged_df.where("action IN ('inserted', 'updated')").drop("action"),
        quarantine=get_rejected_lines(parsed_df),
    )
    discard(parsed_df)
    writer.report()
    return merged_df


@tidy
def review_files_merge(
    spark: SparkSession, data: InputSource, *, output: Folder = None
) -> DataFrame:
    """Merge newly landed review files into the stored reviews, keeping the latest version of each review.

    Stored rows track their source file, so files can be merged in any order. Each merge into the ``stored_reviews``
    table also stores its rejected records and the ids of the processed files, which later runs skip.
    """
    writer = OutputWriter(spark, output)
    reviews, files = read_tables(spark, data, "reviews", "review_files")
    table = KeyedTable(
        writer / "stored_reviews", ["review_id"], _RECORD_RECENCY_COLUMNS
    )
    processed_files = table.history.read_all("merged_files", "file_id bigint")
    new_files = repartition_if_needed(files).join(
        processed_files, "file_id", "left_anti"
    )
    null_lineage_exprs = (
        "CAST(NULL AS timestamp_ntz) AS landed_at",
        "bigint(NULL) AS file_id",
        "int(NULL) AS record_no",
    )
    existing_df, records = run_concurrently(
        spark,
        lambda: table.starting_from(
            reviews.distinct().selectExpr("*", *null_lineage_exprs, "'kept' AS action")
        ),
        lambda: materialize(parse_review_files(new_files)),
    )
    initial_reviews = existing_df.where("action != 'inserted'").selectExpr(
        "review_id", "'replaced' AS action"
    )
    latest_df = latest_per_key(
        get_valid_records(records), ["review_id"], _RECORD_RECENCY_COLUMNS
    )
    latest_df = (
        latest_df.join(initial_reviews, "review_id", "left")
        .fillna({"action": "inserted"})
        .select(*existing_df.columns)
    )
    table.upsert(
        latest_df,
        merged_files=new_files.select("file_id"),
        quarantine=get_rejected_records(records),
    )
    discard(records)
    writer.report(**table.history.latest().read_report())
    return table.read().select(*REVIEW_KEYS, "stars", "date", "action", "file_id")


@tidy
def current_ratings_upsert(
    spark: SparkSession, data: InputSource, *, output: Folder = None
) -> DataFrame:
    """Maintain one current rating per user and business: the latest submission, falling back to the latest review.

    Each upsert into the ``current_ratings`` table records the submissions it applied, so none is counted twice.
    """
    writer = OutputWriter(spark, output)
    reviews, submissions = read_tables(spark, data, "reviews", "submissions")
    table = KeyedTable(writer / "current_ratings", _RATING_KEYS)
    applied_ids = table.history.read_all("applied_submissions", "submission_id bigint")
    historical_ratings = deduplicate_reviews(
        filter_complete_ratings(reviews), *_RATING_KEYS, "stars", "date"
    ).selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS sent_at",
        "bigint(NULL) AS submission_id",
        "int(NULL) AS entry_no",
        "1L AS n_versions",
    )
    existing_df, new_submissions = run_concurrently(
        spark,
        lambda: table.starting_from(_get_latest_ratings(historical_ratings)),
        lambda: Submissions.parse(
            skew_join(submissions, applied_ids, "submission_id", "left_anti")
        ),
    )
    submitted_ratings = new_submissions.ratings().selectExpr("*", "1L AS n_versions")
    matched_df = existing_df.join(
        submitted_ratings.select(*_RATING_KEYS).distinct(), _RATING_KEYS, "left_semi"
    )
    versions = matched_df.unionByName(submitted_ratings, allowMissingColumns=True)
    table.upsert(
        _get_latest_ratings(versions),
        applied_submissions=new_submissions.parsed.select("submission_id"),
    )
    discard(new_submissions.parsed)
    writer.report(**table.history.latest().read_report())
    source_expr = "if(submission_id IS NULL, 'review', 'submission') AS source"
    return table.read().selectExpr(*_RATING_KEYS, "stars", source_expr, "n_versions")


@tidy
def id_dictionary_extend(
    spark: SparkSession, data: InputSource, *, output: Folder = None
) -> DataFrame:
    """Assign indices to users and businesses missing from the saved model, preserving all existing indices.

    The first version in ``dictionaries`` copies the saved dictionaries. Each run adds a version with its new indices.
    """
    writer = OutputWriter(spark, output)
    reviews, *saved_keys = read_tables(
        spark, data, "reviews", *(f"saved_{side}_keys" for side in SIDES)
    )
    dictionaries = VersionStore(writer / "dictionaries")
    schema = "side string, entity_id string, idx bigint, is_new boolean"
    if not dictionaries.finished():
        initial_entries = (
            select_entities(keys, side, f"{side}_idx AS idx", "false AS is_new")
            for side, keys in zip(SIDES, saved_keys)
        )
        with dictionaries.writing() as version:
            version.table("entries", union_by_name(initial_entries))
    new_entries = encode_new_ids(dictionaries.read_all("entries", schema), reviews)
    with dictionaries.writing() as version:
        version.table("entries", new_entries.withColumn("is_new", F.lit(True)))
    writer.report(n_added=version.row_counts["entries"])
    return dictionaries.read_all("entries", schema)


def _get_latest_ratings(versions: DataFrame) -> DataFrame:
    latest_rating = F.max(F.struct(*_RATING_RECENCY_COLUMNS, "stars")).alias("newest")
    pairs = versions.groupBy(*_RATING_KEYS).agg(
        latest_rating, F.sum("n_versions").alias("n_versions")
    )
    return pairs.select(*_RATING_KEYS, "newest.*", "n_versions")
