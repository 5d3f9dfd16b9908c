"""Ingest raw CSV and JSON into typed tables, accounting for every line, record and document, and export to CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.functions.csv_text import split_verbatim
from nearbite.plans.inputs import read_submissions
from nearbite.sources import business_lines, review_files
from nearbite.sources.csv_files import read_csv
from nearbite.sources.outputs import Folder, OutputWriter, counts_by
from nearbite.sources.schemas import BUSINESS_SCHEMA, REVIEW_SCHEMA, SCHEMAS
from nearbite.sources.tables import InputSource, read_table
from nearbite.workspace import repartition_if_needed, tidy


@tidy
def business_csv_ingest(
    spark: SparkSession, data: InputSource, *, output: Folder = None
) -> DataFrame:
    """Ingest a release of the business listing from CSV lines, with a status for each line.

    Writes the typed rows to ``release.parquet``, and invalid lines with their raw text to ``quarantine.parquet``.
    """
    writer = OutputWriter(spark, output)
    lines = business_lines.parse_business_lines(
        repartition_if_needed(read_table(spark, data, "business_lines"))
    )
    table_filters = {"release": "status = 'ok'", "headers": "status = 'header'"}
    lines = writer.sift(
        lines, table_filters, **counts_by("status", business_lines.STATUSES)
    )
    writer.report()
    return lines.select("line_id", "status", *BUSINESS_SCHEMA)


@tidy
def review_csv_ingest(
    spark: SparkSession, data: InputSource, *, output: Folder = None
) -> DataFrame:
    """Ingest review CSV files, handling multiline text and header drift, with a status for each record.

    Writes the typed rows to ``reviews.parquet``, and invalid records with their raw text to ``quarantine.parquet``.
    """
    writer = OutputWriter(spark, output)
    records = review_files.write_parsed_records(
        read_table(spark, data, "review_files"), writer
    )
    writer.report()
    return records.where("record_no > 0").select(
        "file_id", "record_no", "status", *REVIEW_SCHEMA
    )


@tidy
def json_ratings_ingest(
    spark: SparkSession, data: InputSource, *, output: Folder = None
) -> DataFrame:
    """Flatten user-submitted JSON documents into one row per rating, with stars truncated to integers.

    Writes the ratings to ``ratings.parquet``, and malformed payloads to ``quarantine.parquet``.
    """
    writer = OutputWriter(spark, output)
    submissions = read_submissions(spark, data)
    ratings, _ = writer.tables(
        ratings=submissions.entries(), quarantine=submissions.malformed()
    )
    writer.report()
    return ratings.drop("sent_at")


@tidy
def submitted_star_counts(spark: SparkSession, data: InputSource) -> DataFrame:
    """Count submitted entries by truncated star rating. Non-numeric ratings are counted under null."""
    return (
        read_submissions(spark, data)
        .entries()
        .groupBy("stars")
        .agg(F.count("*").alias("n_entries"))
    )


@tidy
def csv_type_inference(spark: SparkSession, data: InputSource) -> DataFrame:
    """Infer the column types of each review file from its values, to detect schema drift."""
    return review_files.infer_column_types(
        repartition_if_needed(read_table(spark, data, "review_files"))
    )


@tidy
def quoted_line_fields(spark: SparkSession, data: InputSource) -> DataFrame:
    """Preview each raw business line: count its fields and concatenate the second and third, preserving quotes."""
    lines = read_table(spark, data, "business_lines").withColumn(
        "fields", split_verbatim(F.col("line"))
    )
    return lines.selectExpr(
        "line_id",
        "array_size(fields) AS n_fields",
        "concat(get(fields, 1), ', ', get(fields, 2)) AS joined",
    )


@tidy
def reviews_csv_export(
    spark: SparkSession, data: InputSource, *, output: Folder = None
) -> DataFrame:
    """Export all reviews to ``reviews.csv`` and return the rows read back from it.

    The round trip preserves every value, except that empty strings become null.
    """
    return _round_trip_csv(OutputWriter(spark, output), data, "reviews")


@tidy
def listing_csv_export(
    spark: SparkSession, data: InputSource, *, output: Folder = None
) -> DataFrame:
    """Write the business listing to ``businesses.csv``, and return what reading those files gives."""
    return _round_trip_csv(OutputWriter(spark, output), data, "businesses")


def _round_trip_csv(
    writer: OutputWriter, data: InputSource, table_name: str
) -> DataFrame:
    (path,) = writer.csv(**{table_name: read_table(writer.spark, data, table_name)})
    writer.report()
    return read_csv(writer.spark, path, SCHEMAS[table_name], same_header=True)
