"""Parse review CSV files, where each row holds one whole file, including its header, in a ``content`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.functions.csv_text import (
    field_text,
    parse_as,
    split_fields,
    split_records,
)
from nearbite.functions.planning import evaluate_once
from nearbite.sources.csv_records import parse_csv_records
from nearbite.sources.outputs import OutputWriter, counts_by
from nearbite.sources.schemas import REVIEW_SCHEMA
from nearbite.workspace import repartition_if_needed

STATUSES = ("ok", "malformed", "missing_id", "bad_value")

# Candidate types for schema inference, narrowest first. Columns that match none of them fall back to string.
_INFERRED_TYPES = ("int", "double", "date")


def parse_review_files(files: DataFrame) -> DataFrame:
    """Return one row per CSV record, with the file's other columns, ``record_no`` and ``status``.

    Record 0 has status ``header`` and is emitted even for an empty file. Data records with status ``ok`` contain the
    typed review columns, resolved by header name. Rejected records contain ``rejected_text``.
    """
    positions = {
        f"{name}_place": F.expr(f"int(array_position(header, '{name}')) - 1")
        for name in REVIEW_SCHEMA
    }
    indexed_files = (
        _with_header(files)
        .withColumns({"n_fields": F.array_size("header"), **positions})
        .drop("header")
    )
    records = _explode_records(indexed_files).withColumn(
        "record", F.expr("if(record_no > 0, record, NULL)")
    )
    position_cols = {name: F.col(f"{name}_place") for name in REVIEW_SCHEMA}
    parsed = parse_csv_records(
        records,
        "record",
        REVIEW_SCHEMA,
        position_cols,
        F.col("n_fields"),
        bad_value_status="bad_value",
    )
    metadata_cols = {
        "record_no": F.zeroifnull("record_no"),
        "status": F.expr("if(record_no > 0, status, 'header')"),
    }
    return parsed.withColumns(metadata_cols).drop("n_fields", *positions)


def write_parsed_records(files: DataFrame, writer: OutputWriter) -> DataFrame:
    """Parse ``files`` into the ``reviews``, ``headers`` and ``quarantine`` tables and return all written records."""
    table_filters = {"reviews": "status = 'ok'", "headers": "status = 'header'"}
    return writer.sift(
        parse_review_files(repartition_if_needed(files)),
        table_filters,
        **counts_by("status", STATUSES),
    )


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed reviews with their file ID and record number."""
    return parsed.where("status = 'ok'").drop("status", "rejected_text", "source")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their file ID, record number, raw text and rejection reason."""
    return parsed.where("status NOT IN ('ok', 'header')").drop(*REVIEW_SCHEMA)


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each column of each file, and count the column's non-empty values.

    Records with malformed quoting or the wrong number of fields are ignored.
    """
    cells = (
        _explode_records(_with_header(files.select("file_id", "content")))
        .withColumn("fields", evaluate_once(split_fields(F.col("record"))))
        .where("array_size(fields) = array_size(header)")
        .select(
            "file_id",
            "header",
            "record_no",
            F.posexplode("fields").alias("place", "field"),
        )
        .selectExpr(
            "file_id",
            "place",
            "header[place] AS name",
            "if(record_no > 0, nullif(field, ''), NULL) AS value",
        )
    )
    # A cheap first-character check rules out most text before any regex is evaluated.
    is_parse_candidate = F.expr("value >= '-' AND value < ':'")
    column_stats = cells.groupBy("file_id", "place", "name").agg(
        F.count("value").alias("n_values"),
        *(
            F.count(F.when(is_parse_candidate, parse_as(F.col("value"), dtype))).alias(
                dtype
            )
            for dtype in _INFERRED_TYPES
        ),
    )
    matching_types = [
        F.expr(f"if(n_values > 0 AND `{dtype}` = n_values, '{dtype}', NULL)")
        for dtype in _INFERRED_TYPES
    ]
    return column_stats.select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        F.coalesce(field_text(F.col("name")), F.lit("")).alias("column_name"),
        F.coalesce(*matching_types, F.lit("string")).alias("inferred_type"),
        "n_values",
    )


def _with_header(files: DataFrame) -> DataFrame:
    split_files = files.withColumn("records", split_records(F.col("content"))).drop(
        "content"
    )
    return split_files.withColumn("header", split_fields(F.get("records", 0)))


def _explode_records(files: DataFrame) -> DataFrame:
    # With plain posexplode, Catalyst infers a filter for empty arrays, which splits each file a second time.
    return files.select(
        "*", F.posexplode_outer("records").alias("record_no", "record")
    ).drop("records")
