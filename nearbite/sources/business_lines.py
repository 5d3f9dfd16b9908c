"""Parse a release of the business listing from raw CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.operators.ranking import latest_per_key
from nearbite.sources.csv_records import parse_csv_records
from nearbite.sources.schemas import BUSINESS_SCHEMA

STATUSES = ("ok", "header", "malformed", "missing_id", "bad_number")


def parse_business_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` plus typed business columns if it is ``ok``, or ``rejected_text`` otherwise."""
    field_indices = {name: F.lit(index) for index, name in enumerate(BUSINESS_SCHEMA)}
    parsed_df = parse_csv_records(
        lines,
        "line",
        BUSINESS_SCHEMA,
        field_indices,
        F.lit(len(BUSINESS_SCHEMA)),
        bad_value_status="bad_number",
    )
    is_header = F.col("rejected_text") == ",".join(BUSINESS_SCHEMA)
    return parsed_df.withColumn(
        "status", F.when(is_header, "header").otherwise(F.col("status"))
    )


def get_latest_businesses(parsed_df: DataFrame) -> DataFrame:
    """Return one row per business, taken from its last valid line."""
    return latest_per_key(
        parsed_df.where("status = 'ok'"), ["business_id"], ["line_id"]
    ).select(*BUSINESS_SCHEMA)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and reason. Headers are expected, so they are excluded."""
    return parsed_df.where("status NOT IN ('ok', 'header')").drop(*BUSINESS_SCHEMA)
