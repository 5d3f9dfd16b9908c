"""Ratings sent from the app as JSON: ``{"user_id": ..., "reviews": [{"business_id": ..., "stars": ...}]}``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.functions.json_values import identifier_at, integer_at, parse_document
from nearbite.functions.planning import evaluate_once
from nearbite.workspace import materialize, session_settings

# Ordering columns for selecting the latest rating per user and business; the row that sorts highest is the latest.
RECENCY_COLUMNS = ("sent_at", "submission_id", "entry_no")

# JSON allows duplicate keys; the last value is used.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_IS_VALID_ENTRY = "business_id IS NOT NULL AND stars IS NOT NULL"


def parse_payloads(submissions: DataFrame) -> DataFrame:
    """Add ``is_well_formed``, ``user_id`` and the ``entries`` array to a batch or streaming DataFrame.

    A payload is well-formed if it is a JSON object with a ``reviews`` array and a string or integer ``user_id``.
    The raw ``payload`` is retained only for malformed rows. Evaluate the result with :data:`JSON_SETTINGS` applied.
    """
    document = F.col("document")
    entries = F.transform(
        F.try_variant_get(document, "$.reviews", "array<variant>"), _parse_entry
    )
    return (
        submissions.withColumn(
            "document", evaluate_once(parse_document(F.col("payload")))
        )
        .withColumns(
            {"user_id": identifier_at(document, "$.user_id"), "entries": entries}
        )
        .withColumn(
            "is_well_formed", F.expr("user_id IS NOT NULL AND entries IS NOT NULL")
        )
        .withColumn("payload", F.expr("if(is_well_formed, NULL, payload)"))
        .drop("document")
    )


@dataclass(frozen=True)
class Submissions:
    """Views over the output of :func:`parse_payloads`."""

    parsed: DataFrame

    @classmethod
    def parse(cls, submissions: DataFrame) -> Submissions:
        """Deduplicate and parse submissions, materializing the result for reuse across views."""
        with session_settings(submissions.sparkSession, JSON_SETTINGS):
            return cls(materialize(parse_payloads(submissions.distinct())))

    def well_formed(self) -> DataFrame:
        """Return ``submission_id``, ``sent_at``, ``user_id`` and ``entries`` (possibly empty) for well-formed rows."""
        return self.parsed.where("is_well_formed").select(
            "submission_id", "sent_at", "user_id", "entries"
        )

    def malformed(self) -> DataFrame:
        """Return the submissions to quarantine, with their raw payloads."""
        return self.parsed.where("NOT is_well_formed").drop(
            "is_well_formed", "user_id", "entries"
        )

    def entries(self) -> DataFrame:
        """Return one row per entry, with a 1-based ``entry_no``. Unparseable business IDs and stars are null."""
        return (
            self.well_formed()
            .select("*", F.posexplode("entries").alias("place", "entry"))
            .selectExpr(
                "submission_id",
                "sent_at",
                "place + 1 AS entry_no",
                "user_id",
                "entry.*",
            )
        )

    def ratings(self) -> DataFrame:
        """Return the entries that have a business ID and numeric stars."""
        return self.entries().where(_IS_VALID_ENTRY)

    def unusable_entries(self) -> DataFrame:
        return self.entries().where(f"NOT ({_IS_VALID_ENTRY})")


def _parse_entry(entry: Column) -> Column:
    return F.struct(
        identifier_at(entry, "$.business_id").alias("business_id"),
        integer_at(entry, "$.stars").alias("stars"),
    )
