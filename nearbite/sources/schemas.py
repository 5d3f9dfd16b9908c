"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping

BUSINESS_SCHEMA = {
    "business_id": "string",
    "name": "string",
    "neighborhood": "string",
    "latitude": "double",
    "longitude": "double",
    "categories": "string",
}

REVIEW_SCHEMA = {
    "review_id": "string",
    "user_id": "string",
    "business_id": "string",
    "stars": "int",
    "date": "date",
    "text": "string",
    "useful": "int",
    "funny": "int",
    "cool": "int",
}

RATING_SCHEMA = {"business_id": "string", "user_id": "string", "stars": "int"}

ENCODED_RATING_SCHEMA = {"business_idx": "bigint", "user_idx": "bigint", "stars": "int"}

# Ratings produced by MLlib's indexer, which writes indices as doubles (e.g. 148.0).
INDEXED_RATING_SCHEMA = {
    "user_id": "string",
    "business_id": "string",
    "int_user_id": "double",
    "int_business_id": "double",
}

CATALOG_ENTRY_SCHEMA = {
    "business_idx": "bigint",
    "name": "string",
    "latitude": "double",
    "longitude": "double",
    "business_id": "string",
}

ENCODED_LIST_SCHEMA = {"user_idx": "bigint", "recommendations": "string"}

SCHEMAS = {
    "businesses": BUSINESS_SCHEMA,
    "reviews": REVIEW_SCHEMA,
    "business_lines": {"line_id": "bigint", "line": "string"},
    "review_files": {
        "file_id": "bigint",
        "landed_at": "timestamp_ntz",
        "content": "string",
    },
    "submissions": {
        "submission_id": "bigint",
        "sent_at": "timestamp_ntz",
        "payload": "string",
    },
    "rec_requests": {
        "request_id": "bigint",
        "user_id": "string",
        "requested_at": "timestamp_ntz",
        "latitude": "double",
        "longitude": "double",
        "radius_km": "double",
    },
    "markets": {
        "market_id": "bigint",
        "name": "string",
        "latitude": "double",
        "longitude": "double",
        "radius_km": "double",
    },
    "saved_user_keys": {"user_idx": "bigint", "user_id": "string"},
    "saved_business_keys": {"business_idx": "bigint", "business_id": "string"},
    "saved_user_factors": {"user_idx": "bigint", "features": "array<float>"},
    "saved_business_factors": {"business_idx": "bigint", "features": "array<float>"},
}


class MissingColumnError(ValueError):
    """Raised when a table is missing a column required by its schema."""


def require_columns(
    actual_columns: list[str], schema: Mapping[str, str], table: str
) -> None:
    """Raise :class:`MissingColumnError` for ``table`` if any column in ``schema`` is not in ``actual_columns``."""
    if missing := [name for name in schema if name not in actual_columns]:
        raise MissingColumnError(f"{table} lacks the columns {', '.join(missing)}")


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"
