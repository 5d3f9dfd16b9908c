"""Export formats for ranked recommendations. Each list is short, so it is safe to collect into a single row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nest_lists(
    ranked_df: DataFrame, group_keys: Sequence[str], item_column: str = "business_id"
) -> DataFrame:
    """Return one row per group with a ``recommendations`` array of ``item_column`` and ``score``, ordered by rank."""
    sorted_expr = f"array_sort(collect_list(struct(rank, {item_column}, score)))"
    entries_expr = f"transform({sorted_expr}, entry -> named_struct('{item_column}', entry.{item_column}, 'score', entry.score))"
    return ranked_df.groupBy(*group_keys).agg(
        F.expr(entries_expr).alias("recommendations")
    )


def flatten_lists(nested_df: DataFrame) -> DataFrame:
    """Explode each list into one row per entry, with a 1-based ``rank``. Inverse of :func:`nest_lists`."""
    group_keys = [name for name in nested_df.columns if name != "recommendations"]
    exploded_df = nested_df.select(
        *group_keys, F.posexplode("recommendations").alias("place", "entry")
    )
    return exploded_df.selectExpr(*group_keys, "place + 1 AS rank", "entry.*")


def serialize_lists(
    ranked_df: DataFrame, group_keys: Sequence[str], item_column: str = "business_id"
) -> DataFrame:
    """Apply :func:`nest_lists` and serialize each list as a JSON string, so it can be stored in a CSV field."""
    return nest_lists(ranked_df, group_keys, item_column).withColumn(
        "recommendations", F.to_json("recommendations")
    )


def parse_encoded_lists(serialized_df: DataFrame) -> DataFrame:
    """Parse JSON lists of ``business_idx`` entries back into the arrays produced by :func:`nest_lists`."""
    entries = F.from_json(
        "recommendations",
        "array<struct<business_idx: bigint, score: double>>",
        {"mode": "FAILFAST"},
    )
    return serialized_df.withColumn("recommendations", entries)


def build_score_documents(ranked_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return one row per group with a ``recommendations`` map from business id to score.

    Columns and map keys are in code-point order, so the rows serialize to JSON documents with sorted keys.
    """
    score_map = F.expr(
        "map_from_entries(array_sort(collect_list(struct(business_id, score))))"
    )
    documents = ranked_df.groupBy(*group_keys).agg(score_map.alias("recommendations"))
    return documents.select(*sorted(documents.columns))


def explode_score_documents(documents: DataFrame) -> DataFrame:
    """Invert :func:`build_score_documents`. ``key_position`` is an entry's 1-based position in its document."""
    entries_expr = """transform(map_entries(recommendations), (entry, place) -> named_struct(
        'descent', -entry.value, 'business_id', entry.key, 'score', entry.value, 'key_position', place + 1))"""
    return flatten_lists(
        documents.withColumn("recommendations", F.expr(f"array_sort({entries_expr})"))
    ).drop("descent")
