"""Set-similarity self-join that uses prefix filtering to find users with similar sets of businesses.

Businesses are ordered globally by ascending frequency. Two sets with enough overlap must then share members in their
*prefixes* (Bayardo et al. 2007; Wang et al. 2012), so only the prefixes are used to generate candidate pairs, which are
then verified against the full sets. Popular businesses sort last and rarely appear in a prefix. This suits ratings data
better than MinHash, where the most popular business would put a fixed fraction of all users in one bucket. It also has
no false negatives.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.functions.planning import evaluate_once
from nearbite.operators.joins import skew_join
from nearbite.operators.numbering import add_global_row_index
from nearbite.operators.sparse_product import sparse_product
from nearbite.workspace import materialize, run_concurrently

MEMBERS_PER_RECORD = 5_000

# A set's code packs its size above this many low bits, so tasks can apply the size filter using only the codes.
_SERIAL_BITS = 36
_MAX_ENCODED_SIZE = 2 ** (63 - _SERIAL_BITS) - 1


def find_similar_users(
    visits: DataFrame,
    threshold: float,
    min_size: int,
    members_per_record: int = MEMBERS_PER_RECORD,
) -> DataFrame:
    """Find user pairs with at least ``min_size`` businesses each and a Jaccard similarity of at least ``threshold``.

    ``visits`` must be unique on ``user_id`` and ``business_id``. Returns ``user_a``, ``user_b``, ``n_common`` and
    ``jaccard``, with the smaller id in ``user_a``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must lie in (0, 1], not {threshold}"
        )
    user_sets = _build_user_sets(materialize(visits), min_size, members_per_record)
    pairs = _candidate_pairs(user_sets, threshold, min_size)
    for side in "ab":
        columns = (
            f"{name} AS {name}_{side}" for name in ("user_id", "size", "members")
        )
        pairs = skew_join(
            pairs, user_sets.selectExpr(f"code AS {side}", *columns), side
        )
    # Drop record pairs below the threshold before aggregating, unless either record holds only part of its set.
    is_partial = "size(members_a) < size_a OR size(members_b) < size_b"
    return (
        pairs.withColumn(
            "shared",
            evaluate_once(F.array_size(F.array_intersect("members_a", "members_b"))),
        )
        .where(
            f"if({is_partial}, shared > 0, shared / (size_a + size_b - shared) >= {threshold!r}D)"
        )
        .groupBy("user_id_a", "user_id_b", "size_a", "size_b")
        .agg(F.sum("shared").alias("n_common"))
        .selectExpr(
            "least(user_id_a, user_id_b) AS user_a",
            "greatest(user_id_a, user_id_b) AS user_b",
            "n_common",
            "n_common / (size_a + size_b - n_common) AS jaccard",
        )
        .where(F.col("jaccard") >= threshold)
    )


def _build_user_sets(
    visits: DataFrame, min_size: int, members_per_record: int
) -> DataFrame:
    """Build each user's ``code``, ``size`` and ``members``, a sorted array of business indices, least frequent first.

    Oversized sets are chunked into several records, each with the ``offset`` of its first member.
    """
    set_sizes = visits.groupBy("user_id").count().where(f"count >= {min_size}")
    (items, _), (users, _) = run_concurrently(
        visits.sparkSession,
        lambda: add_global_row_index(
            visits.groupBy("business_id").count(), ["count", "business_id"], "item"
        ),
        lambda: add_global_row_index(set_sizes, ["count", "user_id"], "serial"),
    )
    code_expr = (
        f"shiftleft(least(count, {_MAX_ENCODED_SIZE}), {_SERIAL_BITS}) + serial AS code"
    )
    user_items = skew_join(visits, items.drop("count"), "business_id")
    user_items = skew_join(
        user_items, users.selectExpr("user_id", "count AS size", code_expr), "user_id"
    ).drop("business_id")
    chunked = user_items.where(f"size <= {members_per_record}").selectExpr(
        "*", "0L AS offset"
    )
    if not users.where(f"count > {members_per_record}").isEmpty():
        oversized, _ = add_global_row_index(
            user_items.where(f"size > {members_per_record}"), ["code", "item"], "place"
        )
        oversized = skew_join(
            oversized,
            oversized.groupBy("code").agg(F.min("place").alias("first")),
            "code",
        )
        offset_expr = f"(place - first) DIV {members_per_record} * {members_per_record}"
        chunked = chunked.union(oversized.selectExpr(*user_items.columns, offset_expr))
    grouped = chunked.repartition("code", "offset").groupBy(
        "code", "offset", "user_id", "size"
    )
    return materialize(grouped.agg(F.expr("sort_array(collect_list(item)) AS members")))


def _candidate_pairs(
    user_sets: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Return pairs of set codes ``a`` > ``b`` that pass the prefix and size filters. No similar pair is missed."""
    # Extending the prefix by one and requiring two shared members eliminates nearly all chance overlaps.
    min_common = min(2, math.ceil(threshold * max(min_size, 1) - 1e-9))

    def explode_prefix(side: str, min_overlap_ratio: float) -> DataFrame:
        prefix_length = (
            f"size - ceil({min_overlap_ratio - 1e-9!r}D * size) + {min_common}"
        )
        prefix = f"slice(members, 1, int(least(size(members), greatest(0, {prefix_length} - offset))))"
        return user_sets.selectExpr(
            f"code AS {side}", f"explode({prefix}) AS via", "1 AS value"
        )

    def passes_size_filter(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (b < a) & (b >> _SERIAL_BITS >= (threshold - 1e-9) * (a >> _SERIAL_BITS))

    prefixes_a = explode_prefix("a", threshold)
    prefixes_b = explode_prefix("b", 2 * threshold / (1 + threshold))
    return sparse_product(
        prefixes_a, prefixes_b, min_common=min_common, keep=passes_size_filter
    ).select("a", "b")
