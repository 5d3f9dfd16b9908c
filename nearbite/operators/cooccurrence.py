"""Exact top-k item-item neighbours over the columns of a sparse user-business matrix.

Each user contributes a quadratic number of terms to the matrix's self-product, so the businesses of heavy users are
never fully paired. Instead the product is computed in two parts, each pruned to the top ``k`` within its tasks:

- Pairs that co-occur for a regular user have the heavy users' contributions added before they are ranked.
- For the remaining pairs, businesses with the same pattern of heavy-user ratings differ only in scale, so only the top
  few of each pattern are candidate neighbours.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.operators.hot_keys import find_hot_keys
from nearbite.operators.joins import skew_join, union_by_name
from nearbite.operators.numbering import add_global_row_index
from nearbite.operators.ranking import latest_per_key, top_k_per_group
from nearbite.operators.sparse_product import top_k_products, sparse_product
from nearbite.workspace import materialize, materialize_with_metrics

# Lower bound on the default heavy-user threshold, in businesses per user.
_MIN_HEAVY_USER_CELLS = 1_000


def find_cosine_neighbours(
    cells: DataFrame, k: int, min_common: int, prolific_cells: int | None = None
) -> DataFrame:
    """Return each business's top ``k`` neighbours by cosine similarity, requiring at least ``min_common`` shared users.

    ``cells`` has one ``value`` per ``user_id`` and ``business_id``. All-zero columns are excluded, and ties go to the
    smaller id. Returns ``business_id``, ``rank``, ``neighbour_id``, ``similarity`` and ``n_common``.

    Users with more than about ``prolific_cells`` businesses are treated as heavy, which only affects the query plan.
    The default, the square root of the cell count, bounds both a regular user's row size and the number of heavy users.
    """
    cells = materialize(cells)
    norms = (
        cells.groupBy("business_id")
        .agg(F.expr("sqrt(sum(pow(value, 2))) AS length"))
        .where("length > 0")
    )
    items, _ = add_global_row_index(norms, ["business_id"], "item")
    encoded = skew_join(cells, items, "business_id").selectExpr(
        "user_id", "item", "double(value)", "length"
    )
    top_k = _top_k_column_products(encoded, k, min_common, prolific_cells)
    decoded = _decode_business_ids(
        _decode_business_ids(top_k, items, "a", "business_id"),
        items,
        "b",
        "neighbour_id",
    )
    return decoded.selectExpr(
        "business_id", "rank", "neighbour_id", "product AS similarity", "n_common"
    )


def recommend_also_liked(
    reviews: DataFrame, k: int, n_neighbours: int, prolific_cells: int | None = None
) -> DataFrame:
    """Return each user's top ``k`` unreviewed businesses as ``user_id``, ``rank``, ``business_id`` and ``score``.

    ``reviews`` has one ``is_liked`` flag per ``user_id`` and ``business_id``. A pair of businesses is weighted by the
    number of users who like both. Scores sum these weights over the top ``n_neighbours`` of each liked business.
    """
    reviews = materialize(reviews)
    items, _ = add_global_row_index(
        reviews.select("business_id").distinct(), ["business_id"], "item"
    )
    encoded = materialize(skew_join(reviews, items, "business_id").drop("business_id"))
    likes = encoded.where("is_liked").selectExpr(
        "user_id", "item", "1D AS value", "1D AS length"
    )
    neighbours = materialize(
        _top_k_column_products(likes, n_neighbours, 1, prolific_cells)
    )
    # Exclude reviewed businesses with a -inf weight. Non-likes use the key ~item, which matches only the exclusion row.
    exclusions = items.selectExpr(
        "explode(array(item, ~item)) AS via", "item AS b", "double('-inf') AS value"
    )
    weights = exclusions.union(neighbours.select("a", "b", "product"))
    user_items = encoded.selectExpr(
        "user_id AS a", "if(is_liked, item, ~item) AS via", "1 AS value"
    )
    top_k = _decode_business_ids(
        sparse_product(user_items, weights, k=k).where("product > 0"),
        items,
        "b",
        "business_id",
    )
    return top_k.selectExpr(
        "a AS user_id", "rank", "business_id", "bigint(product) AS score"
    )


def _top_k_column_products(
    encoded: DataFrame, k: int, min_common: int, prolific_cells: int | None
) -> DataFrame:
    """Return the top ``k`` dot products for each ``item`` column, with values normalized by the column's ``length``."""
    encoded, metrics = materialize_with_metrics(encoded, n_cells=F.count("*"))
    threshold = prolific_cells or max(
        _MIN_HEAVY_USER_CELLS, math.isqrt(metrics["n_cells"])
    )
    heavy_users = find_hot_keys(encoded, "user_id", threshold)
    if heavy_users.isEmpty():
        cells = encoded.withColumnRenamed("user_id", "via")
        return _off_diagonal_products(cells, cells, k, min_common)

    heavy_users = materialize(
        heavy_users.selectExpr("user_id", "monotonically_increasing_id() AS via")
    )
    patterns = skew_join(encoded, heavy_users, "user_id").groupBy("item", "length")
    patterns = materialize(
        patterns.agg(F.expr("sort_array(collect_list(struct(via, value))) AS pattern"))
    )
    heavy_terms = "transform(coalesce(pattern, array()), cell -> struct(cell.via AS via, cell.value / length AS value))"
    regular = skew_join(
        skew_join(encoded, heavy_users, "user_id", "left_anti"),
        patterns.drop("length"),
        "item",
        "left",
    )
    regular = materialize(
        regular.selectExpr(
            "user_id AS via", "item", "value", "length", f"{heavy_terms} AS rest"
        )
    )
    regular_pairs = materialize(_off_diagonal_products(regular, regular, k, min_common))

    # The second part sees only heavy users' terms and can overestimate pairs. Widen k, as deduplication replaces those.
    n_extra = (
        regular_pairs.where("rank = 0")
        .groupBy("a")
        .count()
        .agg(F.zeroifnull(F.max("count")))
        .first()[0]
    )
    heavy_pairs = _heavy_user_products(
        patterns.where(f"size(pattern) >= {min_common}"), k + n_extra, min_common
    )
    return top_k_products(
        latest_per_key(
            regular_pairs.union(heavy_pairs).repartition("a"), ["a", "b"], ["n_common"]
        ),
        k,
    )


def _heavy_user_products(patterns: DataFrame, k: int, min_common: int) -> DataFrame:
    # Within a pattern, the smallest norms rank first for a positive product, the largest for a negative one, and the
    # lowest item codes for zero. Keep k + 1 candidates because one may be the query column itself.
    orderings = [["length", "item"]]
    if not patterns.where("array_min(pattern.value) <= 0").isEmpty():
        orderings += [[F.desc("length"), "item"], ["item"]]
    candidates = union_by_name(
        top_k_per_group(patterns, ["pattern"], order_by, k + 1)
        for order_by in orderings
    )
    candidates = materialize(candidates.drop("rank").distinct())
    left, right = (
        df.selectExpr("item", "length", "inline(pattern)")
        for df in (patterns, candidates)
    )
    return _off_diagonal_products(left, right, k, min_common)


def _off_diagonal_products(
    left: DataFrame, right: DataFrame, k: int, min_common: int
) -> DataFrame:
    left, right = (
        cells.withColumnRenamed("item", item_col)
        .withColumn("value", F.expr("value / length"))
        .drop("length")
        for item_col, cells in (("a", left), ("b", right))
    )
    return sparse_product(
        left, right, k=k, min_common=min_common, keep=lambda a, b: a != b
    )


def _decode_business_ids(
    df: DataFrame, items: DataFrame, code_col: str, id_col: str
) -> DataFrame:
    return skew_join(
        df,
        items.selectExpr(f"item AS {code_col}", f"business_id AS {id_col}"),
        code_col,
    )
