"""Jobs that build the user-restaurant rating matrix and analyse its structure."""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.models.biases import fit_biases
from nearbite.operators.encoding import build_dictionaries, count_ids
from nearbite.operators.graph import connected_components, compute_k_core
from nearbite.operators.matrix import (
    aggregate_rating_cells,
    build_sparse_rows,
    pivot_ratings,
)
from nearbite.operators.ratings import (
    filter_complete_ratings,
    get_restaurant_ratings,
    get_restaurant_reviews,
)
from nearbite.plans.inputs import read_restaurant_ratings, read_restaurant_interactions
from nearbite.sources.outputs import Folder, OutputWriter
from nearbite.sources.schemas import RATING_SCHEMA
from nearbite.sources.tables import InputSource, read_tables
from nearbite.workspace import discard, materialize, tidy


@tidy
def sparse_rating_matrix(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    prepared_ratings: str | None = None,
) -> DataFrame:
    """Build the rating matrix in coordinate (COO) format, indexed in id order. Ratings of the same cell are summed.

    Writes ``cells.parquet``, the id dictionaries ``user_keys.parquet`` and ``business_keys.parquet``, and each user's
    sparse row to ``user_rows.parquet``. ``prepared_ratings`` names ratings from a preparation job to use as input.
    """
    writer = OutputWriter(spark, output)
    ratings = materialize(
        read_restaurant_ratings(spark, data, prepared_ratings).select(*RATING_SCHEMA)
    )
    dictionaries = build_dictionaries(ratings)
    n_users = dictionaries.sizes["user"]
    n_businesses = dictionaries.sizes["business"]
    cells = dictionaries.encode(aggregate_rating_cells(ratings)).select(
        "user_idx", "business_idx", "user_id", "business_id", "stars_sum"
    )
    cells = writer.table("cells", cells)
    discard(ratings)
    writer.store(
        user_rows=build_sparse_rows(cells, dictionaries), **dictionaries.tables()
    )
    writer.report(
        n_ratings=dictionaries.total_rows["user"],
        n_users=n_users,
        n_businesses=n_businesses,
    )
    return cells.selectExpr(
        "*", f"{n_users}L AS n_users", f"{n_businesses}L AS n_businesses"
    )


@tidy
def matrix_axes(spark: SparkSession, data: InputSource) -> DataFrame:
    """List the distinct businesses and users in the rating matrix, sorted by side and id."""
    return (
        count_ids(read_restaurant_ratings(spark, data))
        .select("side", "entity_id")
        .orderBy("side", "entity_id")
    )


@tidy
def rating_pivot(
    spark: SparkSession,
    data: InputSource,
    *,
    output: Folder = None,
    n_columns: int = 10,
    business_ids: tuple[str, ...] = (),
) -> DataFrame:
    """Pivot ratings to one row per user and one column per given business, defaulting to the most rated businesses.

    Writes ``pivot.parquet``, and ``legend.csv``, which maps each column to its business id.
    """
    writer = OutputWriter(spark, output)
    reviews, businesses = read_tables(spark, data, "reviews", "businesses")
    if business_ids:
        n_columns = len(business_ids)
    else:
        rating_counts = filter_complete_ratings(reviews).groupBy("business_id").count()
        most_rated = get_restaurant_reviews(rating_counts, businesses).orderBy(
            F.desc("count"), "business_id"
        )
        business_ids = tuple(row.business_id for row in most_rated.take(n_columns))
    column_mapping = dict(
        zip_longest((f"top_{i + 1}" for i in range(n_columns)), business_ids)
    )
    pivot = writer.table(
        "pivot",
        pivot_ratings(get_restaurant_ratings(reviews, businesses), column_mapping),
    )
    mapping_expr = F.map_from_arrays(
        F.lit(list(column_mapping)),
        F.lit(list(column_mapping.values())).cast("array<string>"),
    )
    writer.csv(legend=spark.tvf.explode(mapping_expr).toDF("column", "business_id"))
    writer.report(legend=column_mapping)
    return pivot


@tidy
def rating_core(
    spark: SparkSession, data: InputSource, *, min_degree: int = 5
) -> DataFrame:
    """Compute the k-core of the user-restaurant graph, where every node has enough interactions to factorise well."""
    return compute_k_core(read_restaurant_interactions(spark, data), min_degree)


@tidy
def rating_components(spark: SparkSession, data: InputSource) -> DataFrame:
    """Find the connected components of the user-restaurant graph. Scores across components are meaningless."""
    reviews = get_restaurant_reviews(*read_tables(spark, data, "reviews", "businesses"))
    return connected_components(reviews.where("user_id IS NOT NULL"))


@tidy
def rating_biases(
    spark: SparkSession, data: InputSource, *, damping: float = 10.0
) -> DataFrame:
    """Fit user and restaurant rating biases, and return bias-adjusted stars for both."""
    return fit_biases(read_restaurant_ratings(spark, data), damping)
