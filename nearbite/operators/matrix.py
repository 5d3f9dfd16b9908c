"""The user-business rating matrix in coordinate, sparse-row and wide formats."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.operators.encoding import IdDictionaries
from nearbite.operators.joins import skew_join
from nearbite.workspace import materialize

CELLS_PER_CHUNK = 1_000_000
# Spark limits a row to 2 GB.
MAX_ROW_CELLS = 50_000_000


def aggregate_rating_cells(ratings: DataFrame) -> DataFrame:
    """Return one row per rated ``user_id`` and ``business_id`` pair, summing its ratings into ``stars_sum``."""
    return ratings.groupBy("user_id", "business_id").agg(
        F.sum("stars").alias("stars_sum")
    )


def build_sparse_rows(
    encoded: DataFrame,
    id_dicts: IdDictionaries,
    cells_per_chunk: int = CELLS_PER_CHUNK,
    max_cells: int = MAX_ROW_CELLS,
) -> DataFrame:
    """Build one sparse row per user, as ``size``, ascending ``indices`` and ``values``.

    A heavy user's row is sorted in parallel in chunks of ``cells_per_chunk`` columns, which are then concatenated.
    Raises ``ValueError`` if a row has more than ``max_cells`` cells.
    """
    cells_agg = F.expr(
        "sort_array(collect_list(struct(business_idx, stars_sum))) AS cells"
    )
    if id_dicts.most_rows["user"] <= min(cells_per_chunk, max_cells):
        user_rows = encoded.groupBy("user_idx").agg(cells_agg)
    else:
        counts = materialize(
            encoded.groupBy("user_idx")
            .count()
            .where(f"count > {min(cells_per_chunk, max_cells)}")
        )
        if oversized := counts.where(f"count > {max_cells}").first():
            raise ValueError(
                f"user {oversized.user_idx} has {oversized['count']} cells, but a row can hold {max_cells}"
            )
        chunk_id = F.expr(
            f"if(count IS NULL, 0, business_idx DIV {cells_per_chunk}) AS chunk"
        )
        chunks = (
            skew_join(encoded, counts, "user_idx", "left")
            .groupBy("user_idx", chunk_id)
            .agg(cells_agg)
        )
        user_rows = chunks.groupBy("user_idx").agg(
            F.expr("flatten(sort_array(collect_list(cells))) AS cells")
        )
    size_expr = f"{id_dicts.sizes['business']}L AS size"
    return user_rows.selectExpr(
        "user_idx",
        size_expr,
        "cells.business_idx AS indices",
        "cells.stars_sum AS `values`",
    )


def pivot_ratings(
    ratings: DataFrame, business_id_by_column: Mapping[str, str | None]
) -> DataFrame:
    """Pivot to one row per user and one column of summed stars per mapped business, with 0 where unrated."""
    agg_exprs = (
        F.sum(
            F.when(F.col("business_id") == business_id, F.col("stars")).otherwise(0)
        ).alias(column)
        for column, business_id in business_id_by_column.items()
    )
    return ratings.groupBy("user_id").agg(*agg_exprs)
