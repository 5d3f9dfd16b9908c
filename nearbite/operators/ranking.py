"""Top-k rows per group.

Spark applies the window group limit in each map task before the shuffle, so a skewed group costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order_by``, with their one-based rank in ``rank_col``."""
    rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, rank).where(F.col(rank_col) <= k)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the greatest ``recency_cols``. Nulls count as oldest."""
    return top_k_per_group(
        df, keys, [F.desc(name) for name in recency_cols], 1, "_age"
    ).drop("_age")
