"""Detection and salting of hot keys, which have too many rows for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.operators.joins import skew_join
from nearbite.workspace import materialize

# Expected sample size for a key at the threshold. A key twice that large is missed about once in a billion times.
_SAMPLE_ROWS_AT_THRESHOLD = 64


def find_hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    """Return the ``key`` values with more than about ``threshold`` rows, with ``n_rows`` estimated from a sample."""
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    counts = (
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(F.expr(f"count(*) / {fraction!r}D AS n_rows"))
    )
    return counts.where(f"n_rows > {threshold}")


def salt_hot_keys(
    df: DataFrame, key: str, salt_by: str, threshold: int
) -> tuple[DataFrame, bool]:
    """Add a ``shard`` salt column that limits each key to about ``threshold`` rows per shard.

    Regular keys stay in shard 0. Hot keys are spread over shards numbered from 1, by a hash of ``salt_by``.
    Returns the salted DataFrame and whether any hot key was found.
    """
    hot_keys = find_hot_keys(df, key, threshold)
    if hot_keys.isEmpty():
        return df.selectExpr("*", "0L AS shard"), False
    shard_expr = f"zeroifnull(1 + pmod(xxhash64({salt_by}), ceil(n_rows / {threshold}))) AS shard"
    return (
        skew_join(df, materialize(hot_keys), key, "left").selectExpr(
            *df.columns, shard_expr
        ),
        True,
    )
