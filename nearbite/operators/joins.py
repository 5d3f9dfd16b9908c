"""Joins and unions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def skew_join(
    facts: DataFrame, other: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that tolerates skewed join keys in ``facts``.

    Spark broadcasts a side if it is small enough. Otherwise adaptive query execution splits skewed partitions, but
    only if both sides are shuffled specifically for this join and nothing downstream relies on its partitioning. An
    aggregation on the join key directly before or after the join would silently disable the splitting. Joining on a
    function of the key gives the same result, with a partitioning that no other operator shares.
    """
    aliases = {key: f"_other_{key}" for key in ([on] if isinstance(on, str) else on)}
    dtypes = dict(facts.dtypes)
    # A single integer join key lets Spark keep using its fastest hash table.
    conditions = (
        (
            f"~{key} = ~{alias}"
            if dtypes[key] == "bigint"
            else f"{key} = {alias} AND hash({key}) = hash({alias})"
        )
        for key, alias in aliases.items()
    )
    return facts.join(
        other.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if broadcasting is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def estimate_key_bytes(key: str) -> Column:
    """Estimate the broadcast size in bytes of a row containing only the string column ``key``."""
    return F.expr(f"16 + octet_length({key})")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames, casting each to the schema of the first.

    Columns are matched by name. Extra columns are dropped, and a missing column raises ``ValueError``.
    """
    first, *rest = dfs
    columns = [
        F.col(field.name).cast(field.dataType.simpleString()) for field in first.schema
    ]
    for df in rest:
        if missing := [name for name in first.columns if name not in df.columns]:
            raise ValueError(
                f"cannot stack a table that lacks the columns {', '.join(missing)}"
            )
    return reduce(DataFrame.union, (df.select(*columns) for df in rest), first)
