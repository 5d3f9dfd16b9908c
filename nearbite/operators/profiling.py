"""Column profiling with exact counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values at least as long as a hex SHA-256 digest are hashed before counting, to avoid shuffling free text.
_DIGEST_LENGTH = 64


def count_non_nulls(df: DataFrame) -> DataFrame:
    """Return one row per column with ``column_name``, ``n_rows`` and ``n_non_null``."""
    counts = df.agg(
        F.count("*").alias("n_rows"),
        *(F.count(name).alias(name) for name in df.columns),
    )
    return counts.unpivot("n_rows", df.columns, "column_name", "n_non_null").select(
        "column_name", "n_rows", "n_non_null"
    )


def profile_table(df: DataFrame) -> DataFrame:
    """Return one row per column with ``column_name``, ``data_type``, ``n_rows``, ``n_non_null`` and ``n_distinct``.

    The input is scanned once. Map-side partial aggregation prevents frequent values from causing skew.
    """
    names, types = (list(part) for part in zip(*df.dtypes))
    values = F.array(
        *(_comparison_key(name, data_type) for name, data_type in df.dtypes)
    )
    value_counts = (
        df.select(F.posexplode(values).alias("place", "value"))
        .groupBy("place", "value")
        .count()
    )
    zero_counts = df.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    return (
        value_counts.union(zero_counts)
        .groupBy("place")
        .agg(
            F.sum("count").alias("n_rows"),
            F.expr("sum(if(value IS NULL, 0, count))").alias("n_non_null"),
            F.count("value").alias("n_distinct"),
        )
        .withColumns(
            {
                "column_name": F.get(F.lit(names), "place"),
                "data_type": F.get(F.lit(types), "place"),
            }
        )
        .select("column_name", "data_type", "n_rows", "n_non_null", "n_distinct")
    )


def _comparison_key(column: str, data_type: str) -> Column:
    """Return a short string key that is equal for two rows exactly when their ``column`` values are equal."""
    if data_type in ("float", "double"):
        # Adding zero normalizes -0.0 to 0.0.
        return (F.col(column) + 0.0).cast("string")
    text = F.col(column).cast("string")
    return F.when(F.octet_length(text) >= _DIGEST_LENGTH, F.sha2(text, 256)).otherwise(
        text
    )
