"""Shared Spark utilities for the corpus operators: table readers, text column functions and row filtering."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.llm.text_arrays import text_slices
from nearbite.sources.tables import InputSource, locate, read_columns
from nearbite.workspace import repartition_if_needed

SCHEMAS = {
    "documents": {"doc_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int"},
}

# Maximum number of 64-bit keys for a broadcast join, which avoids shuffling the text.
MAX_BROADCAST_KEYS = 1_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


def read_corpus_table(
    spark: SparkSession, source: InputSource, table_name: str
) -> DataFrame:
    """Read the declared columns of one corpus table. Fails if the table or one of its columns is missing."""
    return read_columns(locate(spark, source, table_name), SCHEMAS[table_name])


def read_texts(
    spark: SparkSession, source: InputSource, table_name: str = "documents"
) -> DataFrame:
    """Read a table with :func:`read_corpus_table` and apply :func:`repartition_for_udf`."""
    df = read_corpus_table(spark, source, table_name)
    return repartition_for_udf(df, df.columns[0])


def repartition_for_udf(df: DataFrame, partition_key: str = "doc_id") -> DataFrame:
    """Repartition by ``partition_key`` to use all cores, even for single-file input, and cap the Arrow batch size.

    Spark's default limit suits narrow rows. With text it costs each task hundreds of MB of off-heap memory, so a lower
    limit is set on the session unless the user has already configured one.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return repartition_if_needed(df, partition_key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def sanitize_text(text_col: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def row_key() -> Column:
    """Return a hash key that distinguishes rows with null or non-unique ``doc_id``. Duplicate rows share a key."""
    return F.xxhash64("doc_id", "text")


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array], result_type: str, text_col: str = "text"
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to size-limited slices of the sanitized ``text_col``."""

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in text_slices(texts):
                yield kernel(texts[chunk])

    return apply(sanitize_text(text_col))


def bounded_sample(df: DataFrame, sample_hash: Column, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows by ``sample_hash``, keeping all rows if the input is within the limit.

    Rows are pre-filtered because a limit alone would collect that many rows from every partition.
    """
    n_rows = max(1, df.count())
    return (
        df.where(F.pmod(sample_hash, F.lit(n_rows)) < 2 * limit)
        .orderBy(sample_hash)
        .limit(limit)
    )


def broadcast_object(spark: SparkSession, value: object) -> Broadcast[bytes]:
    """Broadcast an object of bounded size, pickled with its class so executors do not need the package installed."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def filter_by_keys(
    df: DataFrame, join_key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Filter ``df`` with a ``left_semi`` or ``left_anti`` join against a materialized table of one bigint column.

    The keys are counted, and broadcast only if there are at most :data:`MAX_BROADCAST_KEYS`.
    """
    key_col = unique_column_name(df, "key")
    keys = keys.toDF(key_col)
    return df.join(
        F.broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys,
        join_key == F.col(key_col),
        how,
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
