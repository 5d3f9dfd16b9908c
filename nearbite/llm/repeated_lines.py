"""Cross-document line deduplication using only DataFrame functions.

Lines are shuffled only as hashes. These are range-partitioned and sorted by hash, document and position, so a single
pass over each partition sees the occurrence to keep before any duplicates. The result is a compact bitmap per document,
which :func:`with_kept_lines` applies when the deduplicated text is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nearbite.functions.strings import ascii_lower
from nearbite.llm.corpus import row_key, get_shuffle_partitions, unique_column_name
from nearbite.operators.hot_keys import salt_hot_keys
from nearbite.workspace import discard, materialize, materialize_with_metrics

_WHITE_SPACE = " \t\n\v\f\r"
_WORD_BITS = 64
_HASH_BYTES = 16
# A hot line is sharded once it would fill more than one partition, but never below this many occurrences.
_MIN_SHARD_SIZE = 1000


def drop_repeated_lines(
    documents: DataFrame, *, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Remove lines flagged by :func:`build_keep_bitmaps`. All rows are returned, each with a non-null ``text``."""
    kept_col = unique_column_name(documents, "kept")
    bitmaps = build_keep_bitmaps(
        documents, min_length=min_length, min_documents=min_documents
    )
    return (
        with_kept_lines(documents, bitmaps, kept_col)
        .withColumn("text", F.col(kept_col)["text"])
        .drop(kept_col)
    )


def build_keep_bitmaps(
    documents: DataFrame, *, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and a ``keep`` bitmap for each document that has lines to drop.

    Lines are split on ``\\n`` and normalized by trimming whitespace and lowercasing A-Z. A normalized line of at least
    ``min_length`` code points that appears in at least ``min_documents`` documents is kept only in the one with the
    largest id, which retains all its occurrences. Rows that share an id count as one document. Null ids are ignored.

    ``keep`` maps ``n`` to a 64-bit word covering the lines from ``64 * n``, least significant bit first. A set bit
    means the line is kept. Words with all bits set are omitted.
    """
    occurrences, metrics = materialize_with_metrics(
        _line_occurrences(documents, min_length), n_rows=F.count("*")
    )
    rows_per_partition = max(
        _MIN_SHARD_SIZE,
        metrics["n_rows"] // get_shuffle_partitions(documents.sparkSession),
    )
    sharded, has_hot_keys = salt_hot_keys(
        occurrences, "line_hash", "doc_id, position", rows_per_partition
    )
    if has_hot_keys:
        sharded = sharded.unionByName(
            _first_documents_per_line(sharded, min_documents), allowMissingColumns=True
        )

    line_window = Window.partitionBy("line_hash", "shard")
    dropped = (
        sharded.repartitionByRange("line_hash", "shard")
        .sortWithinPartitions("line_hash", "shard", F.desc("doc_id"), "position")
        .withColumn(
            "holder", F.dense_rank().over(line_window.orderBy(F.desc("doc_id")))
        )
        .withColumn("n_holders", F.max("holder").over(line_window))
        .where(f"holder > 1 AND n_holders >= {min_documents} AND position IS NOT NULL")
    )
    bitmap_words = (
        dropped.repartition("row_key")
        .groupBy("doc_id", "row_key", F.expr(f"int(position div {_WORD_BITS}) AS word"))
        .agg(F.expr(f"~bit_or(shiftleft(1L, position % {_WORD_BITS})) AS bits"))
    )
    keep_bitmap = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("word", "bits")))
    )
    bitmaps = materialize(
        bitmap_words.groupBy("doc_id", "row_key").agg(keep_bitmap.alias("keep"))
    )
    discard(occurrences)
    return bitmaps


def with_kept_lines(
    documents: DataFrame, bitmaps: DataFrame, output_col: str = "kept"
) -> DataFrame:
    """Add a struct column ``output_col`` with ``text`` (kept lines), ``n_lines`` (original count) and ``n_dropped``.

    A null or empty text counts as one empty line. A document whose lines are all dropped is kept with an empty text.
    """
    base_names = ("owner", "row_key", "keep", "lines", "kept_lines")
    id_col, key_col, bitmap_col, lines_col, kept_col = (
        unique_column_name(documents, name) for name in base_names
    )
    bitmaps = bitmaps.select("doc_id", "row_key", "keep").toDF(
        id_col, key_col, bitmap_col
    )
    # Row hashes collide across billions of documents, so only use them to distinguish rows with the same id.
    join_condition = (F.col("doc_id") == F.col(id_col)) & (row_key() == F.col(key_col))

    def is_kept(_: Column, position: Column) -> Column:
        bits = F.try_element_at(bitmap_col, (position / _WORD_BITS).cast("int"))
        return bits.isNull() | (F.getbit(bits, position % _WORD_BITS) == 1)

    result = F.struct(
        F.array_join(kept_col, "\n").alias("text"),
        F.size(lines_col).cast("bigint").alias("n_lines"),
        (F.size(lines_col) - F.size(kept_col)).cast("bigint").alias("n_dropped"),
    )
    return (
        documents.join(bitmaps, join_condition, "left")
        .withColumn(lines_col, _split_lines())
        .withColumn(kept_col, F.filter(lines_col, is_kept))
        .withColumn(output_col, result)
        .drop(id_col, key_col, bitmap_col, lines_col, kept_col)
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _line_occurrences(documents: DataFrame, min_length: int) -> DataFrame:
    return (
        documents.where("doc_id IS NOT NULL")
        .select("doc_id", row_key().alias("row_key"), _split_lines().alias("lines"))
        .select("doc_id", "row_key", F.posexplode("lines").alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(_WHITE_SPACE)))
        .where(F.length("line") >= min_length)
        .withColumn(
            "line_hash",
            F.substring(
                F.unhex(F.sha2(ascii_lower(F.col("line")), 256)), 1, _HASH_BYTES
            ),
        )
        .drop("line")
    )


def _first_documents_per_line(sharded: DataFrame, min_documents: int) -> DataFrame:
    """Replicate each hot line's ``min_documents`` largest ids to all its shards, so each can be ranked independently."""
    hot_lines = sharded.where("shard > 0")
    rank = F.row_number().over(
        Window.partitionBy("line_hash").orderBy(F.desc("doc_id"))
    )
    top_docs = (
        hot_lines.select("line_hash", "doc_id")
        .distinct()
        .withColumn("place", rank)
        .where(f"place <= {min_documents}")
    )
    return top_docs.drop("place").join(
        hot_lines.select("line_hash", "shard").distinct(), "line_hash"
    )
