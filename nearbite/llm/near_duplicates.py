"""Near-duplicate document clustering by weighted Jaccard similarity over bags of word shingles.

1. Compute a BagMinHash signature for each text and split it into LSH bands. Exact duplicates are linked and collapsed
   to one representative.
2. Texts with a matching band share a bucket. A bucket's *leader* is the member with the largest total size across its
   buckets, and therefore the most central one. All buckets with the same leader form one *candidate group*.
3. Split each group into *tiles* of bounded size, each including the leader. A task computes exact pairwise similarity
   within a tile and returns a spanning forest of the similar pairs.
4. For groups with several tiles, compare across tiles only those texts that are not yet connected and could be similar.

Any two similar texts that share a band end up in the same cluster, without materializing all candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.arrow import to_list_array, changes, lengths_to_offsets
from nearbite.llm import text_arrays as arrays
from nearbite.llm.bag_minhash import shingle_bags, compute_signatures
from nearbite.llm.corpus import (
    filter_by_keys,
    apply_text_kernel,
    get_shuffle_partitions,
    sanitize_text,
)
from nearbite.llm.text_arrays import Ragged
from nearbite.operators.graph import label_components, find_component_roots
from nearbite.operators.joins import skew_join
from nearbite.workspace import materialize, materialize_with_metrics, tidy

# Fixed cost added to each text's byte size, so the overlap matrix stays small even for a tile of short texts.
_TEXT_OVERHEAD = 2048
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilaritySettings:
    """Settings for near-duplicate detection.

    Texts match if the weighted Jaccard similarity of their ``shingle_words``-word shingles is at least ``threshold``.
    With the defaults, the LSH false negative rate is 1 in 20,000 at the threshold and 1 in 2 million at a similarity
    of 0.85. Each task compares at most about twice ``tile_bytes`` of text.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 25
    band_slots: int = 5
    tile_bytes: int = 2 << 20


def near_duplicate_clusters(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each distinct ``doc_id`` with ``class_id``, the smallest id in its connected component of near duplicates.

    Case and word separators are ignored. Texts with no words, including null texts, match only exact duplicates. Rows
    that share an id are treated as one document with several texts. Rows with a null id are excluded.
    """
    ids = documents.select("doc_id").dropna().distinct()
    clusters = ids.join(_cluster_duplicates(documents, similarity), "doc_id", "left")
    return clusters.withColumn("class_id", F.coalesce("class_id", "doc_id"))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its cluster (see :func:`near_duplicate_clusters`)."""
    duplicate_ids = (
        _cluster_duplicates(documents, similarity)
        .where("doc_id != class_id")
        .select("doc_id")
    )
    return filter_by_keys(documents, F.col("doc_id"), duplicate_ids, "left_anti")


@tidy
def _cluster_duplicates(
    documents: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return a materialized DataFrame of ``doc_id`` and ``class_id`` for documents that have a near duplicate."""
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).dropna()
    bands = apply_text_kernel(
        lambda batch: _band_hashes(batch, similarity), "array<bigint>"
    )
    sketches = materialize(
        texts.select(
            "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), bands.alias("bands")
        )
    )
    # Identical texts have identical bands, so first() is safe here.
    agg_exprs = map(
        F.expr,
        ("min(doc_id) AS original", "count(*) AS n_copies", "first(bands) AS bands"),
    )
    originals = materialize(sketches.groupBy("digest").agg(*agg_exprs))

    members = materialize(_candidate_groups(originals))
    candidates = filter_by_keys(
        texts, F.col("doc_id"), members.select("doc_id"), "left_semi"
    ).distinct()
    candidates = materialize(
        candidates.withColumn("cost", F.octet_length("text") + _TEXT_OVERHEAD)
    )
    tile_counts = members.join(candidates.select("doc_id", "cost"), "doc_id").groupBy(
        "leader"
    )
    tile_counts = tile_counts.agg(
        F.expr(f"least(count(*), ceil(sum(cost) / {similarity.tile_bytes})) AS n_tiles")
    )
    members, metrics = materialize_with_metrics(
        skew_join(members, tile_counts, "leader"), most_tiles=F.max("n_tiles")
    )
    tile_expr = "explode(if(doc_id = leader, sequence(0, n_tiles - 1), array(pmod(xxhash64(doc_id), n_tiles)))) AS tile"
    edges = _similar_pairs_in_tiles(
        members.selectExpr("doc_id", "leader", tile_expr), candidates, similarity
    )
    clusters = _clusters_from_edges(
        edges.union(_find_exact_duplicates(sketches, originals))
    )

    if (metrics["most_tiles"] or 0) > 1:
        unresolved = _unresolved_members(
            members.where("n_tiles > 1"), candidates, clusters, similarity
        )
        if not unresolved.isEmpty():
            edges = _similar_pairs_in_tiles(
                _comparison_tiles(unresolved, similarity), candidates, similarity
            )
            clusters = _clusters_from_edges(edges.union(clusters))
    return clusters


def _find_exact_duplicates(sketches: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each exact duplicate with the id of its ``original``.

    The join is salted to spread a text's duplicates over all partitions. The original is replicated once per salt used.
    """
    salt_expr = f"int(pmod(xxhash64(doc_id), {get_shuffle_partitions(sketches.sparkSession)})) AS salt"
    salted = sketches.selectExpr("doc_id", "digest", salt_expr)
    salted_originals = (
        salted.select("digest", "salt")
        .distinct()
        .join(originals.where("n_copies > 1"), "digest")
    )
    return (
        salted.join(salted_originals, ["digest", "salt"])
        .select("doc_id", "original")
        .where("doc_id != original")
    )


def _candidate_groups(originals: DataFrame) -> DataFrame:
    """Return distinct (``leader``, ``doc_id``) pairs. Each leader is also a member of its own candidate group."""
    entries = originals.selectExpr("original AS doc_id", "explode(bands) AS bucket")
    collisions = skew_join(
        entries, entries.groupBy("bucket").count().where("count > 1"), "bucket"
    )
    docs = collisions.groupBy("doc_id").agg(
        F.sum("count").alias("company"), F.collect_list("bucket").alias("buckets")
    )
    entries = materialize(docs).selectExpr(
        "doc_id", "company", "explode(buckets) AS bucket"
    )
    leaders = entries.groupBy("bucket").agg(
        F.expr("min(struct(-company, doc_id)).doc_id AS leader")
    )
    return skew_join(entries, leaders, "bucket").select("leader", "doc_id").distinct()


def _unresolved_members(
    members: DataFrame,
    candidates: DataFrame,
    clusters: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return the ``members`` that could match a text in another cluster, with ``cost`` and ``is_loose``.

    A text is pruned if the fraction of its shingles found in other clusters is below the threshold. This rules out the
    many texts that only share a passage. ``is_loose`` marks texts outside their leader's cluster.
    """
    texts = candidates.join(members, "doc_id", "left_semi").join(
        clusters, "doc_id", "left"
    )
    elements = apply_text_kernel(
        lambda batch: _ragged_to_list_array(_bags_as_sets(batch, similarity)),
        "array<bigint>",
    )
    texts = texts.select(
        "doc_id",
        "cost",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        elements.alias("levels"),
    )
    texts = materialize(texts.withColumn("size", F.size("levels")))
    exploded = texts.selectExpr(
        "doc_id", "class_id", "cost", "size", "explode(levels) AS level"
    )
    common = (
        exploded.groupBy("level")
        .agg(F.expr("min(class_id) < max(class_id) AS is_common"))
        .where("is_common")
    )
    overlaps = (
        skew_join(exploded, common, "level", "left_semi")
        .groupBy("doc_id", "class_id", "cost", "size")
        .count()
    )
    unresolved = overlaps.where(F.col("count") / F.col("size") >= similarity.threshold)
    labelled = skew_join(
        members,
        clusters.selectExpr("doc_id AS leader", "class_id AS leading_class"),
        "leader",
        "left",
    )
    is_loose_expr = "class_id != coalesce(leading_class, leader) AS is_loose"
    return materialize(
        labelled.join(unresolved, "doc_id").selectExpr(
            "doc_id", "leader", "cost", is_loose_expr
        )
    )


def _comparison_tiles(
    unresolved: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Assign tiles (pairs of chunks) so that each ``is_loose`` text is compared with every other text in its group."""
    chunk_counts = unresolved.groupBy("leader").agg(
        F.expr(
            f"ceil(sum(if(is_loose, cost, 0)) / {similarity.tile_bytes}) AS n_loose"
        ),
        F.expr(
            f"ceil(sum(if(is_loose, 0, cost)) / {similarity.tile_bytes}) AS n_bound"
        ),
    )
    chunk = "if(is_loose, pmod(xxhash64(doc_id), n_loose), n_loose + pmod(xxhash64(doc_id), n_bound)) AS chunk"
    other = "explode(sequence(0, n_loose + if(is_loose, n_bound, 0) - 1)) AS other"
    chunks = skew_join(
        unresolved, chunk_counts.where("n_loose > 0"), "leader"
    ).selectExpr("doc_id", "leader", chunk, other)
    return chunks.selectExpr(
        "doc_id",
        "leader",
        "shiftleft(least(chunk, other), 32) + greatest(chunk, other) AS tile",
    )


def _similar_pairs_in_tiles(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    def find_edges(tile: pa.Table) -> pa.Table:
        ids = tile["doc_id"].to_numpy()
        is_similar = (
            weighted_jaccard(tile["text"].combine_chunks(), similarity)
            >= similarity.threshold
        )
        roots = ids[find_component_roots(len(ids), *np.nonzero(np.triu(is_similar, 1)))]
        return pa.table({"a": ids[ids != roots], "b": roots[ids != roots]})

    texts = skew_join(tiles, candidates.select("doc_id", "text"), "doc_id")
    return texts.groupBy("leader", "tile").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _clusters_from_edges(edges: DataFrame) -> DataFrame:
    labels = materialize(label_components(materialize(edges)))
    cluster_ids = labels.groupBy("label").agg(F.min("node").alias("class_id"))
    return materialize(
        skew_join(labels, cluster_ids, "label").selectExpr("node AS doc_id", "class_id")
    )


def weighted_jaccard(
    texts: pa.Array, similarity: SimilaritySettings = SimilaritySettings()
) -> np.ndarray:
    """Return exact pairwise similarities for a small batch: sum(min) / sum(max) over each pair's shingle counts."""
    elements = _bags_as_sets(texts, similarity)
    order = np.argsort(elements.values)
    is_new = changes(elements.values[order])
    is_shared = ~(is_new & np.roll(is_new, -1))
    rows = elements.rows[order[is_shared]]
    columns = np.cumsum(is_new[is_shared]) - 1
    overlap = np.zeros((len(texts), len(texts)))
    bounds = np.flatnonzero(changes(columns // max(1, _MATRIX_CELLS // len(texts))))
    for block_rows, block_columns in zip(
        np.split(rows, bounds)[1:], np.split(columns, bounds)[1:]
    ):
        incidence = np.zeros(
            (len(texts), block_columns[-1] - block_columns[0] + 1), np.float32
        )
        incidence[block_rows, block_columns - block_columns[0]] = 1
        overlap += incidence @ incidence.T
    np.fill_diagonal(overlap, elements.lengths)
    return overlap / np.maximum(
        1, np.add.outer(elements.lengths, elements.lengths) - overlap
    )


def _bags_as_sets(texts: pa.Array, similarity: SimilaritySettings) -> Ragged:
    """Expand each shingle bag into a set with a distinct element for each occurrence of a shingle."""
    values, sizes = [], []
    for batch in arrays.text_slices(texts):
        shingles, weights = shingle_bags(texts[batch], similarity.shingle_words)
        values.append(
            np.repeat(shingles.values.view(np.int64), weights)
            + arrays.concat_ranges(0, weights)
        )
        sizes.append(np.diff(lengths_to_offsets(weights)[shingles.offsets]))
    return Ragged(np.concatenate(values), lengths_to_offsets(np.concatenate(sizes)))


def _band_hashes(texts: pa.Array, similarity: SimilaritySettings) -> pa.Array:
    shingles, weights = shingle_bags(texts, similarity.shingle_words)
    has_words = shingles.lengths > 0
    slots = compute_signatures(
        shingles, weights, similarity.n_bands * similarity.band_slots
    )[has_words].ravel()
    starts = np.arange(0, len(slots), similarity.band_slots)
    bands = arrays.span_hashes(slots, starts, starts + similarity.band_slots)
    return to_list_array(bands.view(np.int64), has_words * similarity.n_bands)


def _ragged_to_list_array(ragged: Ragged) -> pa.Array:
    return to_list_array(ragged.values, ragged.lengths)
