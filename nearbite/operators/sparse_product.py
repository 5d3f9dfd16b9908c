"""Row-wise sparse matrix multiplication (Gustavson 1978).

Joining the two matrices would produce one Spark row per term. Instead, each row of the right matrix is packed into
short arrays, which are shuffled to the output rows that need them. Each task sums terms in bounded batches and, for
top-k queries, prunes entries before emitting them. An output row with too many terms for one task is pre-aggregated
map-side and then sharded by column, so each task still computes complete sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.arrow import (
    to_list_array,
    changes,
    lengths_to_offsets,
    slices_by_size,
    group_start_mask,
)
from nearbite.operators.hot_keys import salt_hot_keys
from nearbite.operators.joins import skew_join
from nearbite.operators.ranking import top_k_per_group
from nearbite.workspace import materialize_with_metrics

TERMS_PER_SHARD = 2_000_000
TERMS_AT_ONCE = 250_000

_ENTRIES_PER_ARRAY = 500
# Products that are equal when rounded to this many decimal places are treated as ties.
_DECIMALS = 9


def sparse_product(
    left: DataFrame,
    right: DataFrame,
    *,
    k: int | None = None,
    min_common: int = 1,
    keep: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    terms_per_shard: int = TERMS_PER_SHARD,
) -> DataFrame:
    """Multiply sparse matrices ``left`` (``a``, ``via``, ``value``) and ``right`` (``via``, ``b``, ``value``).

    ``b`` must be a bigint. Returns ``a``, ``b``, ``product`` and ``n_common`` (the term count) for entries that have at
    least ``min_common`` terms and pass ``keep``, a vectorized predicate on ``a`` and ``b``. If ``k`` is set, returns
    only the top ``k`` entries per ``a``, with their ``rank`` in :func:`top_k_products` order. Both inputs are read
    more than once.

    Both inputs may also have a ``rest`` column holding the residual cells of that ``a`` or ``b``, as an array of
    (bigint ``via``, ``value``) structs. Residual terms are added to existing entries but never create new ones. If the
    residual terms alone would overestimate an entry and place it in the top ``k``, an extra row is emitted with rank 0.
    """
    residual_cols = ["rest"] if "rest" in right.columns else []
    entry = F.struct(
        "b",
        F.col("value").cast("double").alias("value"),
        F.lit(1).cast("bigint").alias("n"),
        *residual_cols,
    )
    packed = (
        salt_hot_keys(right, "via", "b", _ENTRIES_PER_ARRAY)[0]
        .repartition("via", "shard")
        .groupBy("via", "shard")
    )
    packed = packed.agg(
        F.collect_list(entry).alias("entries"), F.count("*").alias("n_terms")
    ).drop("shard")
    packed, metrics = materialize_with_metrics(
        packed, n_cells=F.zeroifnull(F.sum("n_terms"))
    )

    def join_terms(rows: DataFrame, n_shards: str) -> DataFrame:
        return skew_join(rows, packed, "via").selectExpr(
            "a", f"{n_shards} AS shard", *residual_cols, "double(value)", "entries"
        )

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in sum_sparse_rows(batches):
            yield _select_entries(rows, k, min_common, keep)

    def aggregate_terms(terms: DataFrame) -> DataFrame:
        schema = (
            f"a {dict(left.dtypes)['a']}, b bigint, product double, n_common bigint"
            + ", rank int" * bool(k)
        )
        return (
            terms.repartition("a", "shard")
            .sortWithinPartitions("a", "shard")
            .mapInArrow(reduce_partition, schema)
        )

    if metrics["n_cells"] > terms_per_shard:
        shard_counts = skew_join(left, packed.select("via", "n_terms"), "via").groupBy(
            "a"
        )
        shard_counts = shard_counts.agg(
            F.expr(f"ceil(sum(n_terms) / {terms_per_shard}) AS n_shards")
        )
        hot_keys, metrics = materialize_with_metrics(
            shard_counts.where("n_shards > 1"), n_heavy=F.count("*")
        )
        if metrics["n_heavy"]:
            terms = join_terms(
                skew_join(left, hot_keys, "a"), "n_shards"
            ).sortWithinPartitions("a")
            sharded = aggregate_terms(
                terms.mapInArrow(
                    lambda batches: map(_split_into_shards, sum_sparse_rows(batches)),
                    terms.schema,
                )
            )
            if k:
                sharded = top_k_products(sharded.where("rank > 0"), k).union(
                    sharded.where("rank = 0")
                )
            return aggregate_terms(
                join_terms(skew_join(left, hot_keys, "a", "left_anti"), "1L")
            ).union(sharded)
    return aggregate_terms(join_terms(left, "1L"))


def top_k_products(entries: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` products per ``a`` with their ``rank``, breaking ties (to nine decimals) by lowest ``b``."""
    return top_k_per_group(
        entries, ["a"], [F.desc(F.expr(f"rint(product * 1e{_DECIMALS}D)")), "b"], k
    )


def sum_sparse_rows(
    batches: Iterable[pa.RecordBatch], terms_at_once: int = TERMS_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """Sum a partition sorted by (``a``, ``shard``) into one row per key, with one entry per ``b``."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        for chunk in slices_by_size(_term_counts(batch), terms_at_once):
            rows = _summed(pa.concat_batches([*pending, batch[chunk]]))
            if len(rows) > 1:
                yield rows[:-1]
            pending = [rows[-1:]]
    yield from pending


def _term_counts(rows: pa.RecordBatch) -> np.ndarray:
    counts = _list_lengths(rows["entries"])
    if "rest" not in rows.column_names:
        return counts
    residual_offsets = lengths_to_offsets(
        _list_lengths(rows["entries"].flatten().field("rest"))
    )
    return (
        counts
        + np.diff(residual_offsets[lengths_to_offsets(counts)])
        + _list_lengths(rows["rest"])
    )


def _summed(rows: pa.RecordBatch) -> pa.RecordBatch:
    is_group_start = group_start_mask(rows, ["a", "shard"])
    terms = rows["entries"].flatten()
    row_idx = _list_parent_indices(rows["entries"])
    group_ids = (np.cumsum(is_group_start) - 1)[row_idx]
    columns = terms.field("b").dictionary_encode()
    cell_keys = group_ids * len(columns.dictionary) + columns.indices.to_numpy()
    order = np.argsort(cell_keys)
    starts = np.flatnonzero(changes(cell_keys[order]))
    addends = {
        "value": rows["value"].to_numpy()[row_idx] * terms.field("value"),
        "n": terms.field("n").to_numpy(),
    }
    fields = [
        (
            np.add.reduceat(addends[name][order], starts)
            if name in addends
            else terms.field(name).take(order[starts])
        )
        for name in terms.type.names
    ]
    entries = pa.StructArray.from_arrays(fields, fields=list(terms.type))
    return _with_entries(
        rows.filter(is_group_start), entries, np.bincount(group_ids[order[starts]])
    )


def _split_into_shards(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Shard aggregated rows by ``b``. The ``shard`` column holds the shard count on input and the index on output."""
    entries = rows["entries"].flatten()
    row_idx = _list_parent_indices(rows["entries"])
    shards = entries.field("b").to_numpy() % rows["shard"].to_numpy()[row_idx]
    order = np.lexsort((shards, row_idx))
    starts = np.flatnonzero(changes(row_idx[order]) | changes(shards[order]))
    empty_rows = _with_entries(rows, entries[:0], np.zeros(len(rows), int)).take(
        row_idx[order[starts]]
    )
    return _with_entries(
        empty_rows,
        entries.take(order),
        np.diff(starts, append=len(order)),
        shard=shards[order[starts]],
    )


def _with_entries(
    rows: pa.RecordBatch, entries: pa.Array, counts: np.ndarray, **overrides: np.ndarray
) -> pa.RecordBatch:
    updated_cols = {
        "value": np.ones(len(rows)),
        "entries": to_list_array(entries, counts),
        **overrides,
    }
    return pa.record_batch(
        [updated_cols.get(name, rows[name]) for name in rows.column_names], rows.schema
    )


def _select_entries(
    rows: pa.RecordBatch, k: int | None, min_common: int, keep: Callable | None
) -> pa.RecordBatch:
    entries = rows["entries"].flatten()
    row_idx = _list_parent_indices(rows["entries"])
    b, product, n_common = (
        entries.field(name).to_numpy() for name in ("b", "value", "n")
    )
    residual_product, n_residual = _residual_products(rows, entries, row_idx)
    product = product + residual_product
    n_common = n_common + n_residual
    keep_mask = keep(rows["a"].to_numpy()[row_idx], b) if keep else True
    selected = np.flatnonzero((n_common >= min_common) & keep_mask)
    rank_cols = {}
    if k:
        sort_keys = np.rint(product * 10.0**_DECIMALS)
        selected = selected[
            np.lexsort((b[selected], -sort_keys[selected], row_idx[selected]))
        ]
        ranks = (
            1
            + np.arange(len(selected))
            - np.searchsorted(row_idx[selected], row_idx[selected])
        )
        top_k_thresholds = np.full(len(rows), -np.inf)
        top_k_thresholds[row_idx[selected[ranks == k]]] = sort_keys[
            selected[ranks == k]
        ]
        overestimated = selected[
            ((n_residual >= min_common) & (residual_product > product))[selected]
        ]
        overestimated = overestimated[
            np.rint(residual_product[overestimated] * 10.0**_DECIMALS)
            >= top_k_thresholds[row_idx[overestimated]]
        ]
        rank_cols = {
            "rank": np.append(ranks[ranks <= k], np.zeros_like(overestimated)).astype(
                np.int32
            )
        }
        selected = np.append(selected[ranks <= k], overestimated)
    output_cols = {
        "a": rows["a"].take(row_idx[selected]),
        "b": b[selected],
        "product": product[selected],
    }
    return pa.record_batch({**output_cols, "n_common": n_common[selected], **rank_cols})


def _residual_products(
    rows: pa.RecordBatch, entries: pa.Array, row_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dot product and overlap count of the row and column residuals for each entry."""
    if "rest" not in rows.column_names:
        return np.zeros(len(entries)), np.zeros(len(entries), np.int64)
    row_residuals = rows["rest"].flatten()
    col_residuals = entries.field("rest").flatten()
    entry_idx = _list_parent_indices(entries.field("rest"))
    encoded_via = pa.concat_arrays(
        [row_residuals.field("via"), col_residuals.field("via")]
    ).dictionary_encode()
    join_keys = (
        np.append(_list_parent_indices(rows["rest"]), row_idx[entry_idx])
        * len(encoded_via.dictionary)
        + encoded_via.indices.to_numpy()
    )
    match_idx = pc.index_in(
        join_keys[len(row_residuals) :], pa.array(join_keys[: len(row_residuals)])
    )
    terms = (
        pc.multiply(
            row_residuals.field("value").take(match_idx), col_residuals.field("value")
        )
        .drop_null()
        .to_numpy()
    )
    entry_idx = entry_idx[np.asarray(match_idx.is_valid())]
    return np.bincount(entry_idx, terms, len(entries)), np.bincount(
        entry_idx, minlength=len(entries)
    )


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def _list_parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), _list_lengths(lists))
