"""Task-local top-k search of a bounded block of candidates for a bounded group of queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearbite.arrow import rebatch, list_array_to_matrix
from nearbite.operators.search.rankings import (
    NO_MATCH,
    OFFSET,
    POINT,
    RADIUS,
    REACH,
    SLACK,
    Ranking,
)

# Queries and candidates screened per matrix operation, sized to fit in the CPU cache.
_QUERY_BATCH_SIZE = 512
_CANDIDATE_BATCH_SIZE = 512
# Over-fetch, since some of a leaf's top candidates may be excluded or outside the search radius.
_EXTRA_TOP_CANDIDATES = 4
# Vectors and top-k entries processed per batch, so temporary arrays do not grow with the block size.
_VECTORS_AT_ONCE = 8192
_ENTRIES_AT_ONCE = 1 << 17

_EMPTY_SLOT = 2**53
_MIN_SCORE = np.finfo(np.float64).min


def search_batches(
    queries: Iterable[pa.RecordBatch],
    candidates: Iterable[pa.RecordBatch],
    ranking: Ranking,
    k: int,
) -> Iterator[pa.Table]:
    """Yield the top ``k`` matches per query: query columns, ``rank``, candidate columns, ``score`` and ``sort_key``.

    Skips candidates whose id is in the query's ``excluded`` list or whose sort key is below its ``floor``.
    All candidates are loaded first. Queries and their results are then streamed in batches.
    """
    index = _CandidateIndex(candidates, ranking)
    for query_batch in rebatch(max(1, _ENTRIES_AT_ONCE // k), queries):
        yield from _iter_matches(query_batch, index, k)


def search_block(
    queries: pa.Table, candidates: pa.Table, ranking: Ranking, k: int
) -> pa.Table:
    """Run :func:`search_batches` on in-memory tables and concatenate the results."""
    return pa.concat_tables(
        search_batches(queries.to_batches(), candidates.to_batches(), ranking, k)
    )


def _iter_matches(
    queries: pa.Table, index: _CandidateIndex, k: int
) -> Iterator[pa.Table]:
    """Search the queries together to amortize tree traversal, then look up ids and yield results in small batches."""
    top_k = _TopKBuffer(queries, index, k)
    batch_size = max(1, _VECTORS_AT_ONCE // k)
    top_k.fill(index.whole)
    for start in range(0, len(queries), batch_size):
        yield _build_result_table(
            queries, index, top_k, slice(start, start + batch_size)
        )


def _build_result_table(
    queries: pa.Table, index: _CandidateIndex, top_k: _TopKBuffer, batch: slice
) -> pa.Table:
    rows, ranks = np.nonzero(top_k.picks[batch] != _EMPTY_SLOT)
    positions = top_k.picks[batch][rows, ranks]
    query_table = (
        queries[batch].drop_columns(["vector", "excluded", "floor"]).take(rows)
    )
    candidate_table = index.columns_at(positions)
    return pa.table(
        {
            **dict(zip(query_table.column_names, query_table.columns)),
            "rank": (ranks + 1).astype(np.int32),
            **dict(zip(candidate_table.column_names, candidate_table.columns)),
            "score": index.ranking.score(
                top_k.seekers[batch][rows], index.vectors_at(positions)
            ),
            "sort_key": top_k.keys[batch][rows, ranks],
        }
    )


def _batch_slices(n_rows: int) -> Iterator[slice]:
    return (
        slice(start, start + _VECTORS_AT_ONCE)
        for start in range(0, n_rows, _VECTORS_AT_ONCE)
    )


def _collect_candidates(
    candidates: Iterable[pa.RecordBatch],
) -> tuple[pa.Table, np.ndarray]:
    """Return copies of the non-vector columns and the vectors. A column view would keep its whole batch in memory."""
    # NumPy can reuse memory freed by the system pool, whereas Arrow's default pool would retain it.
    batches = []
    vector_bytes = bytearray()
    pool = pa.system_memory_pool()
    for batch in filter(len, candidates):
        batches.append(pa.concat_batches([batch.drop_columns("vector")], pool))
        values = np.asarray(batch["vector"].flatten())
        vector_bytes.extend(values.data)
    table = pa.Table.from_batches(batches).combine_chunks(pool)
    return table, np.frombuffer(vector_bytes, values.dtype).reshape(len(table), -1)


class _CandidateIndex:
    """In-memory index of candidates, addressed by position in id order, with a k-d tree rooted at ``whole``.

    ``vectors`` keeps its input precision and is upcast to float64 one batch at a time.
    """

    def __init__(self, candidates: Iterable[pa.RecordBatch], ranking: Ranking):
        self._columns, self.vectors = _collect_candidates(candidates)
        size = len(self.vectors)
        self._rows = (
            pc.sort_indices(self._columns.column(0)).to_numpy().astype(np.int32)
        )
        self._places = np.argsort(self._rows).astype(np.int32)
        for values in self.vectors.T:
            values[:] = values[self._rows]
        self.ranking = ranking.fitted_to(self.vectors)
        points = np.empty((self._coordinates(slice(1)).shape[0], size), np.float32)
        for batch in _batch_slices(size):
            points[:, batch] = self._coordinates(batch)
        self.whole = _TreeNode(
            np.arange(size, dtype=np.int32),
            points,
            self._coordinates,
            self.ranking.tiered,
        )

    def _coordinates(self, positions: np.ndarray | slice) -> np.ndarray:
        return self.ranking.coordinates(self.vectors_at(positions)).T

    def vectors_at(self, positions: np.ndarray | slice) -> np.ndarray:
        return np.asarray(self.vectors[positions], np.float64)

    def columns_at(self, positions: np.ndarray) -> pa.Table:
        return self._columns.take(self._rows[positions])

    def places_of(self, ids: pa.Array) -> np.ndarray:
        """Return each id's position, or -1 if absent. Hashes only ``ids``, usually far fewer than the candidates."""
        unique_ids = pc.unique(ids)
        id_indices = (
            pc.index_in(self._columns.column(0), value_set=unique_ids)
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.full(len(unique_ids), -1)
        positions[id_indices[id_indices >= 0]] = self._places[id_indices >= 0]
        return positions[pc.index_in(ids, value_set=unique_ids).to_numpy()]


class _TreeNode:
    """A k-d tree node holding sorted candidate positions and the bounding box of their coordinates.

    The rounded ``points`` are only used to choose splits. The box bounds scores, so it uses ``exact_coords``.
    An internal node has children in ``parts`` and keeps only the first of its ``members``, for tie-breaking.
    """

    def __init__(
        self,
        members: np.ndarray,
        points: np.ndarray,
        exact_coords: Callable[..., np.ndarray],
        tiered: bool,
    ):
        self.members, self.parts = members, []
        if len(members) > _CANDIDATE_BATCH_SIZE:
            axis = (
                0
                if tiered
                else 1
                + np.argmax([values.take(members).var() for values in points[1:]])
            )
            is_left = np.zeros(len(members), bool)
            n_left = len(members) // (4 if tiered else 2)
            is_left[np.argsort(-points[axis].take(members), kind="stable")[:n_left]] = (
                True
            )
            self.members = members[:1].copy()
            self.parts = [
                _TreeNode(members[is_left], points, exact_coords, tiered),
                _TreeNode(members[~is_left], points, exact_coords, False),
            ]
            corners = np.column_stack(
                [corner for child in self.parts for corner in (child.low, child.high)]
            )
        else:
            corners = exact_coords(members)
        self.low = corners.min(axis=1)
        self.high = corners.max(axis=1)


class _TopKBuffer:
    """The running top-k per query, with sort keys in ``keys`` and candidate positions (in id order) in ``picks``."""

    def __init__(self, queries: pa.Table, index: _CandidateIndex, k: int):
        self.seekers = list_array_to_matrix(queries["vector"])
        self.candidates_at = index.vectors_at
        self.ranking = index.ranking
        self.k = k
        self.n_candidates = len(index.vectors)
        self.probes = self.ranking.probes(self.seekers)
        self.keys = np.repeat(
            queries["floor"].fill_null(NO_MATCH).to_numpy()[:, None], k, axis=1
        )
        self.picks = np.full((len(queries), k), _EMPTY_SLOT)
        # Encode each excluded (query, candidate) pair as one integer, sort them, and append a sentinel.
        excluded = queries["excluded"].combine_chunks()
        positions = index.places_of(pc.list_flatten(excluded))
        pair_codes = (
            pc.list_parent_indices(excluded).to_numpy() * self.n_candidates + positions
        )
        self.excluded = np.append(np.sort(pair_codes[positions >= 0]), _EMPTY_SLOT)

    def fill(self, root: _TreeNode) -> None:
        """Seed each query's top-k from a greedily chosen leaf, then score only the leaves that could improve it."""
        all_rows = np.arange(len(self.seekers))
        seed_leaf_ids = np.empty(len(self.seekers), int)
        for leaf, rows in self._most_promising(root, all_rows):
            seed_leaf_ids[rows] = leaf.members[0]
            self._visit(leaf.members, self._hopeful(leaf, rows))
        for leaf, rows in self._worth_a_visit(root, all_rows):
            self._visit(leaf.members, rows[seed_leaf_ids[rows] != leaf.members[0]])

    def _most_promising(
        self, node: _TreeNode, rows: np.ndarray
    ) -> Iterator[tuple[_TreeNode, np.ndarray]]:
        if not node.parts:
            yield node, rows
        elif len(rows):
            goes_left = np.greater_equal(
                *(self._ceiling(child, rows) for child in node.parts)
            )
            yield from self._most_promising(node.parts[0], rows[goes_left])
            yield from self._most_promising(node.parts[1], rows[~goes_left])

    def _worth_a_visit(
        self, node: _TreeNode, rows: np.ndarray
    ) -> Iterator[tuple[_TreeNode, np.ndarray]]:
        rows = self._hopeful(node, rows)
        if not node.parts:
            yield node, rows
        elif len(rows):
            for child in node.parts:
                yield from self._worth_a_visit(child, rows)

    def _ceiling(self, node: _TreeNode, rows: np.ndarray) -> np.ndarray:
        if len(rows) > _VECTORS_AT_ONCE:
            return np.concatenate(
                [self._ceiling(node, rows[batch]) for batch in _batch_slices(len(rows))]
            )
        probes = self.probes[rows]
        deltas = probes[:, POINT:] - np.minimum(
            np.maximum(probes[:, POINT:], node.low[1:]), node.high[1:]
        )
        min_distance = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
        norms = np.array([node.low[:1], node.high[:1]])
        bounds = np.atleast_2d(
            self.ranking.ceiling(
                probes[:, OFFSET], probes[:, REACH], norms, min_distance
            )
        )
        return np.where(min_distance < probes[:, RADIUS], bounds.max(axis=0), NO_MATCH)

    def _hopeful(self, node: _TreeNode, rows: np.ndarray) -> np.ndarray:
        return rows[self._could_enter(rows, self._ceiling(node, rows), node.members[0])]

    def _could_enter(
        self, rows: np.ndarray, bounds: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        kth_keys = self.keys[rows, -1]
        tolerance = self.probes[rows, SLACK]
        wins_tiebreak = (bounds >= kth_keys - tolerance) & (
            positions < self.picks[rows, -1]
        )
        return (bounds > NO_MATCH) & ((bounds > kth_keys + tolerance) | wins_tiebreak)

    def _visit(self, members: np.ndarray, query_rows: np.ndarray) -> None:
        for start in range(0, len(query_rows), _QUERY_BATCH_SIZE):
            rows = query_rows[start : start + _QUERY_BATCH_SIZE]
            bounds = self.ranking.screen(
                self.seekers[rows], self.candidates_at(members)
            )
            if (
                can_improve := self._could_enter(rows, bounds.max(axis=1), members[0])
            ).any():
                rows = rows[can_improve]
                bounds = bounds[can_improve]
                self._merge(rows, members, self._contenders(rows, members, bounds))

    def _contenders(
        self, rows: np.ndarray, members: np.ndarray, bounds: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the upper bounds that reach their query's k-th best sort key.

        If many do, score the leaf's top candidates to tighten the threshold.
        """
        tolerance = self.probes[rows, SLACK, None]
        n_top = self.k + _EXTRA_TOP_CANDIDATES
        mask = bounds >= np.maximum(self.keys[rows, -1:] - tolerance, _MIN_SCORE)
        if (needs_pruning := np.count_nonzero(mask, axis=1) > 2 * n_top).any():
            top_members = members[
                np.argpartition(bounds[needs_pruning], -n_top, axis=1)[:, -n_top:]
            ]
            keys = self._sort_keys(
                np.repeat(rows[needs_pruning], n_top), top_members.ravel()
            ).reshape(top_members.shape)
            mask[needs_pruning] &= (
                bounds[needs_pruning]
                >= np.sort(keys, axis=1)[:, -self.k, None] - tolerance[needs_pruning]
            )
        return mask

    def _sort_keys(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = self.ranking.sort_key(
            self.ranking.score(self.seekers[rows], self.candidates_at(positions))
        )
        pair_codes = rows * self.n_candidates + positions
        return np.where(
            self.excluded[np.searchsorted(self.excluded, pair_codes)] == pair_codes,
            NO_MATCH,
            keys,
        )

    def _merge(self, rows: np.ndarray, members: np.ndarray, mask: np.ndarray) -> None:
        mask_rows, mask_cols = np.divmod(np.flatnonzero(mask), len(members))
        keys = self._sort_keys(rows[mask_rows], members[mask_cols])
        mask_rows, positions, keys = (
            values[keys > NO_MATCH] for values in (mask_rows, members[mask_cols], keys)
        )
        slots = (
            self.k + np.arange(len(mask_rows)) - np.searchsorted(mask_rows, mask_rows)
        )
        # Complex numbers sort by real part, then imaginary part: here by sort key descending, then id ascending.
        entries = np.full(
            (len(rows), slots.max(initial=self.k) + 1), complex(np.inf, _EMPTY_SLOT)
        )
        entries.real[:, : self.k], entries.imag[:, : self.k] = (
            -self.keys[rows],
            self.picks[rows],
        )
        entries.real[mask_rows, slots], entries.imag[mask_rows, slots] = (
            -keys,
            positions,
        )
        top_k = np.sort(entries, axis=1, kind="stable")[:, : self.k]
        self.keys[rows], self.picks[rows] = -top_k.real, top_k.imag
