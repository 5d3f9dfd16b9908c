"""Handling Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def list_array_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A non-empty column of equally long arrays, as a matrix of doubles."""
    return np.asarray(pc.list_flatten(vectors), dtype=np.float64).reshape(
        len(vectors), -1
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix, as a column of arrays."""
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def group_start_mask(rows: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Which of some sorted rows differ from the row before in their ``keys``, which are never null."""
    differences = [
        np.asarray(pc.not_equal(rows[key][1:], rows[key][:-1])) for key in keys
    ]
    return np.append(True, np.any(differences, axis=0))


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Sorted batches cut wherever their ``keys`` change, each part with the values of its keys."""
    for batch in filter(len, batches):
        for start, end in pairwise(
            [*np.flatnonzero(group_start_mask(batch, keys)).tolist(), len(batch)]
        ):
            yield tuple(batch[key][start].as_py() for key in keys), batch[start:end]


def rebatch(n_rows: int, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows in tables of ``n_rows``, and a last one with the rest. No batch is read before it is needed."""
    waiting = None
    for batch in batches:
        waiting = (
            pa.table(batch)
            if waiting is None
            else pa.concat_tables([waiting, pa.table(batch)])
        )
        while len(waiting) >= n_rows:
            yield waiting[:n_rows]
            waiting = waiting[n_rows:]
    if waiting:
        yield waiting


def changes(values: np.ndarray) -> np.ndarray:
    """Which values differ from the one before. The first does."""
    differs = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=differs[1:])
    return differs


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some adjacent runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Adjacent runs of ``values``, as a column of arrays."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive portions, each of which exceeds ``limit`` by less than its last item."""
    firsts = np.flatnonzero(changes(lengths_to_offsets(sizes)[:-1] // limit)).tolist()
    return (slice(start, end) for start, end in pairwise([*firsts, len(sizes)]))
