"""ALS half-iteration: solve for one side's factor vectors while holding the other side fixed.

MLlib's ALS processes all ratings for an id in a single task, is limited to 32-bit indices, and has no warm start.
This module solves the same normal equations without those limitations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.arrow import (
    matrix_to_list_array,
    lengths_to_offsets,
    group_start_mask,
    list_array_to_matrix,
)
from nearbite.models.settings import AlsSettings

# Batches of keys with one row of sums per key: the Gram matrix's upper triangle, the right-hand side and rating count.
_Sums = Iterable[tuple[pa.Array, np.ndarray]]
# Converts rows of aggregated sums into named output columns.
_Finaliser = Callable[[np.ndarray], dict]

_BLOCK_EXCHANGES = 10

SOLUTION_SCHEMA = "features array<double>, n_ratings bigint, explained double"


class Solution(NamedTuple):
    """Least-squares results for a batch of ids; see :func:`solve_vectors`."""

    vectors: np.ndarray
    counts: np.ndarray
    explained: np.ndarray

    def columns(self) -> dict:
        counts = self.counts.astype(np.int64)
        return {
            "features": matrix_to_list_array(self.vectors),
            "n_ratings": counts,
            "explained": self.explained,
        }


def solve_vectors(
    observations: DataFrame, key: str, settings: AlsSettings
) -> DataFrame:
    """Return the least-squares ``features`` and observation count ``n_ratings`` for each ``key``.

    Each observation has the key, ``stars`` and the other side's ``features``. ``explained`` is the reduction in squared
    error relative to a zero vector. Keys may be skewed, so each task pre-aggregates its own observations.
    """
    return _aggregate_equations(
        observations,
        key,
        settings,
        lambda sums: solve_normal_equations(sums, settings, 0.0).columns(),
        SOLUTION_SCHEMA,
    )


def inverse_systems(
    observations: DataFrame, key: str, settings: AlsSettings
) -> DataFrame:
    """Return the ``inverse`` of each key's coefficient matrix from :func:`solve_vectors`, in row-major order."""

    def invert(sums: np.ndarray) -> dict:
        return {
            "inverse": matrix_to_list_array(
                np.linalg.inv(_system_matrices(sums, settings, 0.0)).reshape(
                    len(sums), -1
                )
            )
        }

    return _aggregate_equations(
        observations, key, settings, invert, "inverse array<double>"
    )


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the Gram matrix by summing the outer product of each ``features`` vector with itself."""
    row_expr = F.expr(
        "array("
        + ", ".join(f"sum(double(value) * features[{i}])" for i in range(rank))
        + ")"
    )
    gram_rows = (
        vectors.select("features", F.posexplode("features").alias("place", "value"))
        .groupBy("place")
        .agg(row_expr)
    )
    return np.array([sums for _, sums in sorted(gram_rows.collect())])


def _aggregate_equations(
    observations: DataFrame,
    key: str,
    settings: AlsSettings,
    finaliser: _Finaliser,
    schema: str,
) -> DataFrame:
    """Aggregate the normal equations by key, then apply ``finaliser`` to produce the columns in ``schema``."""
    key_ddl = f"{key} {observations.schema[key].dataType.simpleString()}"
    observations = observations.select(key, "stars", "features")

    def get_terms(batch: pa.RecordBatch) -> np.ndarray:
        if "sums" in batch.column_names:
            return list_array_to_matrix(batch["sums"]).T
        return observation_terms(
            list_array_to_matrix(batch["features"]),
            np.asarray(batch["stars"], np.float64),
            settings,
        )

    def aggregate_within_partitions(
        df: DataFrame, to_columns: _Finaliser, value_ddl: str
    ) -> DataFrame:
        def aggregate_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for keys, sums in _sum_by_key(batches, key, get_terms):
                yield pa.record_batch({key: keys, **to_columns(sums)})

        return df.sortWithinPartitions(key).mapInArrow(
            aggregate_batches, f"{key_ddl}, {value_ddl}"
        )

    partial_sums = aggregate_within_partitions(
        observations,
        lambda sums: {"sums": matrix_to_list_array(sums)},
        "sums array<double>",
    )
    return aggregate_within_partitions(
        partial_sums.repartition(*filter(None, [settings.partitions, key])),
        finaliser,
        schema,
    )


def _rating_weights(
    stars: np.ndarray, settings: AlsSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each rating's weight in the Gram matrix, the right-hand side and the rating count."""
    if not settings.implicit:
        return np.ones_like(stars), stars, np.ones_like(stars)
    confidence = settings.alpha * np.abs(stars)
    is_positive = stars > 0
    return confidence, is_positive * (1 + confidence), is_positive


def observation_terms(
    fixed_factors: np.ndarray, stars: np.ndarray, settings: AlsSettings
) -> np.ndarray:
    """Compute the normal equation terms, with one column per observation."""
    vectors = np.ascontiguousarray(fixed_factors.T, np.float64)
    confidence, rhs_weights, counts = _rating_weights(stars, settings)
    weighted = confidence * vectors
    offsets = lengths_to_offsets(np.arange(settings.rank, 0, -1))
    terms = np.empty((offsets[-1] + settings.rank + 1, len(stars)))
    for row in range(settings.rank):
        np.multiply(
            weighted[row], vectors[row:], out=terms[offsets[row] : offsets[row + 1]]
        )
    terms[offsets[-1] : -1], terms[-1] = rhs_weights * vectors, counts
    return terms


def _sum_by_key(
    batches: Iterable[pa.RecordBatch],
    key: str,
    get_terms: Callable[[pa.RecordBatch], np.ndarray],
) -> _Sums:
    """Sum terms by key. The input must be sorted by key, and a key may span consecutive batches."""
    pending_key = pending_sums = None
    for batch in filter(len, batches):
        group_starts = np.flatnonzero(group_start_mask(batch, [key]))
        keys = batch[key].take(group_starts)
        sums = np.add.reduceat(get_terms(batch), group_starts, axis=1).T
        if pending_key is not None and pending_key.equals(keys[:1]):
            sums[0] += pending_sums[0]
        elif pending_key is not None:
            yield pending_key, pending_sums
        if len(keys) > 1:
            yield keys[:-1], sums[:-1]
        pending_key, pending_sums = keys[-1:], sums[-1:]
    if pending_key is not None:
        yield pending_key, pending_sums


def _system_matrices(
    sums: np.ndarray, settings: AlsSettings, global_gram: np.ndarray | float
) -> np.ndarray:
    """Build the regularised coefficient matrix of each key's normal equations."""
    rank = settings.rank
    rows, columns = np.triu_indices(rank)
    packed_indices = np.empty((rank, rank), int)
    packed_indices[rows, columns] = packed_indices[columns, rows] = np.arange(len(rows))
    systems = sums[:, packed_indices]
    systems += global_gram
    systems[:, range(rank), range(rank)] += settings.reg_param * sums[:, -1:]
    return systems


def solve_normal_equations(
    sums: np.ndarray, settings: AlsSettings, global_gram: np.ndarray | float
) -> Solution:
    """Solve aggregated normal equations. In implicit ALS, ``global_gram`` is the other side's :func:`gram_matrix`."""
    targets = sums[:, -settings.rank - 1 : -1]
    counts = sums[:, -1]
    solve = _solve_nonnegative if settings.nonnegative else np.linalg.solve
    vectors = solve(_system_matrices(sums, settings, global_gram), targets[:, :, None])[
        :, :, 0
    ]
    # For the non-zero components of a vector, gram @ vector equals the target minus this penalty term.
    penalty = (
        np.dot(vectors, global_gram) + settings.reg_param * counts[:, None] * vectors
    )
    return Solution(vectors, counts, (vectors * (targets + penalty)).sum(axis=1))


def solve_equal_count_batch(
    fixed_factors: np.ndarray,
    stars: np.ndarray,
    settings: AlsSettings,
    global_gram: np.ndarray | float,
) -> Solution:
    """Solve for ids with the same rating count, given a ``fixed_factors`` matrix and a row of ``stars`` per id."""
    n_ids, n_ratings, rank = fixed_factors.shape
    if settings.implicit or n_ratings >= rank:
        return solve_normal_equations(
            _normal_equation_sums(fixed_factors, stars, settings), settings, global_gram
        )
    reg_strength = settings.reg_param * n_ratings
    vectors, unconverged = _solve_dual(
        fixed_factors, stars, reg_strength, settings.nonnegative
    )
    if len(unconverged):
        vectors[unconverged] = solve_normal_equations(
            _normal_equation_sums(
                fixed_factors[unconverged], stars[unconverged], settings
            ),
            settings,
            0.0,
        ).vectors
    targets = np.einsum("ij,ijk->ik", stars, fixed_factors)
    return Solution(
        vectors,
        np.full(n_ids, n_ratings),
        np.einsum("ij,ij->i", vectors, targets + reg_strength * vectors),
    )


def _normal_equation_sums(
    fixed_factors: np.ndarray, stars: np.ndarray, settings: AlsSettings
) -> np.ndarray:
    confidence, rhs_weights, counts = _rating_weights(stars, settings)
    gram_matrices = (confidence[:, :, None] * fixed_factors).transpose(
        0, 2, 1
    ) @ fixed_factors
    rows, columns = np.triu_indices(settings.rank)
    return np.column_stack(
        [
            gram_matrices[:, rows, columns],
            np.einsum("ij,ijk->ik", rhs_weights, fixed_factors),
            counts.sum(axis=1),
        ]
    )


def _solve_dual(
    fixed_factors: np.ndarray, stars: np.ndarray, reg_strength: float, nonnegative: bool
) -> tuple[np.ndarray, ...]:
    """Solve the equivalent dual problem, which has one equation per rating instead of one per latent factor.

    Returns the vectors and the batch positions whose active set did not converge.
    """
    n_ids, n_ratings, rank = fixed_factors.shape
    vectors = np.zeros((n_ids, rank))
    unconverged = np.arange(n_ids)
    is_free = np.ones((n_ids, rank), bool)
    for _ in range(_BLOCK_EXCHANGES):
        systems = (fixed_factors * is_free[:, None, :]) @ fixed_factors.transpose(
            0, 2, 1
        ) + reg_strength * np.eye(n_ratings)
        dual_weights = (
            stars / systems[:, 0]
            if n_ratings == 1
            else np.linalg.solve(systems, stars[:, :, None])[:, :, 0]
        )
        primal_values = np.einsum("ij,ijk->ik", dual_weights, fixed_factors)
        vectors[unconverged] = np.where(is_free, primal_values, 0.0)
        is_infeasible = nonnegative & np.where(
            is_free, primal_values < 0, primal_values > 0
        )
        remaining = np.flatnonzero(is_infeasible.any(axis=1))
        unconverged = unconverged[remaining]
        fixed_factors = fixed_factors[remaining]
        stars = stars[remaining]
        is_free = (is_free ^ is_infeasible)[remaining]
        if not len(unconverged):
            break
    return vectors, unconverged


def _solve_nonnegative(systems: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares by block principal pivoting (Júdice and Pires 1994)."""
    rank = systems.shape[1]
    vectors = np.zeros_like(targets)
    is_free = np.ones(targets.shape, bool)
    unconverged = np.arange(len(systems))
    n_exchanges = 0
    while len(unconverged):
        system = systems[unconverged]
        target = targets[unconverged]
        free_mask = is_free[unconverged]
        restricted_system = np.where(
            free_mask & free_mask.transpose(0, 2, 1), system, np.eye(rank)
        )
        vectors[unconverged] = vector = np.linalg.solve(
            restricted_system, np.where(free_mask, target, 0.0)
        )
        tolerance = 1e-10 * np.abs(target).max(axis=1, keepdims=True)
        is_infeasible = np.where(
            free_mask, vector < 0, system @ vector - target < -tolerance
        )
        if (n_exchanges := n_exchanges + 1) > _BLOCK_EXCHANGES:
            # Fall back to pivoting one variable at a time, which is slower but cannot cycle.
            is_infeasible &= is_infeasible.cumsum(axis=1) == 1
        is_free[unconverged] = free_mask ^ is_infeasible
        unconverged = unconverged[is_infeasible.any(axis=(1, 2))]
    return vectors
