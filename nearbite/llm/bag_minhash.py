"""BagMinHash signatures (Ertl 2018) for bags (multisets) of word shingles.

A shingle that occurs ``w`` times covers weight levels 1 to ``w``. Each (shingle, level) pair has its own unit-rate
Poisson process, whose points are assigned to random signature slots. Each slot stores the minimum arrival time over
all levels in the bag. Two bags match in a slot if and only if the earliest point of their union comes from a shared
level, which happens with probability equal to their weighted Jaccard similarity.

Levels are not enumerated individually. A single process represents all levels of a shingle, and is split into
subranges only while its next point could still update the signature.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nearbite.arrow import lengths_to_offsets
from nearbite.llm import text_arrays as arrays
from nearbite.llm.text_arrays import Ragged, mix64, concat_ranges

# Exceeds the word count of the largest string Spark can store.
_LEVELS = 2**31
# Times are stored as integer ticks so that sums are exact and order-independent.
_TICKS_PER_UNIT = 2.0**44
_INFINITE_TIME = np.iinfo(np.int64).max


class _PoissonProcesses(NamedTuple):
    """A batch of Poisson processes, each covering a shingle's levels ``(low, high]``, with its next arrival time."""

    row: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    high: np.ndarray
    time: np.ndarray
    seed: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return (
            self
            if len(indices) == len(mask)
            else _PoissonProcesses(*(column[indices] for column in self))
        )


def shingle_bags(texts: pa.Array, shingle_words: int) -> tuple[Ragged, np.ndarray]:
    """Return each text's distinct shingle hashes and their counts.

    A text with fewer than ``shingle_words`` words forms a single shingle, and a text with no words has no shingles.
    """
    words = arrays.word_hashes(texts)
    widths = np.minimum(words.lengths, shingle_words)
    counts = words.lengths - widths + (widths > 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = arrays.span_hashes(
        words.values, starts, starts + np.repeat(widths, counts)
    )
    return arrays.count_within_rows(Ragged(shingles, lengths_to_offsets(counts)))


def compute_signatures(
    shingles: Ragged, weights: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return one signature row of ``n_slots`` values per bag, independent of the other bags in the batch."""
    signatures = np.full((len(shingles), n_slots), _INFINITE_TIME)
    rows = shingles.rows
    # Small bags need many points per level, so they sample several in each iteration.
    draw_counts = np.ceil(
        2 * n_slots / np.maximum(1, np.bincount(rows, weights, len(shingles)))
    ).astype(np.int64)
    low = np.zeros_like(rows)
    high = np.full_like(rows, _LEVELS)
    pending = [
        _PoissonProcesses(
            rows,
            weights,
            low,
            high,
            _exponential_wait_times(shingles.values, _LEVELS),
            shingles.values,
        )
    ]
    while pending:
        leaf_masks = [batch.high - batch.low == 1 for batch in pending]
        leaves = _concat_processes(
            [batch.where(mask) for batch, mask in zip(pending, leaf_masks)]
        )
        splittable = _concat_processes(
            [batch.where(~mask) for batch, mask in zip(pending, leaf_masks)]
        )
        pending = [
            _emit_points(leaves, draw_counts[leaves.row], signatures),
            *_split_processes(splittable),
        ]
        max_times = signatures.max(axis=1)
        pending = [
            batch.where(
                (batch.low < batch.weight) & (batch.time < max_times[batch.row])
            )
            for batch in pending
        ]
        pending = [batch for batch in pending if len(batch.row)]
    return signatures.view(np.uint64)


def _split_processes(
    processes: _PoissonProcesses,
) -> tuple[_PoissonProcesses, _PoissonProcesses]:
    """Split each process's level range in two.

    One subrange, chosen with probability proportional to its width, inherits the point; the other samples a later one.
    Most weights are small, so the lowest levels are split off first: 1, then 2, then 3 to 4, then 5 to 8 and so on.
    """
    low = processes.low
    high = processes.high
    time = processes.time
    seed = processes.seed
    split = np.minimum(np.maximum(1, 2 * low), (low + high) // 2)
    lower_seed = _random_bits(seed, 1)
    upper_seed = _random_bits(seed, 2)
    lower_inherits = _uniform(_random_bits(seed, 3)) * (high - low) < split - low
    next_time = time + _exponential_wait_times(
        _random_bits(seed, 4), np.where(lower_inherits, high - split, split - low)
    )
    return (
        processes._replace(
            high=split, time=np.where(lower_inherits, time, next_time), seed=lower_seed
        ),
        processes._replace(
            low=split, time=np.where(lower_inherits, next_time, time), seed=upper_seed
        ),
    )


def _emit_points(
    processes: _PoissonProcesses, counts: np.ndarray, signatures: np.ndarray
) -> _PoissonProcesses:
    """Advance single-level processes by ``counts`` points, updating ``signatures`` in place with any new minima."""
    n_slots = signatures.shape[1]
    offsets = lengths_to_offsets(counts)
    draws = _random_bits(np.repeat(processes.seed, counts), concat_ranges(0, counts))
    elapsed = lengths_to_offsets(_exponential_wait_times(draws, 1))
    times = np.repeat(processes.time - elapsed[offsets[:-1]], counts) + elapsed[:-1]
    slots = ((mix64(draws) >> 32) * np.uint64(n_slots) >> 32).view(np.int64)
    np.minimum.at(
        signatures.reshape(-1),
        np.repeat(processes.row * n_slots, counts) + slots,
        times,
    )
    return processes._replace(
        time=processes.time + np.diff(elapsed[offsets]),
        seed=_advance_seeds(processes.seed, counts),
    )


def _concat_processes(batches: list[_PoissonProcesses]) -> _PoissonProcesses:
    return _PoissonProcesses(*map(np.concatenate, zip(*batches)))


def _advance_seeds(seeds: np.ndarray, steps: np.ndarray | int) -> np.ndarray:
    return seeds + np.atleast_1d(steps).astype(np.uint64) * np.uint64(
        arrays.ODD_MULTIPLIER
    )


def _random_bits(seeds: np.ndarray, index: np.ndarray | int) -> np.ndarray:
    """Return the 64-bit value at ``index`` in each seed's pseudorandom stream."""
    return mix64(_advance_seeds(seeds, index))


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> 12).view(np.int64) + 0.5) * 2.0**-52


def _exponential_wait_times(bits: np.ndarray, rates: np.ndarray | int) -> np.ndarray:
    return (np.log(_uniform(bits)) * (-_TICKS_PER_UNIT / rates)).astype(np.int64)
