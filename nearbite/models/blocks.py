"""Block-partitioned ratings, so that an ALS iteration shuffles factor vectors instead of joined ratings.

Each side's encoded ids are range-partitioned into blocks, and one task solves for the vectors of each block. It then
sends each vector once to every block of the other side that needs it, however many ratings use it there. The ratings
of a hot id stay in the other side's blocks, which send only partial sums of its normal equations.

Only *messages* are shuffled. Each holds compressed arrays for one ``block``, from or about the block ``peer``.
"""

from __future__ import annotations

import math
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.arrow import changes, lengths_to_offsets
from nearbite.models.least_squares import (
    SOLUTION_SCHEMA,
    Solution,
    observation_terms,
    solve_equal_count_batch,
    solve_normal_equations,
)
from nearbite.models.settings import AlsSettings
from nearbite.operators.encoding import OTHER_SIDE, SIDES
from nearbite.workspace import map_concurrently, materialize

# Approximate maximum load per block, measured in ratings, and the extra load counted for each id.
_BLOCK_LOAD, _ID_LOAD = 4_000_000, 2
# Smaller blocks do not justify the overhead of a separate task.
_MIN_BLOCK_LOAD = 20_000
_BUCKETS_PER_BLOCK = 64
_RATING_BATCH_SIZE = 8192

_MESSAGE_SCHEMA = "block int, kind string, peer int, data binary"
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {"block": "int32", "kind": "string", "peer": "int32", "data": "binary"}
)
# A block's incoming messages: (peer, payload) pairs grouped by kind and sorted by peer.
_MessagesByKind = dict[str, list[tuple[int, pa.Buffer]]]
_Batches = Iterator[pa.RecordBatch]
_BlockHandler = Callable[[int, _MessagesByKind], _Batches]


@dataclass(frozen=True)
class RatingBlocks:
    """Block-partitioned ratings, with range ``bounds`` and materialized messages (``parcels``) for each side."""

    bounds: dict[str, np.ndarray]
    parcels: dict[str, DataFrame]
    n_ratings: int

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        sizes: Mapping[str, int],
        n_ratings: int,
        n_blocks: int | None,
    ) -> RatingBlocks:
        """Partition encoded ``ratings`` into blocks.

        Each side's codes must be below its entry in ``sizes``. ``copies`` applies only to ratings between two hot ids.
        """
        cores = ratings.sparkSession.sparkContext.defaultParallelism

        def select_ratings(side: str) -> DataFrame:
            other = OTHER_SIDE[side]
            columns = (
                f"{side}_idx",
                f"{other}_idx",
                "double(stars)",
                "copies",
                f"{side}_is_hot",
                f"{other}_is_hot",
            )
            return ratings.where(f"NOT {side}_is_hot OR {other}_is_hot").selectExpr(
                *columns
            )

        def compute_bounds(side: str) -> np.ndarray:
            load = max(1, n_ratings + _ID_LOAD * sizes[side])
            default_n_blocks = min(
                math.ceil(load / _BLOCK_LOAD / cores) * cores,
                math.ceil(load / _MIN_BLOCK_LOAD),
            )
            return _balanced_range_bounds(
                select_ratings(side), sizes[side], n_blocks or default_n_blocks
            )

        def build_blocks(side: str) -> DataFrame:
            routed = select_ratings(side).mapInArrow(
                partial(_route_to_blocks, bounds[side]), _MESSAGE_SCHEMA
            )
            build = partial(_build_block, bounds[side], bounds[OTHER_SIDE[side]])
            return materialize(
                _map_blocks(routed, bounds[side], build, _MESSAGE_SCHEMA)
            )

        bounds = dict(
            zip(SIDES, map_concurrently(ratings.sparkSession, compute_bounds, SIDES))
        )
        return cls(
            bounds,
            dict(
                zip(SIDES, map_concurrently(ratings.sparkSession, build_blocks, SIDES))
            ),
            n_ratings,
        )

    def alternate(
        self,
        side: str,
        factors: DataFrame,
        settings: AlsSettings,
        n_half_steps: int,
        background: np.ndarray | float,
    ) -> DataFrame:
        """Run ``n_half_steps`` ALS half-iterations, first solving for ``side`` with the other side's ``factors`` fixed.

        Intermediate vectors are shuffled in single precision. The result has the same format as :func:`solve_vectors`.
        """
        other = OTHER_SIDE[side]
        routed = factors.select(f"{other}_idx", "features").mapInArrow(
            partial(_route_to_blocks, self.bounds[other]), _MESSAGE_SCHEMA
        )
        forward = partial(_forward_vectors, self.bounds[other], settings)
        messages = _map_blocks(
            self._with(routed, self._outgoing(other)),
            self.bounds[other],
            forward,
            _MESSAGE_SCHEMA,
        )
        for _ in range(n_half_steps - 1):
            messages = self._with(
                messages, self._stored(side, "ratings").union(self._outgoing(side))
            )
            solve = partial(_solve_and_send, self.bounds[side], settings, background)
            messages = _map_blocks(messages, self.bounds[side], solve, _MESSAGE_SCHEMA)
            side = OTHER_SIDE[side]
        solve = partial(
            _solve_to_rows, f"{side}_idx", self.bounds[side], settings, background
        )
        messages = self._with(messages, self._stored(side, "ratings"))
        return _map_blocks(
            messages, self.bounds[side], solve, f"{side}_idx bigint, {SOLUTION_SCHEMA}"
        )

    def _with(self, mail: DataFrame, stored: DataFrame) -> DataFrame:
        return mail.union(stored.coalesce(1 + self.n_ratings // _BLOCK_LOAD))

    def _outgoing(self, side: str) -> DataFrame:
        return self._stored(OTHER_SIDE[side], "request").union(
            self._stored(side, "hot_ratings")
        )

    def _stored(self, side: str, kind: str) -> DataFrame:
        return self.parcels[side].where(f"kind = '{kind}'")


def _balanced_range_bounds(df: DataFrame, size: int, n_blocks: int) -> np.ndarray:
    """Compute load-balanced range partition bounds on the first column. Only a histogram is collected to the driver."""
    n_buckets = _BUCKETS_PER_BLOCK * n_blocks
    width = max(1, math.ceil(size / n_buckets))
    edges = np.minimum(size, np.arange(n_buckets + 1) * width)
    loads = _ID_LOAD * np.diff(edges)
    for bucket, count in (
        df.groupBy(F.expr(f"{df.columns[0]} DIV {width}")).count().collect()
    ):
        loads[bucket] += count
    return edges[
        np.searchsorted(
            lengths_to_offsets(loads), np.arange(n_blocks + 1) * loads.sum() // n_blocks
        )
    ]


def _map_blocks(
    messages: DataFrame, bounds: np.ndarray, handler: _BlockHandler, schema: str
) -> DataFrame:
    """Shuffle messages into one partition per block and run ``handler`` on each non-empty partition."""

    def process_partition(batches: Iterable[pa.RecordBatch]) -> _Batches:
        messages_by_kind, block = defaultdict(list), None
        for batch in filter(len, batches):
            block = batch["block"][0].as_py()
            for kind, peer, data in zip(
                batch["kind"].to_pylist(), batch["peer"].to_pylist(), batch["data"]
            ):
                messages_by_kind[kind].append((peer, data.as_buffer()))
        for received in messages_by_kind.values():
            received.sort(key=lambda message: message[0])
        if block is not None:
            yield from handler(block, messages_by_kind)

    return messages.repartitionById(len(bounds) - 1, "block").mapInArrow(
        process_partition, schema
    )


def _route_to_blocks(bounds: np.ndarray, batches: Iterable[pa.RecordBatch]) -> _Batches:
    """Route rows to blocks by the encoded id in their first column."""
    for batch in filter(len, batches):
        columns = [
            (
                np.asarray(column.flatten()).reshape(len(batch), -1)
                if name == "features"
                else np.asarray(column)
            )
            for name, column in zip(batch.column_names, batch.columns)
        ]
        order = np.argsort(columns[0])
        for block, span in _block_slices(columns[0][order], bounds):
            yield _encode_message(
                block, "dealt", 0, *(column[order[span]] for column in columns)
            )


def _build_block(
    bounds: np.ndarray, other_bounds: np.ndarray, block: int, mail: _MessagesByKind
) -> _Batches:
    """Build a block's messages: ``ratings`` sorted by id, plus per-peer vector ``request`` and ``hot_ratings``."""
    payloads = (_decode_payload(data) for _, data in mail.pop("dealt"))
    codes, other_codes, stars, copies, is_hot, other_is_hot = map(
        np.concatenate, zip(*payloads)
    )
    codes -= bounds[block]

    hot_rows = np.flatnonzero(other_is_hot)
    hot_rows = hot_rows[
        np.lexsort((stars[hot_rows], codes[hot_rows], other_codes[hot_rows]))
    ]
    for peer, span in _block_slices(other_codes[hot_rows], other_bounds):
        rows = hot_rows[span]
        yield _encode_message(
            block,
            "hot_ratings",
            peer,
            other_codes[rows],
            _delta_encode(codes[rows]),
            copies[rows],
            *_unique_with_inverse(stars[rows]),
        )

    local = np.flatnonzero(~is_hot)
    local = local[np.lexsort((stars[local], other_codes[local], codes[local]))]
    required_codes, factor_idx = _unique_with_inverse(other_codes[local])
    for peer, span in _block_slices(required_codes, other_bounds):
        yield _encode_message(
            peer,
            "request",
            block,
            _delta_encode(required_codes[span] - other_bounds[peer]),
        )
    yield _encode_message(
        block,
        "ratings",
        0,
        np.bincount(codes[local]).astype(np.int32),
        factor_idx,
        *_unique_with_inverse(stars[local]),
    )


def _forward_vectors(
    bounds: np.ndarray, settings: AlsSettings, block: int, mail: _MessagesByKind
) -> _Batches:
    vectors = None
    for _, data in mail.pop("dealt", []):
        codes, received = _decode_payload(data)
        if vectors is None:
            vectors = np.zeros(
                (bounds[block + 1] - bounds[block], settings.rank), received.dtype
            )
        vectors[codes - bounds[block]] = received
    return _send_vectors_and_sums(vectors, settings, block, mail)


def _solve_and_send(
    bounds: np.ndarray,
    settings: AlsSettings,
    background: np.ndarray | float,
    block: int,
    mail: _MessagesByKind,
) -> _Batches:
    vectors = np.zeros((bounds[block + 1] - bounds[block], settings.rank), np.float32)
    for local_idx, solution in _solve_block(bounds[block], settings, background, mail):
        vectors[local_idx] = solution.vectors
    return _send_vectors_and_sums(vectors, settings, block, mail)


def _solve_to_rows(
    key: str,
    bounds: np.ndarray,
    settings: AlsSettings,
    background: np.ndarray | float,
    block: int,
    mail: _MessagesByKind,
) -> _Batches:
    for local_idx, solution in _solve_block(bounds[block], settings, background, mail):
        yield pa.record_batch({key: local_idx + bounds[block], **solution.columns()})


def _solve_block(
    first_code: int,
    settings: AlsSettings,
    background: np.ndarray | float,
    mail: _MessagesByKind,
) -> Iterator[tuple[np.ndarray, Solution]]:
    """Solve for every id in the block that has ratings, yielding block-local indices and solutions in batches."""
    if mail["sums"]:
        codes, partial_sums = map(
            np.concatenate,
            zip(*(_decode_payload(data) for _, data in mail.pop("sums"))),
        )
        codes, inverse = _unique_with_inverse(codes)
        sums = np.zeros((len(codes), partial_sums.shape[1]))
        np.add.at(sums, inverse, partial_sums)
        yield codes - first_code, solve_normal_equations(sums, settings, background)
    if not mail["vectors"]:
        return
    counts, factor_idx, star_values, star_idx = _decode_payload(mail["ratings"][0][1])
    fixed_factors, offset = None, 0
    for _, data in mail.pop("vectors"):
        (received,) = _decode_payload(data)
        if fixed_factors is None:
            fixed_factors = np.empty(
                (factor_idx.max() + 1, settings.rank), received.dtype
            )
        fixed_factors[offset : offset + len(received)] = received
        offset += len(received)
    starts = lengths_to_offsets(counts)
    by_count = np.argsort(counts, kind="stable")
    for ids in np.split(by_count, np.flatnonzero(changes(counts[by_count]))[1:]):
        if count := int(counts[ids[0]]):
            for batch_ids in np.array_split(
                ids, min(len(ids), math.ceil(len(ids) * count / _RATING_BATCH_SIZE))
            ):
                rows = starts[batch_ids, None] + np.arange(count)
                factors = fixed_factors.take(factor_idx[rows], axis=0).astype(
                    np.float64
                )
                yield batch_ids, solve_equal_count_batch(
                    factors, star_values[star_idx[rows]], settings, background
                )


def _send_vectors_and_sums(
    vectors: np.ndarray, settings: AlsSettings, block: int, mail: _MessagesByKind
) -> _Batches:
    """Emit the requested ``vectors`` and this block's partial normal-equation ``sums`` for each hot id."""
    for peer, data in mail["request"]:
        yield _encode_message(
            peer,
            "vectors",
            block,
            vectors.take(np.cumsum(*_decode_payload(data)), axis=0),
        )
    for peer, data in mail["hot_ratings"]:
        hot_codes, deltas, copies, star_values, star_idx = _decode_payload(data)
        local_idx, codes, sums = np.cumsum(deltas), [], []
        for start in range(0, len(local_idx), _RATING_BATCH_SIZE):
            span = slice(start, start + _RATING_BATCH_SIZE)
            terms = observation_terms(
                vectors[local_idx[span]], star_values[star_idx[span]], settings
            )
            terms *= copies[span]
            group_starts = np.flatnonzero(changes(hot_codes[span]))
            codes.append(hot_codes[span][group_starts])
            sums.append(np.add.reduceat(terms, group_starts, axis=1).T)
        yield _encode_message(
            peer, "sums", block, np.concatenate(codes), np.concatenate(sums)
        )


def _block_slices(codes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Split sorted ``codes`` by block, yielding ``(block, slice)`` for each non-empty block."""
    spans = pairwise(np.searchsorted(codes, bounds).tolist())
    return (
        (block, slice(start, end))
        for block, (start, end) in enumerate(spans)
        if start < end
    )


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    distinct, inverse = np.unique(values, return_inverse=True)
    return distinct, inverse.astype(np.int32)


def _delta_encode(indices: np.ndarray) -> np.ndarray:
    return np.diff(indices, prepend=0).astype(np.int32)


def _encode_message(
    block: int, kind: str, peer: int, *arrays: np.ndarray
) -> pa.RecordBatch:
    """Encode ``arrays`` as a one-row message, byte-shuffling each one to improve lossless compression."""
    packed = []
    for array in arrays:
        planes = np.ascontiguousarray(
            array.ravel().view(np.uint8).reshape(-1, array.itemsize).T
        )
        packed.append(
            (
                array.dtype.str,
                array.shape,
                pa.compress(planes.ravel(), "zstd", asbytes=True),
            )
        )
    return pa.record_batch(
        [[block], [kind], [peer], [pickle.dumps(packed)]], schema=_MESSAGE_ARROW_SCHEMA
    )


def _decode_payload(data: pa.Buffer) -> list[np.ndarray]:
    arrays = []
    for dtype, shape, compressed in pickle.loads(data):
        arrays.append(array := np.empty(shape, dtype))
        planes = np.frombuffer(
            pa.decompress(compressed, array.nbytes, "zstd", asbytes=True), np.uint8
        )
        for byte_idx, plane in enumerate(planes.reshape(array.itemsize, array.size)):
            array.ravel().view(np.uint8)[byte_idx :: array.itemsize] = plane
    return arrays
