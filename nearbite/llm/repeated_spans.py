"""Exact substring deduplication across documents using longest previous factors (LPF).

A suffix is a duplicate if it shares a prefix of ``min_length`` bytes with a suffix of an earlier document. Such suffixes
also share an *anchor* (minimizer): the minimum hash over the shorter substrings of that prefix. The corpus suffix array
can therefore be split by anchor into independent partitions, and only those with repeated anchors are needed.

Documents are hash-partitioned into *blocks* and anchors into *buckets*, which exchange two rounds of packed messages:

1. Blocks send their anchors. Buckets reply with which are repeated and which are hot (very frequent).
2. Blocks deduplicate and send the text *segments* whose suffixes have such an anchor. Buckets sort the suffixes,
   compute their longest previous factors, and reply with one flag per suffix.

Suffixes with a hot anchor are routed individually by a hash of their full ``min_length``-byte prefix. Hashes are used
only for partitioning; matching compares bytes, so the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.arrow import to_list_array, changes, lengths_to_offsets, slices_by_size
from nearbite.llm import text_arrays as arrays
from nearbite.llm.corpus import row_key, get_shuffle_partitions
from nearbite.llm.suffix_order import longest_previous_factors, sort_suffixes
from nearbite.llm.text_arrays import Ragged, concat_ranges

MIN_BLOCK_BYTES = 6 << 20
HOT_ANCHOR_THRESHOLD = 10_000

_SINGLE, _REPEATED, _FREQUENT = range(3)
_MAX_SEGMENT_SUFFIXES = 64
# Messages covering fewer bytes of text than this are mostly overhead.
_TEXT_PER_MESSAGE = 625
# Suffixes are hashed and sorted in batches that fit in the CPU cache.
_SUFFIX_BATCH_SIZE = 1 << 15
_MESSAGE_SCHEMA = "block int, bucket int, round int, fields array<binary>"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeated_spans(
    documents: DataFrame,
    *,
    min_length: int = 50,
    block_bytes: int | None = None,
    frequent: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (end exclusive) and the ``kept`` bytes per row.

    A UTF-8 byte is removed if it lies in a ``min_length``-byte substring that also occurs in a document with a smaller
    id. Matches are computed on the original input and never cross document boundaries; a span may split a multi-byte
    character. Rows that share an id are not deduplicated against each other, and rows with a null id are excluded from
    matching. Other columns are not returned.

    ``block_bytes`` and ``frequent`` (the count at which an anchor is considered hot) do not affect the result.
    A task needs about 20 times ``block_bytes`` of memory; the default comes from :func:`choose_block_bytes`.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    texts = documents.select(
        F.col("doc_id").cast("bigint"), F.col("text").cast("binary")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block_bytes = block_bytes or choose_block_bytes(n_bytes)
    n_blocks = max(
        math.ceil(n_bytes / block_bytes), get_shuffle_partitions(documents.sparkSession)
    )
    blocks = texts.withColumn(
        "block", F.pmod(row_key(), F.lit(n_blocks)).cast("int")
    ).groupBy("block")

    def send_anchors(rows: pa.Table) -> pa.Table:
        return _Block(rows, min_length, n_blocks).anchor_messages()

    def send_segments(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return _Block(rows, min_length, n_blocks).segment_messages(replies)

    def remove_spans(rows: pa.Table, replies: pa.Table) -> pa.Table:
        return _Block(rows, min_length, n_blocks).without_copies(replies)

    anchors = blocks.applyInArrow(send_anchors, _MESSAGE_SCHEMA).groupBy("bucket")
    anchor_replies = anchors.applyInArrow(
        lambda messages: _count_anchors(messages, frequent), _MESSAGE_SCHEMA
    )
    segments = (
        blocks.cogroup(anchor_replies.groupBy("block"))
        .applyInArrow(send_segments, _MESSAGE_SCHEMA)
        .groupBy("bucket")
    )
    match_replies = segments.applyInArrow(
        lambda messages: _match_suffixes(messages, min_length), _MESSAGE_SCHEMA
    )
    return blocks.cogroup(
        anchor_replies.union(match_replies).groupBy("block")
    ).applyInArrow(remove_spans, _RESULT_SCHEMA)


def choose_block_bytes(corpus_bytes: int) -> int:
    """Return the smallest block size that fills a message per bucket: 6 MB up to 60 GB of text, 250 MB at 100 TB."""
    return max(MIN_BLOCK_BYTES, math.isqrt(corpus_bytes * _TEXT_PER_MESSAGE))


@dataclass(frozen=True)
class _Segments:
    """Runs of consecutive suffixes in a block, each with a starting byte offset, a suffix count and a routing key."""

    starts: np.ndarray
    counts: np.ndarray
    routes: np.ndarray

    def __getitem__(self, index: np.ndarray) -> _Segments:
        return _Segments(self.starts[index], self.counts[index], self.routes[index])


class _Block:
    """A block of documents. Its messages are deterministic, so replies can be matched to them by position."""

    def __init__(self, rows: pa.Table, min_length: int, n_buckets: int):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._number = rows["block"][0].as_py()
        self._min_length = min_length
        self._n_buckets = n_buckets
        self._ids = rows["doc_id"].combine_chunks()
        self._text = arrays.utf8_bytes(rows["text"].combine_chunks())

    def anchor_messages(self) -> pa.Table:
        anchors, counts = np.unique(self._anchored.routes, return_counts=True)
        return self._messages(
            1, anchors, lambda part: [anchors[part].astype(np.uint32), counts[part]]
        )

    def segment_messages(self, replies: pa.Table) -> pa.Table:
        segments = self._candidates(replies)
        distinct = segments[self._originals(segments)[0]]
        ids = self._ids_at(distinct.starts)

        def build_fields(part: slice) -> list[np.ndarray]:
            routes = distinct.routes[part]
            counts = distinct.counts[part]
            return [
                _sorting_group(routes),
                counts.astype(np.uint8),
                ids[part],
                self._bytes_of(distinct[part]).values,
            ]

        return self._messages(2, distinct.routes, build_fields)

    def without_copies(self, replies: pa.Table) -> pa.Table:
        segments = self._candidates(replies)
        unique_indices, inverse = self._originals(segments)
        is_duplicate = np.zeros(len(self._text.values), bool)
        match_flags = Ragged(
            _answers(replies, 2), lengths_to_offsets(segments.counts[unique_indices])
        )
        is_later_doc = (
            self._ids_at(segments.starts)
            > self._ids_at(segments.starts[unique_indices])[inverse]
        )
        for batch in slices_by_size(segments.counts, arrays.SLICE_BYTES):
            counts = segments.counts[batch]
            has_match = match_flags.values[
                concat_ranges(match_flags.offsets[inverse[batch]], counts)
            ]
            is_duplicate[concat_ranges(segments.starts[batch], counts)] = (
                has_match | np.repeat(is_later_doc[batch], counts)
            )
        return self._cut(is_duplicate)

    @cached_property
    def _anchored(self) -> _Segments:
        """All suffixes with at least ``min_length`` bytes left in their document, grouped into runs by anchor."""
        data, length = self._text.values, self._min_length
        n_suffixes = np.maximum(0, self._text.lengths - length + 1) * np.asarray(
            self._ids.is_valid()
        )
        hashes = _anchor_hashes(data, length)
        is_start = changes(hashes)
        is_start[self._text.offsets[:-1][n_suffixes > 0]] = True
        starts = np.flatnonzero(is_start)
        limits = self._text.offsets[:-1] + n_suffixes
        ends = np.minimum(
            np.append(starts[1:], len(hashes)), limits[self._rows(starts)]
        )
        # Periodic text can keep the same anchor indefinitely, so split long runs.
        n_segments = -(-np.maximum(0, ends - starts) // _MAX_SEGMENT_SUFFIXES)
        starts = np.repeat(starts, n_segments) + _MAX_SEGMENT_SUFFIXES * concat_ranges(
            0, n_segments
        )
        counts = np.minimum(_MAX_SEGMENT_SUFFIXES, np.repeat(ends, n_segments) - starts)
        return _Segments(starts, counts, self._routes(hashes[starts]))

    def _candidates(self, replies: pa.Table) -> _Segments:
        """Return the segments with repeated anchors, splitting those with hot anchors into individual suffixes."""
        statuses = _answers(replies, 1)[
            np.unique(self._anchored.routes, return_inverse=True)[1]
        ]
        repeated = self._anchored[statuses == _REPEATED]
        hot = self._anchored[statuses == _FREQUENT]
        if not len(hot_starts := concat_ranges(hot.starts, hot.counts)):
            return repeated
        routes = self._routes(
            _anchor_hashes(self._text.values, self._min_length, self._min_length)[
                hot_starts
            ]
        )
        counts = np.append(repeated.counts, np.ones_like(hot_starts))
        return _Segments(
            np.append(repeated.starts, hot_starts),
            counts,
            np.append(repeated.routes, routes),
        )

    def _originals(self, segments: _Segments) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate segments by content. Return the first-occurrence indices in send order and the inverse mapping."""
        contents = [
            arrays.to_binary_array(
                (text := self._bytes_of(segments[batch])).values, text.lengths
            )
            for batch in slices_by_size(
                segments.counts + self._min_length, arrays.SLICE_BYTES
            )
        ]
        codes = (
            pa.concat_arrays([pa.array([], pa.large_binary()), *contents])
            .dictionary_encode()
            .indices.to_numpy()
        )
        first_indices = np.unique(codes, return_index=True)[1]
        order = np.argsort(segments.routes[first_indices], kind="stable")
        return first_indices[order], np.argsort(order)[codes]

    def _cut(self, is_duplicate: np.ndarray) -> pa.Table:
        edges = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        # Split runs at document boundaries. A run can only continue into the next document when min_length is 1.
        bounds = np.unique(self._text.offsets)[1:-1]
        edges = np.sort(
            np.append(
                edges,
                np.repeat(bounds[is_duplicate[bounds] & is_duplicate[bounds - 1]], 2),
            )
        )
        starts = edges[0::2]
        ends = edges[1::2] + self._min_length - 1
        rows = self._rows(starts)
        is_span_start = changes(rows) | (starts > np.roll(ends, 1))
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]

        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(is_duplicate)
        )
        kept_bytes = self._text.values[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        n_removed = np.bincount(rows, ends - starts, len(self._text)).astype(np.int64)
        doc_offsets = self._text.offsets[rows]
        removed = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self._ids,
                "n_bytes": self._text.lengths,
                "removed": to_list_array(
                    removed, np.bincount(rows, minlength=len(self._text))
                ),
                "kept": arrays.to_binary_array(
                    kept_bytes, self._text.lengths - n_removed
                ).cast(pa.binary()),
            }
        )

    def _routes(self, hashes: np.ndarray) -> np.ndarray:
        """Return routing keys with the bucket in the upper 32 bits and a hash fingerprint in the lower 32 bits."""
        mixed = arrays.mix64(hashes)
        return (mixed >> 32) % self._n_buckets << 32 | mixed & 0xFFFFFFFF

    def _rows(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._text.offsets, positions, side="right") - 1

    def _ids_at(self, positions: np.ndarray) -> np.ndarray:
        return self._ids.fill_null(0).to_numpy()[self._rows(positions)]

    def _bytes_of(self, segments: _Segments) -> Ragged:
        lengths = segments.counts + self._min_length - 1
        return Ragged(
            self._text.values[concat_ranges(segments.starts, lengths)],
            lengths_to_offsets(lengths),
        )

    def _messages(
        self,
        round_number: int,
        routes: np.ndarray,
        build_fields: Callable[[slice], list],
    ) -> pa.Table:
        """Build one message per bucket by calling ``build_fields`` with its slice of the sorted ``routes``."""
        bucket_starts = np.flatnonzero(changes(routes >> 32))
        bucket_slices = map(slice, bucket_starts, [*bucket_starts[1:], len(routes)])
        return pa.table(
            {
                "block": np.full(len(bucket_starts), self._number, np.int32),
                "bucket": (routes[bucket_starts] >> 32).astype(np.int32),
                "round": np.full(len(bucket_starts), round_number, np.int32),
                "fields": _pack(map(build_fields, bucket_slices)),
            }
        )


def _anchor_hashes(
    data: np.ndarray, length: int, anchor_length: int | None = None
) -> np.ndarray:
    """Return the minimum hash over the ``anchor_length``-byte substrings of each ``length``-byte window in ``data``."""
    # A shorter anchor covers more suffixes, but repeats more often by chance.
    anchor_length = anchor_length or math.ceil(length * 0.6)
    minimizers = np.empty(max(0, len(data) - length + 1), np.uint64)
    for start in range(0, len(minimizers), _SUFFIX_BATCH_SIZE):
        hashes = data[start : start + _SUFFIX_BATCH_SIZE + length - 1].astype(np.uint64)
        for i, step in enumerate(_doubling_steps(anchor_length)):
            hashes = (
                hashes[:-step] * np.uint64(arrays.ODD_MULTIPLIER + 2 * i**2)
                + hashes[step:]
            )
        for step in _doubling_steps(length - anchor_length + 1):
            hashes = np.minimum(hashes[:-step], hashes[step:])
        minimizers[start : start + len(hashes)] = hashes
    return minimizers


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the increments that grow a window from size 1 to ``width``, at most doubling it at each step."""
    current_width = 1
    while current_width < width:
        yield min(current_width, width - current_width)
        current_width *= 2


def _sorting_group(routes: np.ndarray) -> np.ndarray:
    """Extract the routing key bits that partition a bucket's suffixes into independently sorted groups."""
    return (routes >> 20 & 0xFFF).astype(np.uint16)


def _count_anchors(messages: pa.Table, frequent: int) -> pa.Table:
    anchors, counts = _unpack(messages, np.uint32, np.int64)
    inverse = np.unique(anchors.values, return_inverse=True)[1]
    totals = np.bincount(inverse, counts.values)[inverse]
    statuses = np.select(
        [totals == 1, totals < frequent], [_SINGLE, _REPEATED], _FREQUENT
    )
    return _build_replies(messages, statuses, anchors.offsets)


def _match_suffixes(messages: pa.Table, min_length: int) -> pa.Table:
    groups, counts, ids, text = _unpack(
        messages, np.uint16, np.uint8, np.int64, np.uint8
    )
    n_suffixes = counts.values.astype(np.int64)
    suffix_offsets = lengths_to_offsets(n_suffixes)
    byte_offsets = lengths_to_offsets(n_suffixes + min_length - 1)
    by_group = Ragged(
        np.argsort(groups.values, kind="stable"),
        lengths_to_offsets(np.bincount(groups.values)),
    )
    has_match = np.zeros(suffix_offsets[-1], bool)
    for batch in slices_by_size(
        np.bincount(groups.values, n_suffixes).astype(np.int64), _SUFFIX_BATCH_SIZE
    ):
        indices = by_group.values[
            by_group.offsets[batch.start] : by_group.offsets[batch.stop]
        ]
        order, lcp = sort_suffixes(
            text.values,
            concat_ranges(byte_offsets[indices], n_suffixes[indices]),
            min_length,
        )
        factors = longest_previous_factors(
            np.repeat(ids.values[indices], n_suffixes[indices])[order], lcp, min_length
        )
        has_match[
            concat_ranges(suffix_offsets[indices], n_suffixes[indices])[order]
        ] = (factors >= min_length)
    return _build_replies(messages, has_match, suffix_offsets[counts.offsets])


def _build_replies(
    messages: pa.Table, results: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    payloads = np.split(results.astype(np.uint8), offsets[1:-1])
    return messages.drop_columns("fields").append_column(
        "fields", _pack([payload] for payload in payloads)
    )


def _answers(replies: pa.Table, round_number: int) -> np.ndarray:
    """Return the results for everything a block sent in the given round, in send order."""
    round_replies = replies.filter(replies["round"].to_numpy() == round_number)
    return _unpack(round_replies.sort_by("bucket"), np.uint8)[0].values


def _pack(messages: Iterable[list[np.ndarray]]) -> pa.Array:
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(
        [[compress(field.tobytes()) for field in fields] for fields in messages],
        pa.list_(pa.binary()),
    )


def _unpack(messages: pa.Table, *dtypes: type) -> list[Ragged]:
    """Decompress each field into a ragged array with one row per message."""
    decompress = zstandard.ZstdDecompressor().decompress
    packed = messages["fields"].to_pylist()
    fields = []
    for i, dtype in enumerate(dtypes):
        parts = [np.frombuffer(decompress(message[i]), dtype) for message in packed]
        fields.append(
            Ragged(
                np.concatenate([np.empty(0, dtype), *parts]),
                lengths_to_offsets(list(map(len, parts))),
            )
        )
    return fields
