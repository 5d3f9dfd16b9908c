"""Byte-level BPE encoding and decoding implemented as tree reductions.

BPE encodings form a monoid: two encodings combine into the encoding of their concatenated bytes. A string is therefore
split in half recursively, and the encoded halves are joined by re-encoding only a window around their boundary.

The join relies on this invariant: a token sequence is a valid encoding if and only if every adjacent token pair is,
because the first merge to cross a token boundary in the full sequence would also cross it in the isolated pair.
Once re-encoding leaves a window's first and last tokens unchanged, no token outside the window can change.
"""

from __future__ import annotations

import base64
import heapq
import os
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.arrow import to_list_array, lengths_to_offsets
from nearbite.llm.corpus import broadcast_object, unique_column_name, sanitize_text
from nearbite.llm.text_arrays import (
    Ragged,
    to_binary_array,
    concat_ranges,
    text_slices,
    utf8_bytes,
)

# Pre-tokenization pattern used by GPT-2-style byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. tiktoken does not recognize them and splits them off as symbols.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
    )
    + "]"
)

# Maximum leaf size of the reduction tree: bytes when encoding, token ids when decoding.
_LEAF_BYTES = 6
_LEAF_IDS = 512
# Larger slices contain more repeated words, so deduplication saves more work.
_SLICE_BYTES = 1 << 22
_MAX_MATRIX_WIDTH = 48
_NO_MERGE = 2**31 - 1


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which double as token ids, and the pre-tokenization pattern whose matches are encoded separately.

    As in all common vocabularies, a match must not extend or look ahead from a visible character into a following space.
    """

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def load(cls, path: str | os.PathLike, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a rank file with one base64 token and its rank per line. Only the driver needs the file."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def tokens(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unused ids."""
        token_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 1)],
            pa.binary(),
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column. No special tokens are used, and null or empty text yields an empty array."""
    encode_udf = _make_codec_udf(
        documents, vocabulary, "array<int>", TreeCoder.encode_slices
    )
    return documents.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. A null array yields empty bytes; a null or unknown id yields null."""
    decode_udf = _make_codec_udf(
        encoded_df, vocabulary, "binary", lambda coder, ids: [coder.decode_lists(ids)]
    )
    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one UDF, using one Python worker per task instead of two."""

    def round_trip(coder: TreeCoder, texts: pa.Array) -> Iterator[pa.Array]:
        for id_lists in coder.encode_slices(texts):
            yield pa.StructArray.from_arrays(
                [id_lists, coder.decode_lists(id_lists)], ["token_ids", "decoded"]
            )

    result = _make_codec_udf(
        documents,
        vocabulary,
        "struct<token_ids: array<int>, decoded: binary>",
        round_trip,
    )(sanitize_text())
    temp_col = unique_column_name(documents, "coded")
    fields = {field: F.col(temp_col)[field] for field in ("token_ids", "decoded")}
    return documents.withColumn(temp_col, result).withColumns(fields).drop(temp_col)


def _make_codec_udf(
    df: DataFrame,
    vocabulary: Vocabulary,
    result_type: str,
    batch_fn: Callable[[TreeCoder, pa.Array], Iterable[pa.Array]],
) -> Callable[[Column | str], Column]:
    broadcast_coder = broadcast_object(df.sparkSession, TreeCoder(vocabulary))

    @F.arrow_udf(result_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = pickle.loads(broadcast_coder.value)
        for batch in batches:
            yield from batch_fn(coder, batch)

    return apply


class TreeCoder:
    """Per-task BPE codec. Each step is vectorized over one level of many trees and deduplicates identical nodes."""

    def __init__(self, vocabulary: Vocabulary):
        self._ranks = vocabulary.ranks
        self._pattern = vocabulary.pattern
        self._tokens = vocabulary.tokens()
        self._bytes_of = utf8_bytes(self._tokens)
        self._byte_ids = np.array([self._ranks[bytes([byte])] for byte in range(256)])
        merges = {
            self._ranks[token[:split]] * len(self._tokens)
            + self._ranks[token[split:]]: rank
            for token, rank in self._ranks.items()
            for split in range(1, len(token))
            if token[:split] in self._ranks and token[split:] in self._ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])

    def encode_slices(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        return (
            self.encode_texts(texts[chunk])
            for chunk in text_slices(texts, _SLICE_BYTES)
        )

    def decode_lists(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens))),
            ids,
            None,
        )
        return _concatenate_tokens(
            self._tokens.take(valid_ids),
            pc.list_value_length(id_lists).fill_null(0).to_numpy(),
        )

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids. Splits before spaces, where matches end anyway, to deduplicate words."""
        text_bytes = utf8_bytes(texts)
        data = text_bytes.values
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
        )
        is_split[text_bytes.offsets] = True
        splits = np.flatnonzero(is_split)
        ids = _encode_distinct(self._encode_words, Ragged(data, splits)).grouped(
            np.searchsorted(splits, text_bytes.offsets)
        )
        return to_list_array(ids.values, ids.lengths)

    def reduce(self, strings: Ragged) -> Ragged:
        """Encode short strings directly, and longer ones by recursively encoding and joining their halves."""
        leaves = np.flatnonzero(strings.lengths <= _LEAF_BYTES)
        internal = np.flatnonzero(strings.lengths > _LEAF_BYTES)
        parts = [(leaves, self.merge_by_rank(strings.take(leaves)))]
        if len(internal):
            parents = strings.take(internal)
            mids = parents.offsets[:-1] + parents.lengths // 2
            halves = Ragged(parents.values, np.sort(np.append(parents.offsets, mids)))
            parts.append((internal, self.join(_encode_distinct(self.reduce, halves))))
        return _reassemble_rows(parts)

    def join(self, halves: Ragged) -> Ragged:
        """Join non-empty encodings ``2i`` and ``2i + 1``, doubling the window on each side whose edge token changed."""
        ids = halves.values
        starts = halves.offsets[:-1:2]
        mids = halves.offsets[1::2]
        ends = halves.offsets[2::2]
        lows = mids - 1
        highs = mids + 1
        pending = np.arange(len(mids))
        parts = []
        while len(pending):
            low, high = lows[pending], highs[pending]
            old = Ragged.of_spans(ids, low, high - low)
            new = _encode_distinct(
                self.merge_by_rank, self._bytes_of.take(old.values).grouped(old.offsets)
            )
            left_changed = (low > starts[pending]) & (
                new.values[new.offsets[:-1]] != ids[low]
            )
            right_changed = (high < ends[pending]) & (
                new.values[new.offsets[1:] - 1] != ids[high - 1]
            )
            converged = np.flatnonzero(~left_changed & ~right_changed)
            parts.append((pending[converged], new.take(converged)))
            lows[pending] = np.maximum(
                starts[pending], low - left_changed * (mids[pending] - low)
            )
            highs[pending] = np.minimum(
                ends[pending], high + right_changed * (high - mids[pending])
            )
            pending = pending[left_changed | right_changed]
        windows = _reassemble_rows(parts)
        segment_starts = np.column_stack(
            [starts, len(ids) + windows.offsets[:-1], highs]
        ).ravel()
        segment_lengths = np.column_stack(
            [lows - starts, windows.lengths, ends - highs]
        ).ravel()
        segments = Ragged.of_spans(
            np.append(ids, windows.values), segment_starts, segment_lengths
        )
        return segments.grouped(np.arange(0, len(segments) + 1, 3))

    def merge_by_rank(self, strings: Ragged) -> Ragged:
        """Encode leaves or windows by repeatedly merging the lowest-ranked adjacent pair, leftmost first on ties.

        Strings with the same token count are batched into a matrix that shrinks by one column per merge.
        """
        starts = strings.offsets[:-1]
        lengths = strings.lengths
        encoded = np.empty(len(strings.values), np.int32)
        counts = np.zeros(len(strings), np.int64)
        for row in np.flatnonzero(lengths > _MAX_MATRIX_WIDTH):
            ids = self._merge_long(strings[row].tobytes())
            encoded[starts[row] : starts[row] + len(ids)], counts[row] = ids, len(ids)
        rows = ids = np.empty(0, np.int64)
        for width in range(min(_MAX_MATRIX_WIDTH, lengths.max(initial=0)), 0, -1):
            new_rows = np.flatnonzero(lengths == width)
            columns = np.arange(width)
            rows = np.append(rows, new_rows)
            ids = np.append(
                ids, self._byte_ids[strings.values[starts[new_rows, None] + columns]]
            ).reshape(-1, width)
            pairs = ids[:, :-1] * len(self._tokens) + ids[:, 1:]
            ranks = np.full(ids.shape, _NO_MERGE)
            ranks[:, :-1] = self._merged[
                self._pairs.get_indexer(pairs.ravel())
            ].reshape(pairs.shape)
            best_pair = np.arange(len(ids)), ranks.argmin(axis=1)
            is_done = ranks[best_pair] == _NO_MERGE
            encoded[starts[rows[is_done], None] + columns], counts[rows[is_done]] = (
                ids[is_done],
                width,
            )
            ids[best_pair] = ranks[best_pair]
            rows = rows[~is_done]
            ids = ids[~is_done[:, None] & (columns != best_pair[1][:, None] + 1)]
        return Ragged.of_spans(encoded, starts, counts)

    def _merge_long(self, data: bytes) -> list[int]:
        """Heap-based :meth:`merge_by_rank` for long windows, which runs of a repeated character can produce."""
        get_rank, size = self._ranks.get, len(data)
        # Tokens form a linked list indexed by start offset. An end offset of 0 marks a token removed by a merge.
        ends = list(range(1, size + 1))
        prev = list(range(-1, size))
        merges = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapq.heapify(merges)
        while merges:
            _, start, end = heapq.heappop(merges)
            mid = ends[start]
            if not start < mid < end or ends[mid] != end:
                continue
            ends[start], ends[mid], prev[end] = end, 0, start
            if start and (rank := get_rank(data[prev[start] : end])) is not None:
                heapq.heappush(merges, (rank, prev[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(merges, (rank, start, ends[end]))
        return [get_rank(data[start:end]) for start, end in enumerate(ends) if end]

    def _encode_words(self, words: Ragged) -> Ragged:
        strings = (
            to_binary_array(words.values, words.lengths)
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
        )
        pretokenize = self._pattern_for(words).findall
        matches = []
        offsets = [0]
        for word in strings:
            matches += pretokenize(word)
            offsets.append(len(matches))
        return _encode_distinct(
            self._encode_matches, utf8_bytes(pa.array(matches, pa.large_string()))
        ).grouped(offsets)

    def _pattern_for(self, words: Ragged) -> regex.Pattern:
        """Compile the split pattern with Unicode 16 semantics. Excluding newer characters is slow and rarely needed."""
        if not pc.match_substring_regex(
            to_binary_array(words.values, [len(words.values)]).cast("string"),
            _NEWER_UNICODE_CLASS,
        )[0].as_py():
            return regex.compile(self._pattern)
        return regex.compile(
            regex.sub(
                r"\\p\{[LN]\w?\}", rf"[\g<0>--{_NEWER_UNICODE_CLASS}]", self._pattern
            ),
            regex.VERSION1,
        )

    def _encode_matches(self, matches: Ragged) -> Ragged:
        # A match found in the vocabulary maps directly to that token, even if no merge sequence produces it.
        ids = (
            pc.index_in(to_binary_array(matches.values, matches.lengths), self._tokens)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = np.flatnonzero(ids >= 0)
        out_of_vocab = np.flatnonzero(ids < 0)
        single_tokens = Ragged(ids[in_vocab], np.arange(len(in_vocab) + 1))
        return _reassemble_rows(
            [
                (in_vocab, single_tokens),
                (out_of_vocab, self.reduce(matches.take(out_of_vocab))),
            ]
        )


def _encode_distinct(encode_fn: Callable[[Ragged], Ragged], strings: Ragged) -> Ragged:
    distinct = to_binary_array(strings.values, strings.lengths).dictionary_encode()
    return encode_fn(utf8_bytes(distinct.dictionary)).take(distinct.indices.to_numpy())


def _reassemble_rows(parts: Sequence[tuple[np.ndarray, Ragged]]) -> Ragged:
    """Concatenate ``(row indices, rows)`` pairs and restore the original row order."""
    indices, values, lengths = (
        np.concatenate(column)
        for column in zip(*((i, r.values, r.lengths) for i, r in parts))
    )
    return Ragged(values, lengths_to_offsets(lengths)).take(
        np.argsort(indices, kind="stable")
    )


def _concatenate_tokens(nodes: pa.Array, counts: np.ndarray) -> pa.Array:
    """Concatenate each document's ``counts`` tokens by tree reduction: first into leaves, then pairwise to the root."""
    fan_in = _LEAF_IDS
    while (counts != 1).any():
        n_parents = np.maximum(1, -(-counts // fan_in))
        group_starts = np.repeat(
            lengths_to_offsets(counts)[:-1], n_parents
        ) + fan_in * concat_ranges(0, n_parents)
        nodes = pc.binary_join(
            to_list_array(nodes, np.diff(group_starts, append=len(nodes))), b""
        )
        counts, fan_in = n_parents, 2
    return nodes
