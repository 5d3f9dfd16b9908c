"""Document fingerprints based on locally consistent parsing (Sahinalp and Vishkin 1996).

A text is split into short phrases, and the phrase hashes are recursively grouped into phrases up to a single root.
Deterministic coin tossing (Cole and Vishkin 1986) picks each boundary from only a few adjacent symbols. Identical
substrings therefore get the same hashes, except near their ends, regardless of offset or document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.arrow import changes, lengths_to_offsets
from nearbite.llm.corpus import apply_text_kernel
from nearbite.llm.text_arrays import Ragged, span_hashes, utf8_bytes

SKETCH_SIZE = 64
# Shorter phrases are syllable-sized and common to any two texts in the same language.
MIN_PHRASE_BYTES = 8

# Number of coin-tossing rounds needed to reduce 64-bit hashes to labels 0 to 5.
_COIN_TOSS_ROUNDS = 4


@dataclass(frozen=True)
class PhraseLevel:
    """One parse tree level for concatenated texts: phrase hashes (``names``), byte lengths and start-of-text flags."""

    names: np.ndarray
    n_bytes: np.ndarray
    opens_text: np.ndarray


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    sketch_size: int = SKETCH_SIZE,
) -> DataFrame:
    """Add the fingerprint of ``text_col``, formatted as ``root:hash-hash-...`` in hexadecimal.

    The root hashes the whole text, so fingerprints are equal only for identical texts, barring collisions. The rest is
    a bottom-k sketch of the ``sketch_size`` smallest phrase hashes across all levels, for comparison with
    :func:`fingerprint_similarity`. Null or empty text has root 0 and an empty sketch.
    """
    return df.withColumn(
        output_col,
        apply_text_kernel(
            partial(fingerprints, sketch_size=sketch_size), "string", text_col
        ),
    )


def fingerprint_similarity(
    left_col: str, right_col: str, sketch_size: int = SKETCH_SIZE
) -> Column:
    """Estimate the Jaccard similarity of two fingerprints' phrase sets: 1 if identical, null if either is null."""
    a, b = (
        F.split(F.substring_index(name, ":", -1), "-") for name in (left_col, right_col)
    )
    union_sketch = F.slice(F.sort_array(F.array_union(a, b)), 1, sketch_size)
    return F.array_size(
        F.array_intersect(union_sketch, F.array_intersect(a, b))
    ) / F.array_size(union_sketch)


def fingerprints(texts: pa.Array, sketch_size: int = SKETCH_SIZE) -> pa.Array:
    roots = np.zeros(len(texts), np.uint64)
    entries = [np.empty(0, np.uint64)]
    for level, rows, is_root in parse(utf8_bytes(texts)):
        roots[rows[is_root]] = level.names[is_root]
        eligible = np.flatnonzero((level.n_bytes >= MIN_PHRASE_BYTES) | is_root)
        entries.append(
            rows[eligible].astype(np.uint64) << 32 | level.names[eligible] >> 32
        )
    entries = np.sort(np.concatenate(entries))
    entries = entries[changes(entries)]
    hashes = Ragged(
        entries.astype(">u4"),
        np.searchsorted(entries, np.arange(len(texts) + 1, dtype=np.uint64) << 32),
    )
    sketches = (
        hashes[row][:sketch_size].tobytes().hex("-", 4) for row in range(len(texts))
    )
    return pa.array(
        [f"{root:016x}:{sketch}" for root, sketch in zip(roots.tolist(), sketches)],
        pa.string(),
    )


def parse(texts: Ragged) -> Iterator[tuple[PhraseLevel, np.ndarray, np.ndarray]]:
    """Yield each parse tree level above the raw bytes, with each phrase's row index and root flag."""
    active_rows = np.flatnonzero(texts.lengths)
    is_text_start = np.zeros(len(texts.values), bool)
    is_text_start[texts.offsets[active_rows]] = True
    level = PhraseLevel(
        texts.values, np.ones(len(texts.values), np.uint8), is_text_start
    )
    while len(active_rows):
        level = _next_level(level)
        counts = np.diff(np.flatnonzero(level.opens_text), append=len(level.names))
        is_root = np.repeat(counts == 1, counts)
        yield level, np.repeat(active_rows, counts), is_root
        if is_root.any():
            active_rows = active_rows[counts > 1]
            non_root = ~is_root
            level = PhraseLevel(
                level.names[non_root],
                level.n_bytes[non_root],
                level.opens_text[non_root],
            )


def _next_level(level: PhraseLevel) -> PhraseLevel:
    """Group symbols into phrases. Runs of equal symbols count as one, as coin tossing needs adjacent ones to differ."""
    run_starts = np.flatnonzero(changes(level.names) | level.opens_text)
    starts = run_starts[
        np.flatnonzero(
            _find_landmarks(level.names[run_starts], level.opens_text[run_starts])
        )
    ]
    ends = np.append(starts[1:], len(level.names))
    offsets = lengths_to_offsets(level.n_bytes)
    return PhraseLevel(
        span_hashes(level.names, starts, ends),
        offsets[ends] - offsets[starts],
        level.opens_text[starts],
    )


def _find_landmarks(symbols: np.ndarray, is_text_start: np.ndarray) -> np.ndarray:
    """Return a mask of phrase starts: the first symbol of each text and symbols whose label is a local maximum.

    Each round replaces a label with the index and value of the lowest bit that differs from the previous label, which
    keeps adjacent labels distinct. With six labels, local maxima are at most ten positions apart and never adjacent,
    so each level has at most half as many symbols as the one below.
    """
    text_starts = np.flatnonzero(is_text_start)
    labels = symbols
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = np.bitwise_count(lowest_bit - 1) * np.uint8(2) + (
            labels & lowest_bit != 0
        )
    is_local_max = (labels > np.roll(labels, 1)) & (labels > np.roll(labels, -1))
    # Exclude each text's second and last symbols, so no phrase is a single symbol or depends on an adjacent text.
    return is_text_start | is_local_max & ~np.roll(is_text_start, 1) & ~np.roll(
        is_text_start, -1
    )
