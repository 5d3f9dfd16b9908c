"""NumPy text representations for vectorised byte and word operations over batches of documents."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nearbite.arrow import changes, lengths_to_offsets, slices_by_size

# Approximate input size per kernel call, which bounds memory use and keeps the working set in the CPU cache.
SLICE_BYTES = 1 << 19
# Fixed overhead added to each row's size, which limits the row count in slices of short texts.
_ROW_BYTES = 512

# Character classes. The first three are word characters.
LOWER, UPPER, DIGIT, SPACE, NEWLINE, FULL_STOP, PUNCTUATION, SYMBOL = range(8)
N_CHAR_CLASSES = 8

ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Ragged:
    """A ragged array stored in a flat buffer: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def grouped(self, bounds: np.ndarray) -> Ragged:
        """Merge the rows between each pair of consecutive ``bounds`` into one row."""
        return Ragged(self.values, self.offsets[bounds])

    def take(self, rows: np.ndarray) -> Ragged:
        return Ragged.of_spans(self.values, self.offsets[rows], self.lengths[rows])

    @classmethod
    def of_spans(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> Ragged:
        return cls(values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_within_rows(lists: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return the sorted distinct values of each row and their counts within that row."""
    ordered = Ragged(lists.values.copy(), lists.offsets)
    for row in range(len(ordered)):
        ordered[row].sort()
    is_first = changes(ordered.values)
    is_first[lists.offsets[:-1][lists.lengths > 0]] = True
    starts = np.flatnonzero(is_first)
    return Ragged(
        ordered.values[starts], np.searchsorted(starts, lists.offsets)
    ), np.diff(starts, append=len(is_first))


def text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a text column at row boundaries into slices of about ``n_bytes``."""
    return slices_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, n_bytes
    )


def to_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(lengths_to_offsets(lengths)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


def utf8_bytes(texts: pa.Array, terminator: bytes = b"") -> Ragged:
    """Return the UTF-8 bytes of each text with ``terminator`` appended. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if terminator:
        texts = pc.binary_join_element_wise(
            texts, pa.scalar(b"", texts.type), pa.scalar(terminator, texts.type)
        )
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to. ``data`` must be valid UTF-8."""
    ascii_table = bytes(
        _classify_char(chr(codepoint)) for codepoint in range(128)
    ).ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    if len(non_ascii):
        codepoints = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
        )
        distinct_codepoints = np.flatnonzero(np.bincount(codepoints))
        class_lookup = np.zeros(distinct_codepoints[-1] + 1, np.uint8)
        class_lookup[distinct_codepoints] = [
            _classify_char(chr(codepoint)) for codepoint in distinct_codepoints
        ]
        classes[non_ascii] = np.repeat(
            class_lookup[codepoints],
            2 + (codepoints >= 0x800) + (codepoints >= 0x10000),
        )
    return classes


def word_spans(classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of alphanumeric runs."""
    edges = np.flatnonzero(np.diff(classes <= DIGIT, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def word_hashes(texts: pa.Array) -> Ragged:
    """Compute a case-insensitive 64-bit hash for each word (alphanumeric run) of each text.

    Chinese and Japanese are written without spaces, so each kana and common ideograph is treated as a separate word.
    """
    text = utf8_bytes(pc.utf8_lower(texts), b"\n")
    classes = classify_bytes(text.values)
    starts, ends = word_spans(classes)
    if len(boundaries := _cjk_boundaries(text.values, classes)):
        starts = np.sort(np.append(starts, boundaries))
        ends = np.sort(np.append(ends, boundaries))
    return Ragged(
        span_hashes(text.values, starts, ends), np.searchsorted(starts, text.offsets)
    )


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent 64-bit polynomial hash of each ``values[start:end]``."""
    count = len(values)
    powers = _powers(count + 1)
    sums = np.zeros(count + 1, np.uint64)
    np.multiply(values, powers[:count], out=sums[1:])
    np.cumsum(sums, out=sums)
    # Normalise for position: shift every span to start at the end of the array, then back to position 0.
    shifted = (
        (sums[ends] - sums[starts])
        * powers[count - starts]
        * np.uint64(pow(ODD_MULTIPLIER, 1 - count, 2**64))
    )
    return mix64(shifted + (ends - starts).astype(np.uint64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def _cjk_boundaries(data: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Return offsets inside alphanumeric runs that border a CJK character (U+3000 to U+9FFF, lead byte E3 to E9)."""
    cjk_starts = np.flatnonzero(data >= 0xE3)
    cjk_starts = cjk_starts[data[cjk_starts] <= 0xE9]
    boundaries = np.union1d(cjk_starts, cjk_starts + 3)
    return boundaries[
        (classes[boundaries - 1] <= DIGIT) & (classes[boundaries] <= DIGIT)
    ]


def _powers(count: int, width: int = 1024) -> np.ndarray:
    low = np.uint64(ODD_MULTIPLIER) ** np.arange(width + 1, dtype=np.uint64)
    high = low[width] ** np.arange(count // width + 1, dtype=np.uint64)
    return np.outer(high, low[:width]).ravel()[:count]


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    if category[0] == "N":
        return DIGIT
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    if character in ".。":
        return FULL_STOP
    return (
        PUNCTUATION if category[0] == "P" and character not in "#%&*/@\\_" else SYMBOL
    )
