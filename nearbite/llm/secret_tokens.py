"""Tokenisation and feature extraction for the secret tagger: token shape, context words and file type."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nearbite.llm import text_arrays as arrays
from nearbite.llm.text_arrays import (
    DIGIT,
    FULL_STOP,
    LOWER,
    NEWLINE,
    SPACE,
    UPPER,
    Ragged,
)

# Bit width of each feature template's index range; words are hashed into this range.
_TEMPLATE_BITS = 14
_N_TEMPLATES = 12
N_FEATURES = _N_TEMPLATES << _TEMPLATE_BITS

_LENGTH_CLASSES = (2, 4, 6, 8, 12, 16, 20, 28, 40)
# The low bits of a shape code, which flag the character classes present in a token.
_HAS_LOWER, _HAS_UPPER, _HAS_DIGIT, _HAS_NON_HEX, _HAS_NON_ASCII, _HAS_INNER_CAPITAL = (
    1 << bit for bit in range(6)
)


@dataclass(frozen=True)
class Tokens:
    """Tokens of a batch of texts, as byte spans of ``text``. Each is an alphanumeric run or a single symbol."""

    text: Ragged
    kinds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        text = arrays.utf8_bytes(texts, b"\n")
        kinds = arrays.classify_bytes(text.values)
        in_word = kinds <= DIGIT
        is_visible = (kinds != SPACE) & (kinds != NEWLINE)
        continues = in_word & np.roll(in_word, 1) | ~_is_char_start(text.values)
        starts = np.flatnonzero(is_visible & ~continues)
        last_idx = np.flatnonzero(is_visible & ~np.roll(continues, -1))
        return cls(text, kinds, starts, last_idx + 1)

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(np.searchsorted(self.starts, self.text.offsets))

    def locate(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte ``offsets`` to row indices and code point offsets within each row's text."""
        rows = np.searchsorted(self.text.offsets, offsets, side="right") - 1
        cont_idx = np.flatnonzero(~_is_char_start(self.text.values))
        starts = self.text.offsets[rows]
        return rows, offsets - starts - (
            np.searchsorted(cont_idx, offsets) - np.searchsorted(cont_idx, starts)
        )

    def features(self) -> np.ndarray:
        """Return a feature index for each template and token. Features never cross text boundaries."""
        counts = self.counts
        rows = np.repeat(np.arange(len(counts), dtype=np.int32), counts)
        # Setting bit 0x20 lowercases ASCII letters.
        word_ids = (
            arrays.span_hashes(self.text.values | 0x20, self.starts, self.ends)
            >> 64 - _TEMPLATE_BITS
        )
        word_ids, shapes = word_ids.astype(np.int32), self._shapes()
        is_word = self.kinds[self.starts] <= DIGIT
        is_adjacent = (self.starts == np.roll(self.ends, 1)).astype(np.int32)
        # Encode symbols by first byte and words by shape, plus one bit for adjacency to the previous token.
        type_ids = (
            np.where(
                is_word, shapes, 1024 + self.text.values[self.starts].astype(np.int32)
            )
            * 2
            + is_adjacent
        )

        def lag(values: np.ndarray, offset: int) -> np.ndarray:
            """Return the value ``offset`` tokens earlier (later if negative), or 0 beyond the text boundary."""
            shifted = np.roll(values, offset) * (np.roll(rows, offset) == rows)
            shifted[slice(offset) if offset > 0 else slice(offset, None)] = 0
            return shifted

        def lag_word(offset: int) -> np.ndarray:
            """Return the hashed id of the word ``offset`` words earlier, skipping symbol tokens."""
            positions = np.append(0, np.flatnonzero(is_word))
            ordinals = np.maximum(0, np.cumsum(is_word) - is_word - offset + 1)
            return word_ids[positions[ordinals]] * (
                (ordinals > 0) & (rows[positions[ordinals]] == rows)
            )

        run_starts = np.flatnonzero(is_adjacent == 0)
        max_shape_per_run = (
            np.maximum.reduceat(shapes, run_starts) if len(shapes) else shapes
        )
        templates = [
            type_ids,
            lag(type_ids, 1) * 2 + is_adjacent,
            lag(type_ids, 2),
            lag(type_ids, -1) * 2 + is_word,
            np.repeat(max_shape_per_run, np.diff(run_starts, append=len(shapes))) * 4
            + is_adjacent * 2
            + is_word,
            shapes * 8 + self._file_kinds()[rows],
            word_ids,
            lag(word_ids, 1),
            lag(word_ids, 2),
            lag(word_ids, -1),
            lag_word(1),
            lag_word(2),
        ]
        return (
            np.array(templates) + (np.arange(_N_TEMPLATES) << _TEMPLATE_BITS)[:, None]
        )

    def _shapes(self) -> np.ndarray:
        """Encode each token's length bucket (high bits) and character flags (low bits) as a code below 1024."""
        data, kinds = self.text.values, self.kinds
        flags = np.frombuffer(
            bytearray(data).translate(bytes(map(_byte_flags, range(256)))), np.uint8
        )
        flags[1:] |= ((kinds[1:] == UPPER) & (kinds[:-1] == LOWER)) * np.uint8(
            _HAS_INNER_CAPITAL
        )
        flags *= kinds <= DIGIT
        length_buckets = np.digitize(
            np.arange(_LENGTH_CLASSES[-1] + 1), _LENGTH_CLASSES
        ).astype(np.int32)
        token_flags = (
            np.bitwise_or.reduceat(flags, self.starts) if len(self.starts) else 0
        )
        return (
            length_buckets.take(self.ends - self.starts, mode="clip") * 64 + token_flags
        )

    def _file_kinds(self) -> np.ndarray:
        """Return a 3-bit code per text that flags a high density of assignments, newlines and full stops."""
        data, n_tokens = self.text.values, self.counts

        def exceeds_density(mask: np.ndarray, threshold: float) -> np.ndarray:
            return (
                np.diff(np.searchsorted(np.flatnonzero(mask), self.text.offsets))
                > threshold * n_tokens
            )

        assignments = exceeds_density((data == ord("=")) | (data == ord(":")), 0.05)
        newlines = exceeds_density(self.kinds == NEWLINE, 0.1)
        stops = exceeds_density(self.kinds == FULL_STOP, 0.03)
        return (assignments * 4 + newlines * 2 + stops).astype(np.int32)


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _byte_flags(byte: int) -> int:
    character = chr(byte)
    if not character.isascii():
        return _HAS_NON_ASCII
    if character.isalpha():
        return (_HAS_UPPER if character.isupper() else _HAS_LOWER) | _HAS_NON_HEX * (
            character.lower() > "f"
        )
    return _HAS_DIGIT * character.isdigit()
