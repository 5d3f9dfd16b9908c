"""Detect documents that contain verbatim or paraphrased benchmark items.

All corpus passages are projected into a latent space and compared with benchmark passages by cosine similarity. Each
candidate is then verified on its surrounding words, using the longest common subsequence (LCS) with the item and the
presence of its answer. Items too short to distinguish a paraphrase from chance overlap use exact matching instead.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.llm import latent_space
from nearbite.llm import text_arrays as arrays
from nearbite.llm.corpus import filter_by_keys, row_key, broadcast_object, sanitize_text
from nearbite.llm.latent_space import PASSAGE_WORDS, STRIDE, Passages
from nearbite.llm.text_arrays import Ragged
from nearbite.sources.schemas import to_ddl
from nearbite.workspace import discard, materialize

# Item passages are twice as long as corpus passages, so most items fit in a single passage.
_ITEM_STRIDE = PASSAGE_WORDS
# If an item has no answer, its trailing words are used as the answer, as in a completion task.
_TRAILING_WORDS = 5
_SENTENCE_BREAK = re.compile(r'[\n.?!:;"“”。？！：；]')
_COSINE_BATCH_SIZE = 1 << 20
_ITEM_OVERHEAD = 256
_LEAK_SCHEMA = {
    "doc_id": "bigint",
    "row_key": "bigint",
    "item_id": "bigint",
    "cosine": "double",
    "lcs_share": "double",
    "has_answer": "boolean",
}


@dataclass(frozen=True)
class LeakSettings:
    """Match thresholds and resource limits for leak detection.

    A document window matches if it contains ``min_share`` of the item's words in order, ``min_share_with_answer`` of
    them plus the verbatim answer, or ``min_run`` consecutive words. A passage is a candidate if its cosine similarity
    is at least ``min_cosine_share`` of the value expected for a verbatim copy.

    Items shorter than ``min_words`` words must match exactly, with any answer at most one passage away. Phrases shorter
    than ``min_phrase_words`` words can occur by chance, so such items must start and end on a sentence or line boundary
    if they have no answer.

    Term frequencies are computed over all documents. The ``rank`` latent dimensions are fitted on the benchmark and
    every corpus passage, and every passage is then searched. The benchmark is broadcast in blocks of about
    ``block_bytes``, with one latent space and one search per block.
    """

    min_share: float = 0.6
    min_share_with_answer: float = 0.45
    min_run: int = 13
    min_words: int = 8
    min_cosine_share: float = 0.33
    rank: int = 128
    block_bytes: int = 8 << 20
    min_phrase_words: int = 5


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return ``doc_id``, ``row_key``, ``item_id``, ``cosine``, ``lcs_share`` and ``has_answer`` per row-item match.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``, and is deduplicated. Matching ignores case and
    word separators. Null and empty texts never match. Ids may be null or non-unique.
    Short items are matched exactly (see :class:`LeakSettings`) and have a cosine of 1.
    """
    answer = sanitize_text("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select(
        F.col("item_id").cast("bigint"),
        sanitize_text().alias("text"),
        answer.alias("answer"),
    )
    n_bytes = (
        items.agg(
            F.sum(F.octet_length("text") + F.octet_length("answer") + _ITEM_OVERHEAD)
        ).first()[0]
        or 1
    )
    n_blocks = math.ceil(n_bytes / settings.block_bytes)

    idf, n_passages = latent_space.compute_idf(documents)
    leak_dfs = []
    for block_id in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).distinct()
        block_table = block.toArrow().sort_by(
            [(name, "ascending") for name in block.columns]
        )
        # Give the corpus the same total weight as the items, so the space separates items and captures common words.
        corpus_weight = len(block_table) / max(len(block_table), n_passages, 1)
        corpus_fn = partial(latent_space.corpus_product, documents, idf, corpus_weight)
        tfidf = materialize(
            latent_space.passage_tfidf_vectors(block, idf, _ITEM_STRIDE)
        )
        term_vectors = (
            latent_space.right_singular_vectors(
                tfidf, settings.rank, further_rows=corpus_fn
            )
            * idf[:, None]
        )
        discard(tfidf)
        leak_dfs.append(
            _search_index(
                documents, ItemIndex(block_table, idf, term_vectors, settings)
            )
        )
    return reduce(DataFrame.union, leak_dfs)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` detects a benchmark item."""
    leaks = find_leaks(documents, benchmark, settings)
    return filter_by_keys(documents, row_key(), leaks.select("row_key"), "left_anti")


def _search_index(documents: DataFrame, index: ItemIndex) -> DataFrame:
    broadcast_index = broadcast_object(documents.sparkSession, index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_index = pickle.loads(broadcast_index.value)
        for batch in batches:
            for chunk in arrays.text_slices(batch["text"]):
                if leaks := list(local_index.leaks(batch["text"][chunk])):
                    rows, items, *metrics = map(pa.array, zip(*leaks))
                    doc_keys = batch[chunk].select(["doc_id", "row_key"]).take(rows)
                    yield pa.record_batch(
                        [*doc_keys.columns, local_index.item_ids.take(items), *metrics],
                        list(_LEAK_SCHEMA),
                    )

    texts = documents.select(
        F.col("doc_id").cast("bigint"),
        row_key().alias("row_key"),
        sanitize_text().alias("text"),
    )
    leaks = materialize(texts.mapInArrow(search, to_ddl(_LEAK_SCHEMA)))
    broadcast_index.destroy()
    return leaks


class ItemIndex:
    """Search index over one block of benchmark items, broadcast to executors."""

    def __init__(
        self,
        items: pa.Table,
        idf: np.ndarray,
        term_vectors: np.ndarray,
        settings: LeakSettings,
    ):
        is_long = arrays.word_hashes(items["text"].combine_chunks()).lengths >= max(
            1, settings.min_words
        )
        items, short_items = items.filter(is_long), items.filter(~is_long)
        self.item_ids = pa.concat_tables([items, short_items])[
            "item_id"
        ].combine_chunks()
        self._short_items = _ShortItemIndex(short_items, settings)
        self._words, self._answers = (
            arrays.word_hashes(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        self._idf = idf
        self._term_vectors = np.ascontiguousarray(term_vectors)
        self._settings = settings

        passages = Passages.of(self._words, _ITEM_STRIDE)
        vectors = passages.embedded(idf, self._term_vectors)
        norms = np.maximum(1e-6, np.linalg.norm(vectors, axis=1))
        self._directions = np.ascontiguousarray(vectors.T / norms)
        self._item_of = passages.rows
        # Even a verbatim copy scores below 1, due to projection loss and the difference in passage lengths.
        lengths = np.count_nonzero(passages.terms, axis=1)
        expected_cosines = norms * np.sqrt(
            np.minimum(lengths, PASSAGE_WORDS) / np.maximum(lengths, PASSAGE_WORDS)
        )
        self._min_cosines = (settings.min_cosine_share * expected_cosines).astype(
            np.float32
        )

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float, float, bool]]:
        """Yield ``(row, item, cosine, lcs_share, has_answer)`` for the best-matching window of each leak."""
        words = arrays.word_hashes(texts)
        for (row, item), cosine_by_offset in self._candidates(words).items():
            # Windows extend one item length beyond their passages. For long items, nearby passages share a window.
            margin = len(self._words[item])
            step, width = (
                max(1, margin // (4 * STRIDE)) * STRIDE,
                margin + len(self._answers[item]) + STRIDE,
            )
            starts = {offset // step * step for offset in cosine_by_offset}
            windows = (
                words[row][max(0, start - margin) : start + step + width]
                for start in starts
            )
            if best_match := max(
                filter(None, (self._check(window, item) for window in windows)),
                default=None,
            ):
                yield row, item, max(cosine_by_offset.values()), *best_match
        for row, item in self._short_items.held_by(texts, words):
            yield row, len(self._words) + item, 1.0, 1.0, True

    def _check(self, window: np.ndarray, item: int) -> tuple[float, bool] | None:
        """Return ``(lcs_share, has_answer)`` for a window of words, or None if it is below the match thresholds."""
        item_words = self._words[item]
        answer = self._answers[item]
        lcs_length = common_subsequence_length(item_words.tolist(), window.tolist())
        settings = self._settings
        lcs_share = lcs_length / len(item_words)
        has_ngram_match = lcs_length >= settings.min_run and _has_common_ngram(
            window, item_words, settings.min_run
        )
        if not has_ngram_match and lcs_share < min(
            settings.min_share, settings.min_share_with_answer
        ):
            return None
        answer = answer if len(answer) else item_words[-_TRAILING_WORDS:]
        has_answer = _has_common_ngram(window, answer, len(answer))
        return (
            (lcs_share, has_answer)
            if has_ngram_match or has_answer or lcs_share >= settings.min_share
            else None
        )

    def _candidates(self, words: Ragged) -> dict[tuple[int, int], dict[int, float]]:
        """Map each ``(row, item)`` to the word offsets and cosine similarities of its candidate passages."""
        passages, candidates = Passages.of(words), {}
        vectors = passages.embedded(self._idf, self._term_vectors)
        batch_size = max(1, _COSINE_BATCH_SIZE // max(1, len(self._item_of)))
        for start in range(0, len(vectors), batch_size):
            cosines = vectors[start : start + batch_size] @ self._directions
            for flat_index in np.flatnonzero(cosines >= self._min_cosines).tolist():
                passage, target = divmod(flat_index, len(self._item_of))
                scores = candidates.setdefault(
                    (int(passages.rows[start + passage]), int(self._item_of[target])),
                    {},
                )
                offset = int(passages.first_words[start + passage])
                scores[offset] = max(
                    scores.get(offset, 0.0), float(cosines[passage, target])
                )
        return candidates


class _ShortItemIndex:
    """Exact-match index that looks up each short item's full word sequence at every word offset of every text."""

    def __init__(self, items: pa.Table, settings: LeakSettings):
        words, self._answers = (
            arrays.word_hashes(items[name].combine_chunks())
            for name in ("text", "answer")
        )
        keys = arrays.span_hashes(words.values, words.offsets[:-1], words.offsets[1:])
        lengths = words.lengths
        self._keys_by_length = {
            length: keys[lengths == length] for length in set(lengths.tolist()) - {0}
        }
        self._items_of: dict[bytes, list[int]] = {}
        for item in range(len(words)):
            self._items_of.setdefault(words[item].tobytes(), []).append(item)
        self._min_phrase_words = settings.min_phrase_words

    def held_by(self, texts: pa.Array, words: Ragged) -> set[tuple[int, int]]:
        """Return the ``(row, item)`` pair for each leak."""

        @cache
        def get_sentence_offsets(row: int) -> set[int]:
            return set(
                arrays.word_hashes(
                    pa.array(_SENTENCE_BREAK.split(texts[row].as_py()))
                ).offsets.tolist()
            )

        matches = set()
        for row, start, end in self._places(words):
            for item in self._items_of.get(words[row][start:end].tobytes(), ()):
                if (row, item) in matches:
                    continue
                if len(answer := self._answers[item]):
                    margin = PASSAGE_WORDS + len(answer)
                    contexts = (
                        words[row][end : end + margin],
                        words[row][max(0, start - margin) : start],
                    )
                    is_match = any(
                        _has_common_ngram(context, answer, len(answer))
                        for context in contexts
                    )
                else:
                    is_match = end - start >= self._min_phrase_words or {
                        start,
                        end,
                    } <= get_sentence_offsets(row)
                if is_match:
                    matches.add((row, item))
        return matches

    def _places(self, words: Ragged) -> Iterator[tuple[int, int, int]]:
        """Yield ``(row, start, end)`` for each word n-gram whose hash matches an item."""
        for length, keys in self._keys_by_length.items():
            starts = arrays.concat_ranges(
                words.offsets[:-1], np.maximum(0, words.lengths - length + 1)
            )
            is_match = pc.is_in(
                arrays.span_hashes(words.values, starts, starts + length),
                pa.array(keys),
            )
            starts = starts[is_match.to_numpy(zero_copy_only=False)]
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            starts -= words.offsets[rows]
            yield from zip(rows.tolist(), starts.tolist(), (starts + length).tolist())


def common_subsequence_length(left: list[int], right: list[int]) -> int:
    """Compute the LCS length with a bit-parallel algorithm that packs a DP row into one integer (Hyyrö 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for mask in filter(None, map(position_masks.get, right)):
        matched = unmatched & mask
        unmatched = (unmatched + matched | unmatched - matched) & full_mask
    return len(left) - unmatched.bit_count()


def _has_common_ngram(left: np.ndarray, right: np.ndarray, n: int) -> bool:
    def get_ngrams(words: np.ndarray) -> set[bytes]:
        return {
            words[start : start + n].tobytes() for start in range(len(words) - n + 1)
        }

    return not get_ngrams(left).isdisjoint(get_ngrams(right))
