"""Document quality classifier using gradient-boosted trees, with document-level text statistics as its only features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nearbite.arrow import changes, matrix_to_list_array, list_array_to_matrix
from nearbite.llm import text_arrays as arrays
from nearbite.llm.boosted_trees import BoostedTrees, BoostingSettings, fit_trees
from nearbite.llm.corpus import bounded_sample, apply_text_kernel
from nearbite.llm.text_arrays import Ragged

MAX_TRAINING_ROWS = 50_000

# Words up to this many bytes are mostly function words, in any language.
_SHORT_WORD_LENGTH = 3


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = MAX_TRAINING_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train a classifier on ``labels``, which maps each ``doc_id`` to a ``quality`` of 0 or 1.

    At most ``max_training_rows`` labelled documents are sampled by id hash. Features are computed on the executors, so
    no text is collected to the driver. Label rows with a null are ignored, and conflicting labels for an id are
    averaged. If there are no labels, every document scores 0.5.
    """
    sample_key = F.xxhash64("doc_id")
    labels_by_doc = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled_labels = bounded_sample(
        labels_by_doc.agg(F.avg("quality").alias("label")),
        sample_key,
        max_training_rows,
    )
    features = apply_text_kernel(
        lambda texts: matrix_to_list_array(_feature_matrix(texts)), "array<double>"
    ).alias("features")
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = labelled.select("doc_id", "label", features).distinct()
    examples = (
        examples.orderBy(sample_key, "doc_id", "features")
        .limit(max_training_rows)
        .toArrow()
    )
    feature_matrix = (
        list_array_to_matrix(examples["features"])
        if len(examples)
        else np.empty((0, 0))
    )
    return fit_trees(feature_matrix, examples["label"].to_numpy(), settings)


def quality_score(model: BoostedTrees) -> Column:
    """Return the probability that each row's ``text`` is high quality. Null and empty texts are also scored."""
    return apply_text_kernel(
        lambda texts: pa.array(model.probabilities(_feature_matrix(texts))), "double"
    )


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute size, character, word, line and repetition features for each text. Ratios treat 0 / 0 as 0."""
    text = arrays.utf8_bytes(texts, b"\n")
    n_texts, n_bytes = len(text), text.lengths - 1
    char_classes = arrays.classify_bytes(text.values)
    class_counts = (
        np.bincount(
            text.rows * arrays.N_CHAR_CLASSES + char_classes,
            minlength=n_texts * arrays.N_CHAR_CLASSES,
        )
        .reshape(n_texts, -1)
        .T
    )

    starts, ends = arrays.word_spans(char_classes)
    words = Ragged(
        arrays.span_hashes(text.values, starts, ends),
        np.searchsorted(starts, text.offsets),
    )
    word_rows = words.rows
    word_bytes = ends - starts
    n_words = words.lengths
    has_previous_word = ~changes(word_rows)
    bigrams = Ragged(
        words.values ^ arrays.mix64(np.roll(words.values, 1) * has_previous_word),
        words.offsets,
    )
    n_distinct_words, max_word_repeats = _repetition_stats(words)
    n_distinct_bigrams, max_bigram_repeats = _repetition_stats(bigrams)

    line_ends = np.flatnonzero(char_classes == arrays.NEWLINE)
    line_starts = np.append(0, line_ends[:-1] + 1)
    line_starts, line_ends = (
        line_starts[line_ends > line_starts],
        line_ends[line_ends > line_starts],
    )
    lines = Ragged(
        arrays.span_hashes(text.values, line_starts, line_ends),
        np.searchsorted(line_starts, text.offsets),
    )

    def safe_ratio(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return counts / np.maximum(1, totals)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return safe_ratio(np.bincount(word_rows, values, n_texts), n_words)

    return {
        "bytes": n_bytes,
        "words": n_words,
        "lower_case": safe_ratio(class_counts[arrays.LOWER], n_bytes),
        "upper_case": safe_ratio(class_counts[arrays.UPPER], n_bytes),
        "digits": safe_ratio(class_counts[arrays.DIGIT], n_bytes),
        "spaces": safe_ratio(class_counts[arrays.SPACE], n_bytes),
        "full_stops_per_word": safe_ratio(class_counts[arrays.FULL_STOP], n_words),
        "punctuation_per_word": safe_ratio(class_counts[arrays.PUNCTUATION], n_words),
        "symbols_per_word": safe_ratio(class_counts[arrays.SYMBOL], n_words),
        "bytes_per_word": mean_per_word(word_bytes),
        "short_words": mean_per_word(word_bytes <= _SHORT_WORD_LENGTH),
        "doubled_words": mean_per_word(has_previous_word & ~changes(words.values)),
        "repeated_words": safe_ratio(n_words - n_distinct_words, n_words),
        "repeated_word_pairs": safe_ratio(n_words - n_distinct_bigrams, n_words),
        "most_frequent_word": safe_ratio(max_word_repeats, n_words),
        "most_frequent_word_pair": safe_ratio(max_bigram_repeats, n_words),
        "words_per_line": safe_ratio(n_words, lines.lengths),
        "repeated_lines": safe_ratio(
            lines.lengths - _repetition_stats(lines)[0], lines.lengths
        ),
        "lines_with_full_stop": safe_ratio(
            np.bincount(
                lines.rows, char_classes[line_ends - 1] == arrays.FULL_STOP, n_texts
            ),
            lines.lengths,
        ),
    }


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_statistics(texts).values()))


def _repetition_stats(hashes: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct count and how often its most frequent value repeats after the first occurrence."""
    distinct, counts = arrays.count_within_rows(hashes)
    max_repeats = np.zeros(len(hashes), np.int64)
    np.maximum.at(max_repeats, distinct.rows, counts - 1)
    return distinct.lengths, max_repeats
