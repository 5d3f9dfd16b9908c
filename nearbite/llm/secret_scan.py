"""Detect credentials in text using three regex patterns and a conditional random field (CRF) tagger."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearbite.llm.corpus import (
    bounded_sample,
    apply_text_kernel,
    row_key,
    sanitize_text,
)
from nearbite.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, fit_crf
from nearbite.llm.secret_examples import Example, generate_synthetic_examples
from nearbite.llm.secret_tokens import N_FEATURES, Tokens


class Pattern(NamedTuple):
    """A regex rule for one kind of secret.

    The secret is the last capture group of ``expression`` and must have at least ``min_length`` characters.
    ``hint`` is a prefilter regex: texts that do not match it are skipped.
    """

    kind: str
    expression: str
    min_length: int
    hint: str


_SECRET_NAME = "(?i)(password|passwd|secret|token|api_?key)"
PATTERNS = (
    Pattern(
        "assign",
        _SECRET_NAME + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        _SECRET_NAME,
    ),
    Pattern("access", "(AKIA[A-Z0-9]+)", 16, "AKIA"),
    Pattern("hex", "([0-9a-f]{32,})", 32, "[0-9a-f]{32}"),
)
TAGGER_KIND = "crf"
KINDS = (*(pattern.kind for pattern in PATTERNS), TAGGER_KIND)

MAX_TRAINING_PASSAGES = 1000
_PASSAGE_CHARS = 160
_N_SYNTHETIC_EXAMPLES = 3000
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def train_secret_tagger(
    documents: DataFrame,
    labelled: Sequence[Example] = (),
    *,
    max_passages: int = MAX_TRAINING_PASSAGES,
) -> Crf:
    """Train the CRF tagger on a corpus and optional ``labelled`` examples.

    Samples up to ``max_passages`` texts by hash and takes one short passage from each. The passages are labelled with
    the regex patterns. Those without a match are also augmented with synthetic secrets and hard negatives.
    """
    texts = documents.select(row_key().alias("draw"), sanitize_text().alias("text"))
    start_sql = f"int(1 + pmod(draw, greatest(1, length(text) - {_PASSAGE_CHARS})))"
    sample_df = texts.selectExpr(
        "draw", f"substring(text, {start_sql}, {_PASSAGE_CHARS}) AS passage"
    )
    sample_df = bounded_sample(sample_df, F.col("draw"), max_passages)
    # Drop the first and last word: they may be truncated, and a partial secret would be labelled as a non-secret.
    passages = [" ".join(row.passage.split(" ")[1:-1]) for row in sample_df.collect()]
    matches = pattern_spans(pa.array(passages, pa.string()))
    examples = [
        Example(text, [(start, end) for _, start, end in spans])
        for text, spans in zip(passages, matches)
    ]
    clean_texts = [example.text for example in examples if not example.spans]
    return fit_tagger(
        [
            *labelled,
            *examples,
            *generate_synthetic_examples(clean_texts, _N_SYNTHETIC_EXAMPLES),
        ]
    )


def with_secrets(documents: DataFrame, tagger: Crf) -> DataFrame:
    """Add a ``secrets`` column listing the ``kind``, ``start`` and ``end`` of each detected secret.

    Offsets are in code points. Spans are sorted by start, then in ``KINDS`` order. All :data:`PATTERNS` matches and
    tagger spans are included, so spans of different kinds may overlap. A null or empty text gets an empty list.
    """

    def scan(texts: pa.Array) -> pa.Array:
        spans_by_row = pattern_spans(texts)
        for row, start, end in tagged_spans(texts, tagger):
            spans_by_row[row].append((TAGGER_KIND, start, end))
        return pa.array(
            [sorted(spans, key=lambda span: span[1]) for spans in spans_by_row],
            _SPANS_TYPE,
        )

    return documents.withColumn(
        "secrets",
        apply_text_kernel(scan, "array<struct<kind: string, start: int, end: int>>"),
    )


def pattern_spans(texts: pa.Array) -> list[list[tuple[str, int, int]]]:
    """Return, per text, each pattern's leftmost non-overlapping matches that meet its minimum length."""
    spans_by_row = [[] for _ in range(len(texts))]
    for kind, expression, min_length, hint in PATTERNS:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, hint)
        ).to_pylist():
            spans = (
                match.span(match.lastindex)
                for match in re.finditer(expression, texts[row].as_py(), re.ASCII)
            )
            spans_by_row[row] += [
                (kind, start, end) for start, end in spans if end - start >= min_length
            ]
    return spans_by_row


def tagged_spans(texts: pa.Array, tagger: Crf) -> Iterator[tuple[int, int, int]]:
    """Decode the most likely tag sequence for each text and return its spans as ``(row, start, end)``."""
    tokens = Tokens.of(texts)
    tags = tagger.decode(tagger.emissions(tokens.features()), tokens.counts)
    rows, starts = tokens.locate(tokens.starts[tags == BEGIN])
    _, ends = tokens.locate(
        tokens.ends[(tags != OUTSIDE) & (np.roll(tags, -1) != INSIDE)]
    )
    return zip(rows.tolist(), starts.tolist(), ends.tolist())


def fit_tagger(examples: Sequence[Example]) -> Crf:
    tokens = Tokens.of(pa.array([example.text for example in examples], pa.string()))
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text_offset, (text, spans) in zip(tokens.text.offsets, examples):
        for span in spans:
            start, end = (
                text_offset + len(text[:char_offset].encode()) for char_offset in span
            )
            span_tags = tags[
                np.searchsorted(tokens.ends, start, side="right") : np.searchsorted(
                    tokens.starts, end
                )
            ]
            span_tags[:1], span_tags[1:] = BEGIN, INSIDE
    return fit_crf(
        tokens.features(), tags, tokens.counts[tokens.counts > 0], N_FEATURES
    )
