from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearbite.llm.repeated_spans import remove_repeated_spans, choose_block_bytes
from nearbite.llm.suffix_order import longest_previous_factors, sort_suffixes
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    Rows,
    replace_random_words,
    sort_rows,
    prose,
    table,
    add_extra_columns,
)


def remove_spans_by_brute_force(rows: Rows, min_length: int) -> list[tuple]:
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_span = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_by_span.setdefault(data[start : start + min_length], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_span[data[start : start + min_length]] < doc_id
            ):
                removed_mask[start : start + min_length] = b"x" * min_length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"x+", removed_mask)],
                kept_bytes,
            )
        )
    return sort_rows(results)


def run_span_removal(spark, rows: Rows, **options) -> list[tuple]:
    result = remove_repeated_spans(
        add_extra_columns(table(spark, rows), "block", "kept"), **options
    ).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result
    )


@settings(deadline=None)
@given(
    st.binary(min_size=6, max_size=60).map(
        lambda data: bytes(byte % 3 * 127 for byte in data)
    )
)
def test_longest_previous_factors_match_brute_force(data):
    starts = np.arange(len(data) - 5)
    order, lcp = sort_suffixes(np.frombuffer(data, np.uint8), starts, 6)
    suffixes = [data[start : start + 6] for start in starts]
    expected = [
        max(
            (len(os.path.commonprefix([suffixes[i], s])) for s in suffixes[:i]),
            default=0,
        )
        for i in order
    ]
    assert longest_previous_factors(starts[order], lcp).tolist() == expected


@pytest.mark.parametrize(
    "options", [{}, {"block_bytes": 100_000, "frequent": 3}], ids=["defaults", "split"]
)
def test_removes_duplicate_spans_and_keeps_first_occurrence(spark, options):
    base_text = prose(1, 300)
    shared_passage = prose(2, 30)
    rows = [
        (7, base_text),
        (8, base_text),
        (5, replace_random_words(base_text, 6, 0)),
        (9, base_text.encode()[100:149].decode(errors="ignore")),
        (10, "é" * 25),
        (11, "é" * 400),
        (12, prose(3, 20) * 3),
        *(
            (100 + n, f"{prose(100 + n, n % 7)}{shared_passage}{prose(200 + n, n % 5)}")
            for n in range(40)
        ),
        (None, base_text),
        (9999, EDGE_CASE_ROWS[4][1][5_000:300_000]),
        *EDGE_CASE_ROWS,
    ]
    assert run_span_removal(spark, rows, **options) == remove_spans_by_brute_force(
        rows, 50
    )


@pytest.mark.parametrize("length", [1, 7])
def test_matches_can_overlap_but_never_cross_document_boundaries(spark, length):
    rng = random.Random(length)
    rows = [
        (rng.randrange(90), "".join(rng.choices("ab\0", k=rng.randrange(40))))
        for _ in range(120)
    ]
    assert run_span_removal(
        spark, rows, min_length=length, frequent=25
    ) == remove_spans_by_brute_force(rows, length)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "short")]], ids=["no rows", "no suffixes"]
)
def test_handles_input_without_candidate_spans(spark, rows):
    assert run_span_removal(spark, rows) == remove_spans_by_brute_force(rows, 50)


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**12, 10**14])
def test_block_pair_count_grows_at_most_linearly_with_corpus_size(corpus_bytes):
    block_bytes = choose_block_bytes(corpus_bytes)
    assert (
        corpus_bytes / block_bytes
    ) ** 2 < corpus_bytes / 600 and block_bytes <= 250_000_000
