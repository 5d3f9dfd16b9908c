from __future__ import annotations

from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearbite.arrow import lengths_to_offsets
from nearbite.llm.fingerprints import (
    fingerprints,
    fingerprint_similarity,
    parse,
    with_fingerprint,
)
from nearbite.llm.text_arrays import utf8_bytes
from tests.llm.texts import EDGE_CASE_ROWS, prose, table, add_extra_columns


def get_phrases_by_level(text: str) -> list[set[tuple[int, int, int]]]:
    """Return the phrases at each parse level as (start, end, name) tuples."""
    levels = [level for level, _, _ in parse(utf8_bytes(pa.array([text])))]
    return [
        {
            (*span, name)
            for span, name in zip(
                pairwise(lengths_to_offsets(level.n_bytes)), level.names
            )
        }
        for level in levels
    ]


@pytest.mark.parametrize("prefix", ["x", "aaaa", prose(2, 37)])
def test_interior_phrases_are_shift_invariant(prefix):
    text = prose(1, 3_000)
    shift = len(prefix.encode())
    for depth, (standalone, embedded) in enumerate(
        zip(
            get_phrases_by_level(text)[:5], get_phrases_by_level(prefix + text + "tail")
        )
    ):
        margin = 20 * 4**depth
        interior = {
            (a + shift, b + shift, name)
            for a, b, name in standalone
            if margin < a and b < len(text) - margin
        }
        assert interior and interior <= embedded


@pytest.mark.parametrize(
    "text", [prose(1, 500), "ab" * 999, "a" * 999, "abc" * 500 + "d"]
)
def test_each_level_covers_text_and_at_least_halves_phrase_count(text):
    levels = get_phrases_by_level(text)
    assert all(
        sum(end - start for start, end, _ in level) == len(text.encode())
        for level in levels
    )
    assert (
        all(2 * len(upper) <= len(lower) for lower, upper in pairwise(levels))
        and len(levels[-1]) == 1
    )


@settings(deadline=None)
@given(st.lists(st.text("ab\0é ", max_size=50), min_size=1))
def test_fingerprints_are_unique_per_text_and_independent_of_batch(texts):
    batch_fingerprints = fingerprints(pa.array(texts)).to_pylist()
    assert batch_fingerprints == [
        fingerprints(pa.array([text]))[0].as_py() for text in texts
    ]
    assert len(set(batch_fingerprints)) == len(set(texts))


def test_similarity_reflects_text_overlap(spark):
    text, other = prose(1, 2_000), prose(2, 2_000)
    variants = [
        text,
        "Moved. " + text,
        other[: len(text) // 2] + text[: len(text) // 2],
        other,
        "",
        None,
    ]
    df = with_fingerprint(
        table(spark, list(enumerate(variants))).selectExpr("*", f"'{text}' AS base"),
        "base",
        "a",
    )
    similarities = (
        with_fingerprint(df)
        .select(fingerprint_similarity("a", "fingerprint"))
        .collect()
    )
    identical, shifted, half_overlap, *unrelated = (row[0] for row in similarities)
    assert (
        identical == 1
        and shifted > 0.9
        and 0.2 < half_overlap < 0.5
        and max(unrelated) < 0.12
    )


def test_handles_edge_case_rows(spark):
    fingerprinted_df = with_fingerprint(
        add_extra_columns(table(spark, EDGE_CASE_ROWS), "fingerprint")
    )
    rows = fingerprinted_df.withColumn(
        "own", fingerprint_similarity("fingerprint", "fingerprint")
    ).collect()
    assert (
        len({(row.text or "", row.fingerprint) for row in rows})
        == len({row.fingerprint for row in rows})
        == 9
    )
    assert [row.own for row in rows] == [1] * len(EDGE_CASE_ROWS) and with_fingerprint(
        table(spark, [])
    ).isEmpty()
