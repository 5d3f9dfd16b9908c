from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from nearbite.arrow import lengths_to_offsets
from nearbite.llm.byte_pairs import (
    SPLIT_PATTERN,
    TreeCoder,
    Vocabulary,
    decode,
    encode,
    encode_and_decode,
)
from nearbite.llm.jobs import RANK_FILE
from nearbite.llm.text_arrays import Ragged, utf8_bytes
from tests.llm.texts import EDGE_CASE_ROWS, table, add_extra_columns

VOCABULARY = Vocabulary.load(Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE)
ENCODER = TreeCoder(VOCABULARY)
TIKTOKEN = tiktoken.Encoding(
    "test", pat_str=SPLIT_PATTERN, mergeable_ranks=VOCABULARY.ranks, special_tokens={}
)


def assert_encoded_like_tiktoken(texts: list[str]) -> None:
    assert ENCODER.encode_texts(pa.array(texts, pa.string())).to_pylist() == list(
        map(TIKTOKEN.encode_ordinary, texts)
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab st'l  \n\t\r\x1c\x85\xa0\u2003é字😀1²!."), min_size=1))
def test_encoding_matches_tiktoken(texts):
    assert_encoded_like_tiktoken(texts)


def test_pretokenization_matches_tiktoken_across_code_points():
    # The apostrophe is grouped with a preceding symbol, but starts a new regex match after a letter or a number.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    for start in range(0, len(code_points), 1024):
        assert_encoded_like_tiktoken(
            [" ".join(f"{chr(cp)}'s" for cp in code_points[start : start + 1024])]
        )


def test_long_pretokens_with_cascading_boundary_merges_match_tiktoken():
    assert_encoded_like_tiktoken(
        ["a" * 20_001, "ab" * 3_333 + "a", " " * 999 + "x", "1" * 777, "<|endoftext|>"]
    )


@settings(deadline=None, max_examples=300)
@given(*[st.text("aentsh ", min_size=1, max_size=24)] * 3)
def test_join_is_associative_and_matches_encoding_of_concatenated_text(a, b, c):
    def join_tokens(left: list[int], right: list[int]) -> list[int]:
        return ENCODER.join(
            Ragged(np.array(left + right), lengths_to_offsets([len(left), len(right)]))
        ).values.tolist()

    x, y, z, expected = (
        ENCODER.merge_by_rank(utf8_bytes(pa.array([t]))).values.tolist()
        for t in (a, b, c, a + b + c)
    )
    assert (
        join_tokens(join_tokens(x, y), z)
        == join_tokens(x, join_tokens(y, z))
        == expected
    )


def test_edge_case_rows_round_trip(spark):
    documents = add_extra_columns(
        table(spark, EDGE_CASE_ROWS), "token_ids", "decoded", "ranks"
    )
    rows = decode(encode(documents, VOCABULARY), VOCABULARY).collect()
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and rows == encode_and_decode(documents, VOCABULARY).collect()
    )
    for row in rows:
        text = row.text or ""
        assert (row.token_ids, row.decoded, row.ranks) == (
            TIKTOKEN.encode_ordinary(text),
            text.encode(),
            "mine",
        )
    assert encode(table(spark, []), VOCABULARY).isEmpty()


def test_invalid_token_ids_decode_to_null(spark):
    df = spark.createDataFrame(
        [([64, 65],), (None,), ([64, None],), ([-1],), ([10**6],)],
        "token_ids array<int>",
    )
    assert [row.decoded for row in decode(df, VOCABULARY).collect()] == [
        b"ab",
        b"",
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError, match="256"):
        Vocabulary({b"a": 0})
