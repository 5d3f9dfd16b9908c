"""Synthetic text generators and DataFrame helpers for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from itertools import accumulate, product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ka lo mi ne ru sa ti vo ze bä ño ul".split()
_WORDS = [
    "".join(syllables)
    for length in (1, 2, 3, 4)
    for syllables in product(_SYLLABLES, repeat=length)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(3, len(_WORDS) + 3)))

Rows = Sequence[tuple[int | None, str | None]]


def words(seed: int, n_words: int) -> list[str]:
    return random.Random(seed).choices(_WORDS, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words)


def prose(seed: int, n_words: int) -> str:
    """Generate synthetic text with nine words per sentence and four sentences per line."""
    sampled_words = words(seed, n_words)
    sentences = [
        " ".join(sampled_words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text: a keyword list, all caps, symbol-heavy text or a single repeated word."""
    sampled_words = words(seed, n_words)
    return random.Random(seed).choice(
        [
            " | ".join(sampled_words),
            "!! ".join(sampled_words).upper(),
            "$$$ ".join(sampled_words),
            " ".join(sampled_words[:1] * n_words),
        ]
    )


def generate_cjk_text(seed: int, n_chars: int) -> str:
    """Generate a string of random CJK characters with no whitespace."""
    return "".join(
        chr(0x4E00 + offset)
        for offset in random.Random(seed).choices(range(3_000), k=n_chars)
    )


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\W_]+", re.sub("[\u3000-\u9fff]", r" \g<0> ", (text or "").lower())
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with unique out-of-vocabulary tokens."""
    tokens = text.split(" ")
    for index in random.Random(seed).sample(range(len(tokens)), n_edits):
        tokens[index] = f"new{seed}x{index}"
    return " ".join(tokens)


# Covers null, empty, whitespace-only and very long text, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS: Rows = [
    (-5, None),
    (9001, ""),
    (9002, " \n\t\n"),
    (9003, "😀 ǅ İ ß \x00 \u2028 字"),
    (9004, prose(9004, 120_000)),
    (9005, prose(9005, 40)),
    (9005, prose(9005, 40)),
    (9006, prose(9006, 40)),
    (9006, prose(9007, 40)),
    (None, prose(9008, 40)),
    (None, None),
    (2**63 - 1, "x"),
]


def table(
    spark: SparkSession, rows: Rows, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    ids, texts = zip(*rows) if rows else ((), ())
    return spark.createDataFrame(
        pa.table({key: pa.array(ids, pa.int64()), text: pa.array(texts, pa.string())})
    )


def add_extra_columns(rows: DataFrame, *column_names: str) -> DataFrame:
    """Add constant columns to test for name collisions with a transformation's internal columns."""
    return rows.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
