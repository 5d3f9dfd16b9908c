"""Tests for the CSV and JSON expressions. All inputs, valid or malformed, are synthetic."""

from __future__ import annotations

import csv
from itertools import product

import pandas as pd
from pyspark.sql import functions as F

from nearbite.functions.csv_text import (
    field_text,
    split_fields,
    split_records,
    split_verbatim,
)
from nearbite.sources.submissions import Submissions


def evaluate_on_all_strings(spark, expression, alphabet: str, max_length: int) -> dict:
    """Evaluate ``expression`` on every string over ``alphabet`` of up to ``max_length`` characters."""
    texts = [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]
    df = spark.createDataFrame(pd.DataFrame({"text": texts})).select(
        "text", expression(F.col("text"))
    )
    return dict(df.collect())


def test_split_fields_matches_strict_csv_reader(spark):
    def is_well_formed(record: str) -> bool:
        unquoted_parts = record.split('"')[::2]
        valid_opening_quotes = all(
            part == "" or part.endswith(",") for part in unquoted_parts[:-1]
        )
        valid_closing_quotes = all(
            part == "" or part.startswith(",") for part in unquoted_parts[1:]
        )
        return (
            record.count('"') % 2 == 0 and valid_opening_quotes and valid_closing_quotes
        )

    for record, fields in evaluate_on_all_strings(
        spark, lambda text: F.transform(split_fields(text), field_text), 'a,"', 8
    ).items():
        expected = [field or None for field in next(csv.reader([record])) or [""]]
        assert fields == (expected if is_well_formed(record) else None), record


def test_split_records_splits_on_unquoted_line_breaks(spark):
    for content, records in evaluate_on_all_strings(
        spark, split_records, 'a"\r\n', 6
    ).items():
        expected = [""]
        for char in content:
            if char == "\n" and expected[-1].count('"') % 2 == 0:
                expected[-1:] = [expected[-1].removesuffix("\r"), ""]
            else:
                expected[-1] += char
        assert records == list(filter(None, expected)), content


def test_split_verbatim_splits_on_commas_followed_by_even_quote_count(spark):
    for line, fields in evaluate_on_all_strings(
        spark, split_verbatim, 'a,"', 7
    ).items():
        offsets = [
            i
            for i, char in enumerate(line)
            if char == "," and line[i:].count('"') % 2 == 0
        ]
        assert fields == [
            line[start + 1 : end]
            for start, end in zip([-1, *offsets], [*offsets, len(line)])
        ], line


def test_long_field_is_not_truncated(spark):
    content = F.concat(F.lit('id,"'), F.repeat(F.lit('x"",\n'), 300_000), F.lit('"\n'))
    text = field_text(split_fields(split_records(content)[0])[1])
    assert spark.range(1).select(F.length(text)).first()[0] == 4 * 300_000


def test_duplicate_json_key_uses_last_value_and_long_ids_keep_precision(spark):
    payload = '{"user_id": 1, "user_id": 123456789012345678901234, "reviews": [{"stars": 1, "stars": "3.9"}]}'
    df = spark.createDataFrame(
        pd.DataFrame({"submission_id": [1], "sent_at": [0], "payload": [payload]})
    )
    entry = Submissions.parse(df).entries().first()
    assert (entry.user_id, entry.business_id, entry.stars) == (
        "123456789012345678901234",
        None,
        3,
    )


def test_integers_of_any_size_or_notation_parse_as_ids(spark):
    digits = "1234567890" * 4
    ids = {
        digits: digits,
        f"-{digits}.00": f"-{digits}",
        "1e10": "10000000000",
        "1.5E3": "1500",
        "7.0": "7",
        "0": "0",
    }
    ids |= {
        "1.5": None,
        "1e-10": None,
        "1.23456789e7": None,
        f"{digits}.5": None,
        f"0{digits}": None,
        "true": None,
    }
    payloads = [
        f'{{"user_id" : {number}, "reviews": [{{"business_id": {number}}}]}}'
        for number in ids
    ]
    df = spark.createDataFrame(
        pd.DataFrame(
            {"submission_id": range(len(ids)), "sent_at": 0, "payload": payloads}
        )
    )
    entries = (
        Submissions.parse(df)
        .entries()
        .select("submission_id", "user_id", "business_id")
        .collect()
    )
    assert sorted(entries) == [
        (i, expected, expected) for i, expected in enumerate(ids.values()) if expected
    ]
