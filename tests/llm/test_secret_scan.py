"""Tests for secret scanning. All credentials in this file are fake."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from nearbite.llm.crf import INSIDE, OUTSIDE, Crf, posteriors, viterbi
from nearbite.llm.secret_examples import generate_synthetic_examples
from nearbite.llm.secret_scan import (
    pattern_spans,
    tagged_spans,
    train_secret_tagger,
    with_secrets,
)
from tests.llm.texts import EDGE_CASE_ROWS, prose, table, add_extra_columns

HEX = "0123456789abcdef" * 2


@pytest.fixture(scope="module")
def tagger(spark) -> Crf:
    return train_secret_tagger(
        table(spark, [*((n, prose(n, 80)) for n in range(300)), *EDGE_CASE_ROWS])
    )


@pytest.fixture
def transitions() -> np.ndarray:
    scores = np.random.default_rng(0).normal(size=(3, 3))
    scores[OUTSIDE, INSIDE] = -1e4
    return scores


def test_viterbi_and_posteriors_match_brute_force(transitions):
    lengths = np.array([1, 5, 3, 6, 2])
    emissions = np.random.default_rng(1).normal(size=(lengths.sum(), 3))
    best_tags = []
    marginals = []
    transition_counts = np.zeros((3, 3))
    for seq_emissions in np.split(emissions, np.cumsum(lengths)[:-1]):
        paths = np.array(list(product(range(3), repeat=len(seq_emissions))))
        padded_paths = np.pad(paths, ((0, 0), (1, 1)))
        scores = seq_emissions[np.arange(len(seq_emissions)), paths].sum(
            axis=1
        ) + transitions[padded_paths[:, :-1], padded_paths[:, 1:]].sum(axis=1)
        path_probs = np.exp(scores) / np.exp(scores).sum()
        best_tags += paths[scores.argmax()].tolist()
        marginals.append(np.tensordot(path_probs, np.eye(3)[paths], 1))
        np.add.at(
            transition_counts,
            (padded_paths[:, :-1], padded_paths[:, 1:]),
            path_probs[:, None],
        )
    assert viterbi(emissions, transitions, lengths).tolist() == best_tags
    assert all(
        map(
            np.allclose,
            posteriors(emissions, transitions, lengths),
            (np.vstack(marginals), transition_counts),
        )
    )


def test_pruned_decoding_matches_full_viterbi(transitions):
    emissions = np.random.default_rng(2).normal(-12, 9, size=(20_000, 3)) * [0, 1, 1]
    lengths = np.array([1, 999, 19_000])
    tags = Crf(np.zeros((0, 2)), transitions).decode(emissions, lengths)
    assert (tags == viterbi(emissions, transitions, lengths)).all()


def test_pattern_spans_use_code_point_offsets():
    cases = {
        f'😀 Api_Key" : "{HEX}"': [("assign", 14, 46), ("hex", 14, 46)],
        "token=short password=token=12345678": [("assign", 21, 35)],
        "secret\t=12345678 ſecret=12345678 to\u212aen=12345678": [],
        f"AKIA{'A' * 11} xAKIA{'7' * 12}y": [("access", 17, 33)],
        f"{HEX[1:]} {HEX.upper()} g{HEX}0": [("hex", 66, 99)],
    }
    assert pattern_spans(pa.array(cases)) == list(cases.values())


def test_tagger_has_high_precision_and_recall_on_held_out_spans(tagger):
    examples = list(
        generate_synthetic_examples(
            [prose(1_000 + n, 40) for n in range(200)], 1_000, seed=1
        )
    )
    expected = {
        (row_idx, *span)
        for row_idx, example in enumerate(examples)
        for span in example.spans
    }
    actual = set(tagged_spans(pa.array([example.text for example in examples]), tagger))
    assert len(actual & expected) > 0.92 * max(len(expected), len(actual))


def test_tagger_detects_secrets_missed_by_patterns_without_false_positives(tagger):
    secrets = ["Tr0ub4dor3x", "hf_" + "aB3dE5gH7jK9mN1pQ3sT5vW7yZ9bC1dE3f"]
    text = f"{prose(1, 50)} pwd: {secrets[0]} and {secrets[1]} or +1 (555) 123-4567 at 10.0.0.1 {prose(2, 500)}"
    assert pattern_spans(pa.array([text])) == [[]]
    assert [
        text[start:end] for _, start, end in tagged_spans(pa.array([text]), tagger)
    ] == secrets


def test_handles_edge_case_rows(spark, tagger):
    long_text = prose(3, 100_000)
    documents = add_extra_columns(
        table(spark, [(1, f'{long_text} token = "{HEX}"'), *EDGE_CASE_ROWS]), "secrets"
    )
    long_text_spans, *edge_case_spans = (
        row.secrets for row in with_secrets(documents, tagger).collect()
    )
    assert long_text_spans == [
        (kind, len(long_text) + 10, len(long_text) + 42)
        for kind in ("assign", "hex", "crf")
    ]
    assert (
        edge_case_spans == [[]] * len(EDGE_CASE_ROWS)
        and with_secrets(table(spark, [(1, None)]), tagger).first().secrets == []
    )


def test_handles_empty_input(spark):
    assert with_secrets(
        table(spark, []), train_secret_tagger(table(spark, []))
    ).isEmpty()
