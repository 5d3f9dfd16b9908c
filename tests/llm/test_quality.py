from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from nearbite.llm.boosted_trees import BoostingSettings, fit_trees
from nearbite.llm.quality import quality_score, text_statistics, train_quality_model
from tests.llm.texts import EDGE_CASE_ROWS, junk, prose, table, add_extra_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_text_statistics_for_short_empty_and_null_text():
    actual = text_statistics(pa.array(["", "Go go go, É1!\n\nab #.\nab #.", None]))
    assert all(values[0] == values[2] == 0 for values in actual.values())
    expected = {
        "bytes": 27,
        "words": 6,
        "upper_case": 3 / 27,
        "symbols_per_word": 2 / 6,
        "doubled_words": 2 / 6,
    }
    expected |= {
        "repeated_words": 2 / 6,
        "repeated_lines": 1 / 3,
        "lines_with_full_stop": 2 / 3,
        "words_per_line": 2,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)


def test_trees_learn_feature_interaction_and_match_row_wise_traversal():
    rows = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)
    model = fit_trees(
        rows[:2_000],
        labels[:2_000].astype(float),
        BoostingSettings(n_trees=30, depth=3),
    )

    def predict_row(row: np.ndarray) -> float:
        margin = model.bias
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        return 1 / (1 + np.exp(-margin))

    scores = model.probabilities(rows[2_000:])
    assert ((scores >= 0.5) == labels[2_000:]).mean() > 0.97
    assert scores[:50] == pytest.approx([predict_row(row) for row in rows[2_000:2_050]])


def test_classifies_held_out_junk_and_prose(spark):
    rows = [(n, (prose if n % 5 else junk)(n, 20 + n % 170)) for n in range(600)]
    documents = add_extra_columns(
        table(spark, [*rows, *EDGE_CASE_ROWS]), "label", "features", "quality"
    )
    labels = [
        *((n, int(n % 5 > 0)) for n in range(400)),
        (1, 1),
        (2, None),
        (None, 0),
        (-5, 0),
        (9006, 0),
        (9006, 1),
    ]
    model = train_quality_model(
        documents, spark.createDataFrame(labels, LABELS_SCHEMA), max_training_rows=300
    )

    scored_rows = documents.select("doc_id", quality_score(model)).collect()

    assert len(scored_rows) == 600 + len(EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scored_rows
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == (doc_id % 5 > 0)
                for doc_id, score in scored_rows[400:600]
            ]
        )
        >= 0.98
    )


def test_model_trained_without_labels_returns_neutral_score(spark):
    model = train_quality_model(
        table(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert table(spark, [(1, "Text.")]).select(quality_score(model)).first()[0] == 0.5
    assert table(spark, []).select(quality_score(model)).isEmpty()
