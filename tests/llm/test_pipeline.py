from __future__ import annotations

import pytest

import corpus_pipeline
from nearbite.workspace import materialize
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    replace_random_words,
    junk,
    prose,
    table,
    add_extra_columns,
)

FOOTER = "This line closes many of the documents."
ITEM = prose(7_000, 40)
CONFLICTING_COLUMNS = (
    "score",
    "label",
    "keep",
    "kept",
    "key",
    "row_key",
    "class_id",
    "token_ids",
    "n_lines",
    "a.b",
)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(n, int(n % 5 > 0)) for n in range(300)]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    table(spark, [(1, ITEM), (2, None)], "item_id").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_expected_content_and_preserves_columns(spark, folder):
    original = prose(400, 150).replace("\n", " ")
    rows = [(n, (prose if n % 5 else junk)(n, 20 + n)) for n in range(300)]
    rows += [(n, f"{prose(n, 60)}\n{FOOTER}") for n in (301, 302, 303)]
    rows += [
        (400, original),
        (401, original),
        (402, replace_random_words(original, 1, 0)),
        (500, f"{prose(500, 90)} {ITEM}"),
    ]
    docs = add_extra_columns(
        table(spark, [*rows, *EDGE_CASE_ROWS]).selectExpr("*", "0L AS n_chars"),
        *CONFLICTING_COLUMNS,
    )
    docs = docs.selectExpr("map('first', 1) AS `no.key`", "*")
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == input_dtypes
            and docs.where(
                "`a.b` || score || kept || key != repeat('mine', 4)"
            ).isEmpty()
        )
        docs = materialize(stage(spark, docs, folder))
        stage_outputs.append(
            {
                row.doc_id: row
                for row in docs.where("doc_id BETWEEN 0 AND 500").collect()
            }
        )

    quality_filtered, line_deduped, doc_deduped, decontaminated, tokenized = (
        stage_outputs
    )
    assert (
        set(quality_filtered)
        == {n for n, _ in rows if n % 5 or n >= 300}
        == set(line_deduped)
    )
    assert [n for n in line_deduped if FOOTER in line_deduped[n].text] == [
        303
    ] and line_deduped[301].n_chars == len(prose(301, 60))
    assert set(line_deduped) - set(doc_deduped) == {401, 402} and set(
        doc_deduped
    ) - set(decontaminated) == {500}
    assert (
        set(tokenized) == set(decontaminated)
        and docs.where("NOT round_trips OR n_tokens != size(token_ids)").isEmpty()
    )


def test_handles_empty_corpus(spark, folder):
    table(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
