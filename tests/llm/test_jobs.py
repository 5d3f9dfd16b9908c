"""Test the jobs on the sample tables against reference SQL where possible, and otherwise against ground truth."""

from __future__ import annotations

import os
import re
from html import unescape
from pathlib import Path

import pandas as pd
import pytest

from nearbite.llm import jobs, jobs_sql
from tests.comparison import assert_same_table, frame, run_sql
from tests.runs import recorded_plans

DATA_DIR = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.mark.parametrize(
    ("job", "sql", "is_native"),
    [
        (jobs.url_verdicts, jobs_sql.URL_RULE_MATCHES, True),
        (jobs.secret_report, jobs_sql.SECRET_PATTERN_MATCHES, False),
        (jobs.repeated_span_report, jobs_sql.REPEATED_SPAN_COUNTS, False),
        (jobs.repeated_line_report, jobs_sql.REPEATED_LINE_REPORT, True),
        (jobs.token_report, jobs_sql.DECODED_DIGESTS, False),
        (jobs.contamination_report, jobs_sql.VERBATIM_CONTAMINATION, False),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_job_matches_reference_sql(spark, job, sql, is_native):
    expected = run_sql(sql, DATA_DIR)
    with recorded_plans() as plans:
        actual = job(spark, DATA_DIR).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    assert not re.search(
        "Python|InArrow|InPandas" if is_native else "BatchEvalPython", "".join(plans)
    )
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin", "".join(plans))


def test_quality_scores_predict_held_out_labels(spark):
    scored = jobs.quality_scores(spark, DATA_DIR).toPandas()
    held_out = scored[scored.held_out].merge(
        pd.read_parquet(DATA_DIR / "labels.parquet")
    )
    assert (
        0.25 < scored.held_out.mean() < 0.4
        and (held_out.predicted == held_out.quality).mean() > 0.95
    )
    assert not set(jobs.training_labels(spark, DATA_DIR).toPandas().doc_id) & set(
        held_out.doc_id
    )


def test_page_texts_extracts_blocks_from_article_element(spark):
    pages = (
        jobs.page_texts(spark, DATA_DIR)
        .toPandas()
        .merge(pd.read_parquet(DATA_DIR / "pages.parquet"), "outer")
    )
    for page in pages.itertuples():
        blocks = re.split(
            "<p>|<h1>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        blocks = (
            " ".join(unescape(re.sub("<[^>]*>", "", block)).split()) for block in blocks
        )
        assert page.text == "\n\n".join(filter(None, blocks)) and page.n_chars == len(
            page.text
        )


def test_near_duplicate_clusters_match_similar_pairs(spark):
    clusters = (
        jobs.near_duplicate_report(spark, DATA_DIR).toPandas().set_index("doc_id")
    )
    pairs = frame(jobs_sql.NEAR_DUPLICATE_PAIRS, DATA_DIR)
    assert (
        len(pairs)
        and (pairs.a.map(clusters.class_id) == pairs.b.map(clusters.class_id)).all()
    )
    assert set(clusters[clusters.class_id.duplicated(keep=False)].index) == {
        *pairs.a,
        *pairs.b,
    }
