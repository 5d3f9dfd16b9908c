"""Tests that upserts produce the same table for full, incremental, repeated and resumed loads."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from nearbite.plans import serving, upserts
from nearbite.plans.shared_sql import ALL_SCORES, RESTAURANTS, top_k_per_user_sql
from nearbite.sources.history import KeyedTable
from nearbite.sources.outputs import OutputWriter
from nearbite.sources.tables import InputPaths
from tests.comparison import assert_same_table, run_sql
from tests.runs import read_report, stopped_before_finishing


@pytest.mark.parametrize(
    ("job", "delivery", "ledger"),
    [
        (upserts.review_files_merge, "review_files", "merged_files"),
        (upserts.current_ratings_upsert, "submissions", "applied_submissions"),
    ],
)
def test_merge_handles_out_of_order_input_failure_and_replay(
    spark, run_of, tables, tmp_path, job, delivery, ledger
):
    source = pq.read_table(tables / f"{delivery}.parquet")
    output = tmp_path / "out"
    pq.write_table(source[len(source) // 2 :], tmp_path / "later.parquet")

    job(
        spark,
        InputPaths(str(tables), {delivery: str(tmp_path / "later.parquet")}),
        output=output,
    )
    with stopped_before_finishing("v000002"):
        job(spark, tables, output=output)
    job(spark, tables, output=output)
    assert 0 < read_report(output)["rows"][ledger] <= len(source) // 2
    rerun_df = job(spark, tables, output=output)

    assert read_report(output)["rows"][ledger] == 0
    assert_same_table(rerun_df.toArrow(), run_of(job).table)


def test_catalog_upsert_is_atomic_and_idempotent(spark, run_of, tables, tmp_path):
    catalog = KeyedTable(OutputWriter(spark, tmp_path / "listing"), ["business_id"])
    with stopped_before_finishing("v000001"):
        upserts.business_catalog_upsert(spark, tables, output=tmp_path)
    assert_same_table(
        catalog.read().toArrow(), run_sql("SELECT DISTINCT * FROM businesses", tables)
    )

    upserts.business_catalog_upsert(spark, tables, output=tmp_path)
    assert read_report(tmp_path)["n_updated"] > 0
    upserts.business_catalog_upsert(spark, tables, output=tmp_path)

    assert (
        read_report(tmp_path)["n_updated"] == read_report(tmp_path)["n_inserted"] == 0
    )
    assert_same_table(
        catalog.read().toArrow(),
        run_of(upserts.business_catalog_upsert).table.drop_columns("action"),
    )


def test_id_dictionary_extension_is_idempotent(spark, run_of, tables, tmp_path):
    with stopped_before_finishing("v000001"):
        upserts.id_dictionary_extend(spark, tables, output=tmp_path)
    upserts.id_dictionary_extend(spark, tables, output=tmp_path)
    rerun_df = upserts.id_dictionary_extend(spark, tables, output=tmp_path)

    assert read_report(tmp_path)["n_added"] == 0
    assert_same_table(rerun_df.toArrow(), run_of(upserts.id_dictionary_extend).table)


def test_stale_recs_refresh_keeps_only_restaurants_and_is_idempotent(
    spark, run_of, tables
):
    output_dir = run_of(serving.stale_recs_refresh).folder
    assert serving.stale_recs_refresh(spark, tables, output=output_dir).isEmpty()
    stored_df = KeyedTable(
        OutputWriter(spark, output_dir / "lists"), ["user_id", "rank"]
    ).read()
    expected_sql = top_k_per_user_sql(
        5, f"(FROM {ALL_SCORES} SEMI JOIN {RESTAURANTS} USING (business_id))"
    )
    assert_same_table(
        stored_df.toArrow(),
        run_sql(
            f"SELECT user_id, rank, business_id, score FROM {expected_sql}", tables
        ),
    )
