"""Tests for the output files written by the preparation, ingest and serving jobs."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from nearbite.plans import (
    catalog,
    codes,
    ingest,
    markets,
    model_checks,
    preparation,
    rating_matrix,
    serving,
    training,
)
from nearbite.plans.shared_sql import USER_FACTORS, RATINGS
from tests.comparison import frame
from tests.runs import files_in, read_report


def test_catalog_encodes_all_businesses_and_reports_schema(run_of, tables):
    run = run_of(catalog.restaurant_catalog)
    assert list(run.csv("restaurants").columns) == run.table.column_names
    assert run.report["rows"] == {
        "coded_businesses": len(frame("FROM businesses", tables)),
        "restaurants": len(run.table),
    }
    assert run.report["column_types"]["business_idx"] == "bigint"


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (catalog.nearby_restaurants, "nearby_restaurants"),
        (preparation.local_ratings, "local_restaurants"),
    ],
)
def test_restaurants_are_written_nearest_first(run_of, job, name):
    output_df = run_of(job).csv(name)
    sort_keys = list(zip(output_df.distance_km, output_df.business_id))
    assert sort_keys == sorted(sort_keys) and sort_keys[0] == (0, "ODD-CENTRE")
    assert run_of(job).report["rows"][name] == len(output_df)


def test_restaurants_by_distance_and_matrix_axes_are_sorted(run_of):
    assert run_of(
        catalog.restaurants_by_distance
    ).frame.distance_km.is_monotonic_increasing
    axes = list(run_of(rating_matrix.matrix_axes).frame.itertuples(index=False))
    assert axes == sorted(axes)


def test_local_ratings_prunes_review_text_column(run_of):
    read_schemas = re.findall(
        r"ReadSchema: (.*)", "".join(run_of(preparation.local_ratings).plans)
    )
    assert "struct<user_id:string,business_id:string,stars:int>" in read_schemas
    assert not any("text" in schema for schema in read_schemas)


def test_sample_contains_first_ratings_by_review_id(spark, tables, tmp_path):
    n_output_rows = preparation.restaurant_ratings_prep(
        spark, tables, output=tmp_path, sample_size=40
    ).count()
    expected = preparation.ratings_small_sample(
        spark, tables, sample_size=40
    ).toPandas()
    sample = pd.concat(
        map(pd.read_csv, (tmp_path / "ratings_small.csv").glob("part-*"))
    )
    assert (
        sorted(sample.business_id) == sorted(expected.business_id)
        and len(expected) == 40
    )
    report = read_report(tmp_path)
    assert (
        report["n_before_filter"]
        == len(frame("FROM reviews", tables))
        > report["n_after_filter"]
        == n_output_rows
    )


def test_review_limit_applies_before_user_indexing(spark, tables):
    assert (
        0
        < preparation.indexed_local_ratings(spark, tables, review_limit=50)
        .toPandas()
        .user_idx.max()
        < 50
    )


def test_train_and_test_outputs_are_disjoint(run_of):
    run = run_of(preparation.train_test_split)
    assert not set(run.parquet("train").review_id) & set(run.parquet("test").review_id)
    assert run.report["rows"]["train"] / len(run.table) == pytest.approx(0.8, abs=0.02)


@pytest.mark.parametrize(
    ("job", "accepted"),
    [
        (preparation.review_validation, "clean_reviews"),
        (ingest.business_csv_ingest, "release"),
        (ingest.review_csv_ingest, "reviews"),
    ],
)
def test_every_record_is_accepted_or_quarantined(run_of, job, accepted):
    run = run_of(job)
    assert set(run.parquet(accepted).status) == {"ok"} and "ok" not in set(
        run.parquet("quarantine").status
    )
    assert (
        run.report["rows"][accepted] + run.report["rows"]["quarantine"]
        == (run.frame.status != "header").sum()
    )
    for status, count in run.frame.status.value_counts().items():
        assert run.report[f"n_{status}"] == count


def test_quarantined_records_preserve_raw_text(run_of):
    assert "odd-a,n,,.5,2,x" in set(
        run_of(ingest.business_csv_ingest).parquet("quarantine").rejected_text
    )
    assert "odd-f4,4.5," in set(
        run_of(ingest.review_csv_ingest).parquet("quarantine").rejected_text
    )
    assert "null" in set(
        run_of(ingest.json_ratings_ingest).parquet("quarantine").payload
    )


@pytest.mark.parametrize("job", [codes.encode_ids_sorted, codes.encode_ids_frequency])
@pytest.mark.parametrize("side", ["user", "business"])
def test_stored_dictionaries_match_encoded_ids(run_of, job, side):
    id_to_index = (
        run_of(job).parquet(f"{side}_keys").set_index(f"{side}_id")[f"{side}_idx"]
    )
    encoded_df = run_of(job).frame.dropna(subset=f"{side}_id")
    assert sorted(id_to_index) == list(range(len(id_to_index)))
    assert (
        encoded_df[f"{side}_id"].map(id_to_index) == encoded_df[f"{side}_idx"]
    ).all()


def test_fail_on_null_ids_raises(spark, tables):
    with pytest.raises(ValueError, match="null user_id"):
        codes.encode_ids_frequency(spark, tables, fail_on_null_ids=True)


def test_sparse_rows_match_matrix_entries(run_of, tables):
    run = run_of(rating_matrix.sparse_rating_matrix)
    rows = run.parquet("user_rows").sort_values("user_idx")
    entries = [
        (user, *entry)
        for user, *arrays in zip(rows.user_idx, rows.indices, rows["values"])
        for entry in zip(*arrays)
    ]
    assert entries == sorted(
        zip(run.frame.user_idx, run.frame.business_idx, run.frame.stars_sum)
    )
    assert set(rows["size"]) == {len(run.parquet("business_keys"))}
    assert (run.report["n_ratings"], run.report["n_users"]) == (
        len(frame(RATINGS, tables)),
        len(rows),
    )


def test_pivot_accepts_arbitrary_business_ids(spark, tables, tmp_path):
    pivot = rating_matrix.rating_pivot(
        spark, tables, output=tmp_path, business_ids=("unknown", "ODD-CENTRE")
    )
    assert pivot.where("user_id = 'ODD-USER'").first() == ("ODD-USER", 0, 12)
    assert read_report(tmp_path)["legend"] == {
        "top_1": "unknown",
        "top_2": "ODD-CENTRE",
    }


def test_ratings_are_evenly_partitioned(spark, tables):
    repartitioned_df = training.evenly_spread_ratings(spark, tables, partitions=5)
    sizes = repartitioned_df.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert len(sizes) == 5 and sizes.max() - sizes.min() <= 1


def test_single_market_rerun_overwrites_only_its_partition(spark, tables, tmp_path):
    all_ratings = markets.market_local_ratings(
        spark, tables, output=tmp_path
    ).toPandas()
    partition_dirs = [
        tmp_path / "ratings.parquet" / f"market_id={market}" for market in (1, 2)
    ]
    files_before = list(map(files_in, partition_dirs))

    rerun_df = markets.market_local_ratings(
        spark, tables, output=tmp_path, market_ids=(2,)
    )

    assert rerun_df.count() == (all_ratings.market_id == 2).sum()
    assert (
        files_in(partition_dirs[0]) == files_before[0]
        and files_in(partition_dirs[1]) != files_before[1]
    )
    assert spark.read.parquet(str(tmp_path / "ratings.parquet")).count() == len(
        all_ratings
    )


def test_exported_recommendations_round_trip(spark, run_of, tables):
    run = run_of(serving.recommend_from_saved_model)
    decoded = serving.decode_exported_lists(
        spark, tables, exported=str(run.folder / "recommendations.csv")
    )
    assert sorted(decoded.collect()) == sorted(
        run.frame[decoded.columns].itertuples(index=False)
    )
    serialized = run_of(serving.export_coded_lists).frame
    assert sorted(serialized.itertuples(index=False)) == sorted(
        run.csv("recommendations").itertuples(index=False)
    )


def test_json_documents_have_sorted_keys(run_of):
    run = run_of(serving.recommend_from_saved_model)
    scores = {
        user: sorted(zip(group.business_id, group.score))
        for user, group in run.frame.groupby("user_id")
    }
    chosen_user_docs = run.documents("chosen_user")
    assert [document["user_id"] for document in chosen_user_docs] == [min(scores)]
    for document in chosen_user_docs + run_of(serving.recommend_for_users).documents(
        "recommendations"
    ):
        assert list(document["recommendations"].items()) == scores[document["user_id"]]
    serialized = run_of(serving.score_maps).frame
    assert {
        user: list(json.loads(text).items())
        for user, text in serialized.itertuples(index=False)
    } == scores


def test_users_missing_from_model_are_reported(run_of, tables):
    unknown = frame(
        f"SELECT user_id FROM rec_requests EXCEPT SELECT user_id FROM {USER_FACTORS}",
        tables,
    ).dropna()
    assert sorted(
        run_of(serving.recommend_for_users).parquet("unknown_users").user_id
    ) == sorted(unknown.user_id)


def test_ranking_metrics_are_averaged_over_users(run_of):
    run = run_of(model_checks.ranking_quality)
    for metric in ("precision_at_10", "recall_at_10", "ndcg_at_10"):
        assert run.report[f"mean_{metric}"] == pytest.approx(run.frame[metric].mean())
