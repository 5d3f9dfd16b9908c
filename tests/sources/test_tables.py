"""Tests for reading input tables from files. All test data, valid or malformed, is synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from nearbite.plans import ingest, preparation
from nearbite.sources.csv_files import read_csv
from nearbite.sources.schemas import MissingColumnError
from nearbite.sources.tables import InputPaths, read_table, stream_table
from nearbite.streaming import reviews
from tests.comparison import assert_same_table


@pytest.mark.parametrize(
    "job", [preparation.local_ratings, reviews.stream_local_ratings]
)
def test_csv_and_parquet_reviews_produce_same_result(spark, run_of, tables, job):
    inputs = InputPaths(
        str(tables),
        {"reviews": str(run_of(ingest.reviews_csv_export).folder / "reviews.csv")},
    )
    assert_same_table(job(spark, inputs).toArrow(), run_of(job).table)


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    header = "categories,city,longitude,latitude,neighborhood,name,business_id"
    (tmp_path / "businesses.csv").write_text(
        f'{header}\nRestaurants,Velmorin,2,1.5,," A ""B"",\nC",007\n'
    )
    assert read_table(spark, tmp_path, "businesses").collect() == [
        ("007", ' A "B",\nC', None, 1.5, 2.0, "Restaurants")
    ]
    inferred_df = read_csv(spark, str(tmp_path / "businesses.csv"))
    assert inferred_df.dtypes[2:4] == [("longitude", "int"), ("latitude", "double")]


def test_unnamed_index_column_is_ignored(spark, tmp_path):
    (tmp_path / "markets.csv").write_bytes(
        b",market_id,name,latitude,longitude,radius_km\r\n0,7,a,1,2,3\r\n"
    )
    assert read_table(spark, tmp_path, "markets").collect() == [(7, "a", 1, 2, 3)]


def test_files_with_different_headers_are_not_read_by_position(spark, tmp_path):
    (tmp_path / "markets").mkdir()
    for name, coordinate_columns in (
        ("a.csv", "latitude,longitude"),
        ("b.csv", "longitude,latitude"),
    ):
        (tmp_path / "markets" / name).write_text(
            f"market_id,name,{coordinate_columns},radius_km\n7,a,1,2,3\n"
        )
    assert sorted(read_table(spark, tmp_path, "markets").collect()) == [
        (7, "a", 1, 2, 3),
        (7, "a", 2, 1, 3),
    ]


def test_missing_column_or_table_raises(spark, tables, tmp_path):
    (tmp_path / "markets.csv").write_text("market_id,name,latitude,longitude\n")
    pq.write_table(
        pq.read_table(tables / "reviews.parquet").drop_columns("stars"),
        tmp_path / "reviews.parquet",
    )
    for name, column in (("markets", "radius_km"), ("reviews", "stars")):
        with pytest.raises(MissingColumnError, match=column):
            read_table(spark, tmp_path, name)
    with pytest.raises(MissingColumnError, match="stars"):
        stream_table(spark, tmp_path, "reviews", {})
    with pytest.raises(FileNotFoundError, match="businesses"):
        read_table(spark, tmp_path, "businesses")


def test_reads_raw_inputs_from_directories(spark, tmp_path):
    files = {
        "business_lines/2.csv": "b,Later,,1,2,x\n",
        "business_lines/1.csv": "business_id,name,neighborhood,latitude,longitude,categories\nb,Earlier,,1,2,x\ncut",
        "review_files/a.csv": 'text,review_id\r\n"one\r\ntwo",r1\r\n',
        "submissions/a.json": '{\n "user_id": 7,\n "reviews": [{"business_id": "b", "stars": "4.5"}]\n}\n',
        "submissions/b.json": '{"user_id": 8, "revi',
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())

    lines = sorted(
        ingest.business_csv_ingest(spark, tmp_path)
        .select("line_id", "status", "name")
        .collect()
    )
    assert lines == [
        (0, "header", None),
        (1, "ok", "Earlier"),
        (2, "malformed", None),
        (3, "ok", "Later"),
    ]
    assert ingest.review_csv_ingest(spark, tmp_path).select(
        "review_id", "text"
    ).collect() == [("r1", "one\r\ntwo")]
    assert ingest.json_ratings_ingest(spark, tmp_path).drop(
        "submission_id"
    ).collect() == [(1, "7", "b", 4)]
