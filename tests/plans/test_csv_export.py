"""Test exporting reviews to multiple CSV files. The reviews are synthetic test data."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest

from nearbite.plans import ingest
from nearbite.sources.schemas import REVIEW_SCHEMA, to_ddl
from tests.runs import recorded_plans

HEADER_LIKE_LINE = ",".join(reversed(REVIEW_SCHEMA))
TEXTS = [
    None,
    "",
    " padded\t",
    'a "b", c\\',
    "one\r\ntwo\n",
    "caf\u00e9",
    f"first\n{HEADER_LIKE_LINE}\nlast",
]
REVIEWS = [
    *(
        (f"r{n}", "u", "b", 4, date(2024, 2, 29), text, 0, 1, 2)
        for n, text in enumerate(TEXTS)
    ),
    *[("repeated", None, "", None, None, "again", None, None, None)] * 2,
    (None,) * len(REVIEW_SCHEMA),
]


def write_reviews(spark, data_dir, rows) -> None:
    spark.createDataFrame(rows, to_ddl(REVIEW_SCHEMA)).repartition(3).write.parquet(
        str(data_dir / "reviews.parquet")
    )


def test_export_avoids_full_scan_for_headers(spark, tmp_path):
    write_reviews(spark, tmp_path, REVIEWS)
    with recorded_plans() as plans:
        ingest.reviews_csv_export(spark, tmp_path, output=tmp_path / "out")
    assert len(list((tmp_path / "out" / "reviews.csv").glob("part-*"))) > 1
    assert all("CollectLimit" in plan for plan in plans if "Scan text" in plan)


@pytest.mark.parametrize("rows", [REVIEWS, []], ids=["odd", "none"])
def test_rerun_overwrites_export_and_reads_empty_strings_as_null(spark, tmp_path, rows):
    for name, reviews in (("earlier", REVIEWS[:4]), ("later", rows)):
        write_reviews(spark, tmp_path / name, reviews)
        exported_df = ingest.reviews_csv_export(
            spark, tmp_path / name, output=tmp_path / "out"
        )
        expected = Counter(
            tuple(None if value == "" else value for value in row) for row in reviews
        )
        assert Counter(map(tuple, exported_df.collect())) == expected
