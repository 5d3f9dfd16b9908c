from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest

from nearbite.sources.history import KeyedTable
from nearbite.sources.outputs import OutputWriter
from nearbite.workspace import (
    discard,
    materialize,
    scratch_scope,
    run_concurrently,
    tidy,
)
from tests.runs import files_in, read_report, settings


def test_rerun_replaces_table_and_archives_previous_version(spark, tmp_path):
    for n_rows in (5, 2):
        writer = OutputWriter(spark, tmp_path)
        stored_df = writer.table("numbers", spark.range(n_rows))
        writer.report()
    discard(stored_df)
    assert stored_df.count() == read_report(tmp_path)["rows"]["numbers"] == 2
    (archive_path,) = tmp_path.glob("_superseded/*/numbers.parquet")
    assert spark.read.parquet(str(archive_path)).count() == 5


def test_failed_rerun_preserves_previous_tables_and_report(spark, tmp_path):
    def run_job(n_rows: int, csv_expr: str = "id") -> None:
        writer = OutputWriter(spark, tmp_path)
        df = spark.range(n_rows).selectExpr("id", "id % 2 AS part")
        writer.table("plain", df)
        writer.json("documents", df)
        writer.sift(df, {"kept": "id >= 0"})
        writer.partitions("parted", df, "part", [0, 1])
        writer.csv(last=df.selectExpr(csv_expr))
        writer.report()

    run_job(5)
    files_before = files_in(tmp_path)
    with pytest.raises(Exception, match="on purpose"), scratch_scope():
        run_job(3, "string(raise_error('failed on purpose')) AS id")
    assert files_in(tmp_path) == files_before

    run_job(1)
    (archive_path,) = tmp_path.glob("_superseded/*")
    for output_dir, n_rows in ((tmp_path, 1), (archive_path, 5)):
        writer = OutputWriter(spark, output_dir)
        assert all(
            writer.read(name).count() == writer.read_report()["rows"][name] == n_rows
            for name in ("kept", "parted")
        )


def test_cleanup_keeps_only_scratch_tables_referenced_by_result(spark):
    scratch_tables = []

    @tidy
    def job():
        scratch_tables.extend(
            materialize(spark.range(3, numPartitions=1)) for _ in range(2)
        )
        return scratch_tables[0].where("id > 0")

    assert job().count() == 2
    assert [
        Path(urlparse(table.inputFiles()[0]).path).exists() for table in scratch_tables
    ] == [True, False]


def test_empty_quarantine_table_is_readable(spark, tmp_path):
    writer = OutputWriter(spark, tmp_path)
    assert writer.sift(spark.range(3), {"kept": "id >= 0"}).count() == 3
    assert writer.row_counts == {"kept": 3, "quarantine": 0} and writer.read(
        "quarantine"
    ).columns == ["id"]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "kept.parquet",
        "quarantine.parquet",
    ]


def test_resume_requires_matching_settings(spark, tmp_path):
    writer = OutputWriter(spark, tmp_path)
    writer.resumed("work", rank=3).report()
    assert writer.resumed("work", rank=3).is_finished()
    assert not writer.resumed("work", rank=4).is_finished()


def test_upserts_keep_latest_record_across_compaction(spark, tmp_path):
    table = KeyedTable(OutputWriter(spark, tmp_path), ["key"], ["time"], max_upserts=2)
    for key, time, value in [
        (1, 5, "a"),
        (2, 1, "b"),
        (1, 4, "late"),
        (2, 1, "again"),
        (3, 1, "c"),
        (1, 3, "later"),
    ]:
        table.upsert(
            spark.sql(f"SELECT {key} AS key, {time} AS time, '{value}' AS value")
        )
    assert sorted(table.read().collect()) == [(1, 5, "a"), (2, 1, "again"), (3, 1, "c")]
    assert {Path(path).parts[-3] for path in table.read().inputFiles()} == {
        "v000003",
        "v000004",
        "v000005",
    }


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(
    spark, tmp_path
):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}), scratch_scope():
            tables = run_concurrently(
                spark, *[lambda: materialize(spark.range(1, numPartitions=1))] * 2
            )
            files = [Path(urlparse(table.inputFiles()[0]).path) for table in tables]
            assert all(
                path.exists() and path.is_relative_to(tmp_path) for path in files
            )
    assert not any(path.exists() for path in files) and tmp_path.exists()
