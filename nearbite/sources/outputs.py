"""Write a job's tables and report to its output folder."""

from __future__ import annotations

import json
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from threading import Lock
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nearbite.location import Location, ScratchLocation
from nearbite.sources.csv_files import write_csv
from nearbite.workspace import (
    map_concurrently,
    materialize,
    run_with_metrics,
    scratch_folder,
)

REPORT_FILENAME = "report.json"

Folder = str | os.PathLike | None

log = logging.getLogger(__name__)


class OutputWriter:
    """Writes named tables to one folder and tracks their row counts.

    Tables follow the readers' naming convention, so one job's output folder can be another's data folder. The report is
    written last and acts as the commit marker.

    A rerun writes to a staging folder, leaving committed output intact. Writing the new report promotes the staged
    tables and archives the replaced tables and report together under ``_superseded``; nothing is deleted.
    """

    def __init__(self, spark: SparkSession, folder: Folder = None):
        self.spark = spark
        self.location = Location(
            spark, scratch_folder(spark).path if folder is None else os.fspath(folder)
        )
        self.row_counts: dict[str, int] = {}
        self.figures: dict[str, Any] = {}
        self._stage: Location | None = None
        self._staged: set[str] = set()
        self._staging = Lock()

    def __truediv__(self, name: str) -> OutputWriter:
        return OutputWriter(self.spark, (self.location / name).path)

    def table(self, name: str, rows: DataFrame, **metric_exprs: Column) -> DataFrame:
        """Write a Parquet table and read it back. The aggregates in ``metric_exprs`` are added to the report."""
        path = self._write(name, "parquet", rows, _write_parquet, metric_exprs)
        return self._lasting(self.spark.read.schema(rows.schema).parquet(path))

    def tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Write several Parquet tables concurrently and read them back."""
        return map_concurrently(
            self.spark, lambda name: self.table(name, tables[name]), tables
        )

    def store(self, **tables: DataFrame) -> None:
        """Write several Parquet tables concurrently without reading them back."""
        map_concurrently(
            self.spark,
            lambda name: self._write(name, "parquet", tables[name], _write_parquet, {}),
            tables,
        )

    def sift(
        self, rows: DataFrame, conditions: Mapping[str, str], **metric_exprs: Column
    ) -> DataFrame:
        """In one pass, route each row to the first table whose condition matches, or to ``quarantine`` if none does.

        Returns the union of all the written tables.
        """
        targets = {
            name: self._target(f"{name}.parquet")
            for name in (*conditions, "quarantine")
        }
        when_clauses = " ".join(
            f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
        )
        routed_df = rows.withColumn(
            "table", F.expr(f"CASE {when_clauses} ELSE 'quarantine' END")
        )
        count_exprs = counts_by("table", list(targets))
        _, metrics = run_with_metrics(
            routed_df,
            lambda df: write_partitions(df, "table", targets),
            **count_exprs,
            **metric_exprs,
        )
        self.row_counts.update(
            {
                name: metrics.pop(metric_name)
                for name, metric_name in zip(targets, count_exprs)
            }
        )
        self.figures.update(metrics)
        return self._lasting(
            self.spark.read.schema(rows.schema).parquet(
                *(target.path for target in targets.values())
            )
        )

    def partitions(
        self, name: str, rows: DataFrame, column: str, overwrite_values: Sequence = ()
    ) -> DataFrame:
        """Write a Parquet table partitioned by ``column`` and read back the written partitions.

        If ``overwrite_values`` is given, only those partitions are overwritten; other existing partitions are kept.
        """
        entry = f"{name}.parquet"
        for folder in [f"{entry}/{column}={value}" for value in overwrite_values] or [
            entry
        ]:
            self._target(folder).vacated()
        target = self._stage / entry
        _, metrics = run_with_metrics(
            rows,
            lambda df: df.write.parquet(target.path, "append", column),
            row_count=F.count("*"),
        )
        self.row_counts[name] = metrics["row_count"]
        written_df = (
            self.spark.read.schema(rows.schema)
            .parquet(target.path)
            .select(*rows.columns)
        )
        return self._lasting(
            written_df.where(F.col(column).isin(*overwrite_values))
            if overwrite_values
            else written_df
        )

    def csv(self, **tables: DataFrame) -> list[str]:
        """Write each table as a folder of UTF-8 CSV files with a header, and return their post-commit paths."""
        map_concurrently(
            self.spark,
            lambda name: self._write(name, "csv", tables[name], write_csv, {}),
            tables,
        )
        return [(self.location / f"{name}.csv").path for name in tables]

    def json(self, name: str, documents: DataFrame) -> DataFrame:
        """Write one document per row in JSON Lines format and read the result back."""
        path = self._write(
            name,
            "json",
            documents,
            lambda df, target_path: df.write.json(target_path),
            {},
        )
        return self._lasting(
            self.spark.read.schema(documents.schema).json(path, mode="FAILFAST")
        )

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table written by this or an earlier run."""
        return self.spark.read.parquet((self.location / f"{name}.parquet").path)

    def report(self, **extra_fields: Any) -> None:
        """Commit the folder by writing a report with per-table row counts, collected metrics and ``extra_fields``."""
        report = {"rows": self.row_counts, **self.figures, **extra_fields}
        if isinstance(self._stage, ScratchLocation):
            self._swap_in(self._stage)
        (self.location / REPORT_FILENAME).write_json(report)
        self._stage, self._staged = None, set()
        log.info("%s: %s", self.location.path, report)

    def is_finished(self) -> bool:
        return (self.location / REPORT_FILENAME).exists()

    def read_report(self) -> dict[str, Any]:
        return (self.location / REPORT_FILENAME).read_json()

    def resumed(self, name: str, **lineage: Any) -> OutputWriter:
        """Return a writer for subfolder ``name``, keeping an earlier run's contents only if its ``lineage`` matches."""
        folder = self / name
        lineage_file = folder.location / "made_from.json"
        expected = json.loads(json.dumps(lineage, default=repr))
        if not (lineage_file.exists() and lineage_file.read_json() == expected):
            folder.location.vacated()
            lineage_file.write_json(expected)
        return folder

    def _target(self, entry: str) -> Location:
        """Return where to write ``entry``: its final location, or staging if the folder is already committed."""
        with self._staging:
            if self._stage is None:
                self._stage = (
                    scratch_folder(self.spark, self.location)
                    if self.is_finished()
                    else self.location
                )
            self._staged.add(entry)
        return self._stage / entry

    def _lasting(self, written_df: DataFrame) -> DataFrame:
        """Materialize ``written_df`` if it is staged, so it remains readable after the commit moves its files."""
        return (
            written_df
            if self._stage is self.location
            else materialize(written_df).select("*")
        )

    def _swap_in(self, staging_dir: ScratchLocation) -> None:
        """Promote staged entries by renaming. The old report is archived first, so a partial swap never looks committed."""
        archive = self.location.archive()
        for entry in (REPORT_FILENAME, *sorted(self._staged)):
            target = (self.location / entry).vacated(archive / entry)
            if (staging_dir / entry).exists():
                (staging_dir / entry).move_to(target)
        staging_dir.remove()

    def _write(
        self,
        name: str,
        suffix: str,
        rows: DataFrame,
        write_fn: Callable[[DataFrame, str], None],
        metric_exprs: dict,
    ) -> str:
        path = self._target(f"{name}.{suffix}").vacated().path
        _, metrics = run_with_metrics(
            rows, lambda df: write_fn(df, path), row_count=F.count("*"), **metric_exprs
        )
        self.row_counts[name] = metrics.pop("row_count")
        self.figures.update(metrics)
        return path


def write_partitions(
    rows: DataFrame, column: str, targets: Mapping[Any, Location]
) -> None:
    """Partition ``rows`` by ``column`` in one pass, writing each partition as a Parquet table at its target."""
    staging_dir = ScratchLocation(
        next(iter(targets.values())).parent, prefix="_pending-"
    )
    try:
        rows.write.parquet(staging_dir.path, partitionBy=column)
        for value, target in targets.items():
            if (partition_dir := staging_dir / f"{column}={value}").exists():
                partition_dir.move_to(target.vacated())
            else:
                rows.sparkSession.read.schema(
                    rows.drop(column).schema
                ).parquet().write.parquet(target.vacated().path)
    finally:
        staging_dir.remove()


def _write_parquet(rows: DataFrame, path: str) -> None:
    rows.write.parquet(path)


def counts_by(column: str, values: Sequence[str]) -> dict[str, Column]:
    """Build metric expressions, named ``n_<value>``, that count the rows with each of ``values`` in ``column``."""
    return {
        f"n_{value}": F.expr(f"count_if(`{column}` = '{value}')") for value in values
    }
