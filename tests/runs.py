"""Test helpers for inspecting job results, query plans and output files, and for injecting mid-run failures."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from nearbite.sources.outputs import OutputWriter

_recorded_plans: ContextVar[list[str] | None] = ContextVar("plans", default=None)


@dataclass(frozen=True)
class Run:
    table: pa.Table
    plans: list[str]
    folder: Path

    @property
    def frame(self) -> pd.DataFrame:
        return self.table.to_pandas()

    @property
    def report(self) -> dict:
        return read_report(self.folder)

    def parquet(self, name: str) -> pd.DataFrame:
        return pd.read_parquet(self.folder / f"{name}.parquet")

    def csv(self, name: str) -> pd.DataFrame:
        part_files = sorted((self.folder / f"{name}.csv").glob("part-*"))
        return pd.concat(
            [
                pd.read_csv(path, keep_default_na=False, na_values=[""])
                for path in part_files
            ]
        )

    def documents(self, name: str) -> list[dict]:
        part_files = (self.folder / f"{name}.json").glob("part-*")
        return [
            json.loads(line)
            for path in part_files
            for line in path.read_text().splitlines()
        ]


def read_report(folder: Path) -> dict:
    return json.loads((folder / "report.json").read_text())


def files_in(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``, used to detect rewrites."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def patch_actions_to_record_plans(
    monkeypatch: pytest.MonkeyPatch, df_class: type[DataFrame]
) -> None:
    """Patch ``write``, ``collect`` and ``toArrow`` to record their query plans for :func:`recorded_plans`."""

    def with_plan_recording(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            if (plans := _recorded_plans.get()) is not None:
                plans.append(get_query_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_recording(df_class.write.fget))
    )
    for name in ("collect", "toArrow"):
        monkeypatch.setattr(
            df_class, name, with_plan_recording(getattr(df_class, name))
        )


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the query plan of every write or collect in the block, including scratch tables, outputs and results."""
    token = _recorded_plans.set(plans := [])
    try:
        yield plans
    finally:
        _recorded_plans.reset(token)


@contextmanager
def stopped_before_finishing(folder_suffix: str) -> Iterator[None]:
    """Inject a failure after the job writes all tables in the matching directory but before it writes the report."""
    original_report = OutputWriter.report

    def fail_or_report(writer: OutputWriter, **metrics) -> None:
        if writer.location.path.endswith(folder_suffix):
            raise RuntimeError("stopped on purpose")
        original_report(writer, **metrics)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(OutputWriter, "report", fail_or_report)
        yield


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
