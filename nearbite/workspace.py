"""Spark job utilities: shared scratch storage, repartitioning and concurrent actions."""

from __future__ import annotations

import re
import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from threading import Lock
from typing import Any, ParamSpec, TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from nearbite.location import Location, ScratchLocation

Item = TypeVar("Item")
Result = TypeVar("Result")
Options = ParamSpec("Options")

# Disabling dictionary encoding speeds up writes and makes on-disk size a better estimate of in-memory size.
_SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_PARQUET_SCAN_PATTERN = re.compile(
    r"([ +-]*(Project|Filter) .*\n)*[ +-]*Relation .* parquet\n"
)

_scope: ContextVar[list[ScratchLocation]] = ContextVar("scratch_scope")
_job_tables: ContextVar[list[ScratchLocation]] = ContextVar("tables_of_job")
_scratch_folder_by_df: WeakKeyDictionary[DataFrame, ScratchLocation] = (
    WeakKeyDictionary()
)
# Reference-count each setting so that one block does not unset it while a concurrent block still needs it.
_setting_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()
_settings_lock = Lock()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> Location:
    """The library's corner of ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="nearbite-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir) / "nearbite"


def scratch_folder(
    spark: SparkSession, parent: Location | None = None
) -> ScratchLocation:
    """Return a new scratch folder that is removed when the enclosing :func:`scratch_scope`, if any, exits.

    It is placed in the shared folder or, if given, in ``parent`` under a name that Spark's readers ignore.
    """
    folder = (
        ScratchLocation(parent, "_pending-")
        if parent
        else ScratchLocation(shared_folder(spark))
    )
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created in the block on exit. Consume any results that read them before then."""
    folders: list[ScratchLocation] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def tidy(job: Callable[Options, DataFrame]) -> Callable[Options, DataFrame]:
    """Decorate a job to clean up its materialized tables on exit, except those that its result reads."""

    @wraps(job)
    def wrapper(*args: Options.args, **kwargs: Options.kwargs) -> DataFrame:
        token, referenced_folders = _job_tables.set(table_folders := []), []
        try:
            result = job(*args, **kwargs)
            referenced_folders = _find_referenced_folders(result, table_folders)
            return result
        finally:
            _job_tables.reset(token)
            _job_tables.get([]).extend(referenced_folders)
            for folder in set(table_folders).difference(referenced_folders):
                folder.remove()

    return wrapper


def _find_referenced_folders(
    rows: DataFrame, folders: list[ScratchLocation]
) -> list[ScratchLocation]:
    # inputFiles() omits files read by subqueries, so keep every folder if the plan has any.
    if not folders or rows._jdf.queryExecution().analyzed().subqueriesAll().nonEmpty():
        return folders
    input_folder_names = {path.split("/")[-2] for path in rows.inputFiles()}
    return [folder for folder in folders if folder.name in input_folder_names]


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table in the shared folder and read it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, a table also gives the optimizer
    accurate size statistics, so estimation errors do not compound in iterative jobs.
    """
    folder = scratch_folder(rows.sparkSession)
    _job_tables.get([]).append(folder)
    rows.write.options(**_SCRATCH_OPTIONS).parquet(folder.path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _scratch_folder_by_df[materialized_df] = folder
    return materialized_df


def run_with_metrics(
    rows: DataFrame, action: Callable[[DataFrame], Result], **metrics: Column
) -> tuple[Result, dict]:
    """Run ``action`` on ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return result, observation.get


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` on ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    return run_with_metrics(rows, materialize, **metrics)


def is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` only filters and projects a Parquet table, and so is as cheap to reread as a copy."""
    plan = rows._jdf.queryExecution().analyzed()
    return plan.deterministic() and bool(
        _PARQUET_SCAN_PATTERN.fullmatch(plan.toString())
    )


def discard(*dfs: DataFrame | None) -> None:
    """Delete the files backing DataFrames returned by :func:`materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if df is not None and (folder := _scratch_folder_by_df.pop(df, None)):
            folder.remove()


def repartition_if_needed(rows: DataFrame, key: str | None = None) -> DataFrame:
    """Repartition a scan before expensive per-row work, unless it has enough input files to use all cores.

    Rows are hash-partitioned on ``key``, which should be a high-cardinality column and defaults to the first column.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if len(rows.inputFiles()) >= parallelism
        else rows.repartition(parallelism, key or rows.columns[0])
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark action per item concurrently, with the caller's job group, tags and scratch scope."""
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument ``actions`` concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``settings`` for the duration of the block, without overriding any that the user has set explicitly."""
    with _settings_lock:
        ref_counts = _setting_ref_counts.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        ref_counts.update(managed_keys)
        for key in managed_keys:
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)
