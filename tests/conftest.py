from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from inspect import signature
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from nearbite.jobs import Job, all_jobs
from nearbite.workspace import scratch_scope
from tests.odd_rows import write_with_edge_case_rows
from tests.runs import Run, recorded_plans, patch_actions_to_record_plans

# These only shorten the fixed cost of the thousands of tiny Spark jobs that the tests run.
SMALL_JOB_SPARK_CONF = {
    "spark.default.parallelism": "3",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages",
    "spark.driver.memory": "3g",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local session. Its time zone is not UTC, because no result may depend on that."""
    settings = {
        **SMALL_JOB_SPARK_CONF,
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with pytest.MonkeyPatch.context() as patch:
        patch_actions_to_record_plans(patch, type(session.range(0)))
        yield session


@pytest.fixture(scope="session")
def tables(tmp_path_factory) -> Path:
    """The sample tables with the odd rows added."""
    return write_with_edge_case_rows(
        Path(os.environ["TEST_DATA_DIR"]) / "sf0.01", tmp_path_factory.mktemp("tables")
    )


@pytest.fixture(scope="session")
def run_of(request, spark, tables, tmp_path_factory) -> Callable[[Job], Run]:
    """A job's run on ``tables`` with its defaults. Each job runs once, however many tests look at it."""

    @cache
    def run(job: Job) -> Run:
        folder = tmp_path_factory.mktemp(job.__name__)
        with scratch_scope(), recorded_plans() as plans:
            result = job(
                spark,
                tables,
                **({"output": folder} if "output" in signature(job).parameters else {}),
            )
            return Run(result.toArrow(), plans, folder)

    # Small jobs mostly wait for planning, so they run side by side. One that fails here fails again in its test.
    with ThreadPoolExecutor(max_workers=5) as pool:
        for job in get_jobs_under_test(request.session.items):
            pool.submit(run, job)
    return run


def get_jobs_under_test(tests: list[pytest.Function]) -> set[Job]:
    """The jobs that those of ``tests`` which use ``run_of`` name or take as a parameter."""
    jobs, found = all_jobs(), set()
    for test in (test for test in tests if "run_of" in test.fixturenames):
        found.update(
            jobs[name] for name in test.function.__code__.co_names if name in jobs
        )
        if "job" in test.fixturenames:
            found.add(test.callspec.params["job"])
    return found


@pytest.fixture(autouse=True)
def tidy_scratch():
    with scratch_scope():
        yield
