"""Compare each deterministic job with the brute-force reference query in its sibling `_sql` module."""

from __future__ import annotations

import importlib.util

import pytest

from nearbite.jobs import all_jobs
from tests.comparison import assert_same_table, run_sql


def get_reference_sql(job) -> str | None:
    module = f"{job.__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), job.__name__.upper(), None
    )


JOBS_WITH_SQL = [job for job in all_jobs().values() if get_reference_sql(job)]


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql_and_avoids_expensive_operators(run_of, tables, job):
    run = run_of(job)
    assert len(run.table) > 0
    assert_same_table(run.table, run_sql(get_reference_sql(job), tables))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not any(operator in plan for plan in run.plans)
