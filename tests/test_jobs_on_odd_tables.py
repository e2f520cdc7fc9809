"""Every job runs on the small tables with NULLs, repeated rows and repeated keys."""

import inspect

import pytest

from geocurate import jobs
from tests.conftest import tables

JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
)


def test_every_job_is_listed():
    assert len(JOBS) >= 44


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_odd_tables(spark, fresh_warehouse, name):
    df = getattr(jobs, name)(spark, tables("odd"))
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
