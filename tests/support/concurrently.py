"""Run small Spark jobs concurrently in tests, since query planning dominates their runtime."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import collect_rows


def get_selected_jobs(request: pytest.FixtureRequest) -> list[Callable]:
    """Return the ``job`` parameters of the selected tests that use the requesting fixture."""
    return [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]


def run_jobs(
    spark: SparkSession, jobs: Iterable[Callable], data_dir: str
) -> dict[Callable, Future]:
    """Run jobs concurrently and map each to a completed future holding its rows or exception."""
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job=job: collect_rows(job(spark, data_dir)))
            for job in jobs
        }
