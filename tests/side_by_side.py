"""Run slow test cases concurrently, since Spark jobs on small data spend most of their time waiting."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pytest
from pyspark.sql import Row, SparkSession

from tallyhouse.jobs import Job
from tallyhouse.session import temporary_settings


@dataclass(frozen=True)
class Dataset:
    folder: str
    settings: dict[str, str]

    def run(self, spark: SparkSession, job: Job) -> list[Row]:
        """Run a job in a new SparkSession so that its settings do not affect other jobs."""
        session = spark.newSession()
        with temporary_settings(session, self.settings):
            return job(session, self.folder).collect()


def start_cases(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case`` with the parameters of each selected test that uses the requesting fixture.

    Yields the futures keyed by test name, so that each case still passes or fails independently.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {test.name: pool.submit(run_case, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)
