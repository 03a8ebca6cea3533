"""Check that every job with a reference SQL statement returns the same result as that statement."""

import pytest

from tallyhouse.jobs import all_jobs
from tallyhouse.statements import has_statement
from tests.compare import assert_same_rows, run_named_statement
from tests.side_by_side import start_cases

JOBS = {name: job for name, job in all_jobs().items() if has_statement(name)}


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    def run_job(name, dataset):
        return datasets[dataset].run(spark, JOBS[name])

    yield from start_cases(request, run_job)


@pytest.mark.parametrize("dataset", ["usual", "awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(request, results, datasets, name, dataset):
    actual = results[request.node.name].result()
    expected = run_named_statement(name, datasets[dataset].folder)
    assert list(actual[0].asDict()) == list(expected[0].asDict())
    assert_same_rows(actual, expected)
