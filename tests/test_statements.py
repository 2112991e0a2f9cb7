"""Test that every job with a reference SQL statement matches it on sample, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_tables_equal, get_executed_plan, run_statement
from tillcast.cli import discover_jobs
from tillcast.statements import has_statement

FIXTURES_BY_SCENARIO = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("strained", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Yield a result future per selected case. Cases run concurrently because small Spark jobs mostly wait."""

    def run_job(name, session, data_dir):
        result = discover_jobs()[name](session, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result)
        )
        return result.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["setup"], case["name"]): pool.submit(
            run_job,
            case["name"],
            *map(request.getfixturevalue, FIXTURES_BY_SCENARIO[case["setup"]])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if has_statement(name)]
)
@pytest.mark.parametrize("setup", FIXTURES_BY_SCENARIO)
def test_job_matches_reference_sql(request, results, setup, name):
    data_dir = request.getfixturevalue(FIXTURES_BY_SCENARIO[setup][1])
    assert_tables_equal(results[setup, name].result(), run_statement(name, data_dir))
