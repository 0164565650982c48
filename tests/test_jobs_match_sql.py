"""Test that each job matches its reference SQL on sample, edge-case and empty tables."""

import pytest

from reviewmart.definitions import get_query_sql
from tests.compare import assert_rows_equal, run_sql
from tests.runs import JOBS, started

SQL_BY_JOB = {name: sql for name, job in JOBS.items() if (sql := get_query_sql(job))}
FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir):
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with started(spark, data_dir, job_names) as get_result:
        yield get_result


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(name, data_dir, result_of):
    expected_columns, expected_rows = run_sql(data_dir, SQL_BY_JOB[name])
    result = result_of(name)
    assert result.columns == expected_columns
    assert_rows_equal(result.rows, expected_rows)
    assert not [
        operator for operator in FORBIDDEN_PLAN_NODES if operator in result.plan
    ]
