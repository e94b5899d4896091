"""Test that every job with a reference SQL query matches DuckDB in schema and values."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from tablewright.catalog import get_all_jobs, get_job_sql
from tests.helpers import assert_same_rows, executed_plan, run_sql

JOBS_WITH_SQL = {name: job for name, job in get_all_jobs().items() if get_job_sql(job)}
# Recipes run only on edge-case data: each uses one operation that full jobs cover on other inputs.
CASES = [
    (name, dataset)
    for dataset in ("awkward_dir", "sample_dir", "constant_dir", "empty_dir")
    for name, job in JOBS_WITH_SQL.items()
    if dataset == "awkward_dir" or ".recipes." not in job.__module__
]


def compare(spark, name: str, input_dir: str) -> None:
    expected = run_sql(input_dir, get_job_sql(JOBS_WITH_SQL[name]))
    actual_df = JOBS_WITH_SQL[name](spark, input_dir)
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual_df.schema.simpleString() == expected_schema.simpleString()
    assert_same_rows(actual_df, expected)
    plan = executed_plan(actual_df)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases in a thread pool, since one small job leaves most cores idle."""
    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            dataset = item.callspec.params["tables"]
            input_dir = request.getfixturevalue(dataset)
            futures[name, dataset] = pool.submit(
                compare, spark.newSession(), name, input_dir
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
