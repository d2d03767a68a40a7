"""Run every job end to end and compare its output with its reference SQL, where defined."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql, get_executed_plan
from tillhouse.definitions import list_sql_jobs, get_job_sql
from tillhouse.jobs import all_jobs

JOBS = all_jobs()

# Names of the Spark session and data directory fixtures for each test case.
CASES = {
    "sample": ("spark", "sample_data"),
    "awkward": ("large", "awkward_data"),
    "empty": ("spark", "empty_data"),
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable_plan(df):
    plan = get_executed_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check_job(spark, data_dir, name):
    result_df = JOBS[name](spark, data_dir)
    assert_scalable_plan(result_df)
    if name in list_sql_jobs():
        assert_matches_sql(result_df, data_dir, get_job_sql(name))
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def checked_writes(large):
    """Assert that every Parquet write in the `large` session also has a scalable query plan."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer, *args, **kwargs):
        if writer._df.sparkSession is large:
            assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="module")
def outcomes(request, checked_writes):
    """Run the selected cases in a thread pool, since one small job underutilizes the machine."""
    selected = [item for item in request.session.items if item.function is test_job]
    with ThreadPoolExecutor(6) as pool:
        futures = {}
        for item in selected:
            case, name = item.callspec.params["case"], item.callspec.params["name"]
            spark, data_dir = map(request.getfixturevalue, CASES[case])
            futures[case, name] = pool.submit(check_job, spark, data_dir, name)
        yield futures
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("case", CASES)
def test_job(outcomes, case, name):
    outcomes[case, name].result()


def test_every_reference_query_has_a_job():
    assert set(list_sql_jobs()) <= set(JOBS)


def test_every_job_has_docstring_and_requires_only_spark_and_data_dir():
    for job in JOBS.values():
        parameters = inspect.signature(job).parameters.values()
        assert [p.name for p in parameters if p.default is p.empty] == [
            "spark",
            "data_dir",
        ]
        assert inspect.getdoc(job)


def test_every_job_is_listed_in_docs():
    docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^\| `(\w+)` \|", docs, re.MULTILINE)) == set(JOBS)
