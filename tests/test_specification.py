"""Every query with reference SQL must match the result of running that SQL in DuckDB.

Each query runs on a sample dump, on edge-case rows using the large-scale code paths, and on empty tables.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest
from pyspark.sql import DataFrameWriter

from forumlake.directory import all_queries
from forumlake.sources.scratch import materialize
from forumlake.specification import load_query_sql
from tests.compare import assert_matches_sql, get_physical_plan
from tests.conftest import LARGE_SCALE_SETTINGS

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_query_sql(query)]
CASES = [(dump, name) for dump in ("sample", "odd") for name in QUERIES_WITH_SQL] + [
    ("empty", name) for name in QUERIES
]
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = get_physical_plan(df)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check(spark, source, query):
    result_df = query(spark, source)
    assert_scalable(result_df)
    if sql := load_query_sql(query):
        assert_matches_sql(result_df, source, sql)
    else:
        assert result_df.collect() == []


def with_plan_check(write_method):
    """Wrap a write method to check its plan first, since many queries materialize results and return only a scan."""

    def checked_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        return write_method(writer, *args, **kwargs)

    return checked_write


@pytest.fixture(scope="module")
def checks(request, spark, odd_dump, empty_dump):
    """Yield a future per selected case. Cases run concurrently because each is too small to use more than one core."""
    large_scale_session = spark.newSession()
    for key, value in LARGE_SCALE_SETTINGS.items():
        large_scale_session.conf.set(key, value)
    inputs = {"odd": (large_scale_session, odd_dump), "empty": (spark, empty_dump)}
    with suppress(pytest.skip.Exception):
        inputs["sample"] = spark, str(
            request.getfixturevalue("sample_dumps") / "sf0.01"
        )
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]

    with pytest.MonkeyPatch.context() as patch:
        for method in ("parquet", "saveAsTable"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_plan_check(getattr(DataFrameWriter, method)),
            )
        pool = ThreadPoolExecutor(5)
        runnable_cases = [case for case in selected_cases if case[0] in inputs]
        yield {
            (dump, name): pool.submit(check, *inputs[dump], QUERIES[name])
            for dump, name in runnable_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(request, checks, case):
    if case[0] == "sample":
        request.getfixturevalue("sample_dumps")
    checks[case].result()


def test_plan_check_covers_materialized_results(spark, monkeypatch):
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_plan_check(DataFrameWriter.parquet)
    )
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        materialize(spark.range(2).join(spark.range(2).toDF("other")), "test")
