"""Compare each exact query with its SQL or brute-force reference on sample, edge-case and empty data."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from certifeed.directory import available_queries, equivalent_sql
from tests.support.brute_force import EXPECTED
from tests.support.compare import (
    assert_rows,
    executed_plan,
    run_sql,
    settings,
    treated_as_large,
    written_plans,
)
from tests.support.plain_reading import open_folder

QUERIES = available_queries()
SQL = equivalent_sql()

# Matches Cartesian and nested loop joins, row-at-a-time Python UDFs, and unpartitioned windows.
UNSCALABLE_PLAN_PATTERN = r"CartesianProduct|NestedLoopJoin|BatchEvalPython|windowspecdefinition\(\w+#\w+ (?:ASC|DESC)"


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark):
    """Return a data folder and a future holding the result of each selected query on it.

    Query planning dominates the runtime on small data, so queries run concurrently.
    """
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    query_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }
    contexts = {
        "sample": settings(spark, {"spark.sql.caseSensitive": "true"}),
        "awkward": treated_as_large(spark),
    }

    def run_query(name: str):
        with written_plans() as intermediate_plans:
            result_df = QUERIES[name](spark, data_dir)
        assert not re.findall(
            UNSCALABLE_PLAN_PATTERN,
            "".join([*intermediate_plans, executed_plan(result_df)]),
        )
        return result_df.toArrow()

    with contexts.get(request.param, nullcontext()), ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_query, name) for name in query_names}
    return data_dir, futures


@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(results, name):
    data_dir, futures = results
    actual = futures[name].result()
    expected = run_sql(SQL[name], data_dir)
    assert actual.column_names == expected.column_names
    assert_rows(actual, expected.to_pylist())


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_brute_force(results, name):
    data_dir, futures = results
    assert_rows(futures[name].result(), EXPECTED[name](open_folder(data_dir)))
