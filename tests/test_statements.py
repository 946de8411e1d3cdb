"""Check each query's output against its reference SQL statement, where one exists."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from formline.queries.catalog import get_all_queries
from formline.queries.statements import has_statement
from tests.support import (
    LOW_SKEW_THRESHOLD_CONF,
    assert_same_rows,
    run_reference_query,
    session_settings,
)

QUERIES = get_all_queries()


@pytest.fixture(scope="module")
def awkward_results(spark, awkward_dir, request) -> dict[str, Future]:
    """Return a future for each selected query. Queries run concurrently because planning dominates their runtime."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF), ThreadPoolExecutor(
        4
    ) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, awkward_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if has_statement(name)])
def test_query_matches_reference_sql_with_nulls_duplicates_and_hot_keys(
    awkward_results, awkward_dir, name
):
    expected = run_reference_query(name, awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(awkward_results[name].result(), expected)


@pytest.mark.parametrize("name", ["training_table", "par_time_estimates"])
def test_query_matches_reference_sql_without_hot_keys(spark, small_dir, name):
    assert_same_rows(
        QUERIES[name](spark, small_dir).toArrow(), run_reference_query(name, small_dir)
    )
