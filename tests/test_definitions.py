"""Test that every query with a SQL definition matches it in rows, columns and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadcast.plans.catalog import get_named_queries
from tests.compare import SQL_DEFINITIONS, assert_tables_equal, run_sql_definition

QUERIES = get_named_queries()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Return futures for the selected queries by name. They run concurrently because small queries leave most cores idle."""

    def run_query(name):
        return QUERIES[name](spark, data_dir).toArrow()

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_query, name) for name in dict.fromkeys(selected_names)
        }


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(results, data_dir, name):
    expected = run_sql_definition(name, data_dir)
    assert len(expected) > 0
    assert_tables_equal(results[name].result(), expected)
