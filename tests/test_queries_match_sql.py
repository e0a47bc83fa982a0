"""Verify that every query with reference SQL returns the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratewright.operators import holdout, salting
from ratewright.queries.index import all_queries, get_reference_sql
from tests.support import assert_same_rows, run_sql, session_settings

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


def run_selected_queries(request, spark, data_dir):
    """Run the selected tests' queries concurrently, since a single query on tiny tables leaves cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return data_dir, {
            name: pool.submit(lambda q=QUERIES[name]: q(spark, data_dir).toArrow())
            for name in names
        }


@pytest.fixture(scope="module")
def sample_run(request, spark, data_root):
    return run_selected_queries(request, spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def awkward_run(request, spark, awkward_dir):
    """Run edge-case data through the large-data code paths, with broadcasts disabled and hot keys salted."""
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        patch.setattr(salting, "SAMPLE_FRACTION", 0.5)
        patch.setattr(salting, "ROWS_PER_SALT", 20)
        patch.setattr(holdout, "MAX_WINDOW_ROWS", 0)
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_run(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


def assert_matches_sql(name, run):
    data_dir, futures = run
    assert_same_rows(
        futures[name].result(), run_sql(get_reference_sql(QUERIES[name]), data_dir)
    )


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_sample_tables(name, sample_run):
    assert_matches_sql(name, sample_run)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_edge_case_tables_without_broadcasts(name, awkward_run):
    assert_matches_sql(name, awkward_run)


@pytest.mark.parametrize("name", QUERIES)
def test_matches_sql_on_empty_tables(name, empty_run):
    assert_matches_sql(name, empty_run)
