"""Test queries against pure-Python implementations to catch errors shared by a query and its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ratewright.queries.index import all_queries
from tests.plain import ReferenceQueries
from tests.samples import make_edge_case_tables
from tests.support import assert_close_rows

QUERY_NAMES = [name for name in vars(ReferenceQueries) if not name.startswith("_")]


@pytest.fixture(scope="module")
def results(spark, awkward_dir):
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(
                lambda query=all_queries()[name]: query(spark, awkward_dir).collect()
            )
            for name in QUERY_NAMES
        }


@pytest.fixture(scope="module")
def answers():
    return ReferenceQueries(make_edge_case_tables())


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_query_matches_python_reference_on_edge_cases(name, results, answers):
    assert_close_rows(results[name].result(), getattr(answers, name)())
