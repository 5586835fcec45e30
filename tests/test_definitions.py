"""Test that every query with a SQL definition returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rulegauge.algorithms.skew import HOT_KEY_ROWS_CONF
from rulegauge.cli import QUERY_PACKAGES, discover_queries
from rulegauge.definitions import list_defined_queries, load_definition
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
DEFINITIONS = {
    name: load_definition(f"rulegauge.{package}", name)
    for package in QUERY_PACKAGES
    for name in list_defined_queries(f"rulegauge.{package}")
}


@pytest.fixture(
    scope="module", params=["unruly_folder", "sample_folder", "empty_folder"]
)
def comparisons(request, spark, settings):
    """Run the selected query comparisons concurrently, since each mostly waits on small Spark jobs."""
    folder = request.getfixturevalue(request.param)
    items = request.session.items
    cases = (item.callspec.params for item in items if item.module is request.module)
    selected_queries = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, folder), DEFINITIONS[name], folder)

    # Lower the threshold for the dirty logs so that high-volume ads take the hot-key code path
    # and the rest take the regular one.
    hot_key_conf = {HOT_KEY_ROWS_CONF: 15} if request.param == "unruly_folder" else {}
    with settings(hot_key_conf):
        pool = ThreadPoolExecutor(4)
        yield {name: pool.submit(compare, name) for name in selected_queries}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
