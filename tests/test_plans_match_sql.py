"""Every query with an exact result matches its reference SQL statement."""

import importlib
import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.compare import assert_matches_sql
from tickloom.plans.registry import all_queries

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}

# These queries register the same table names in the session catalog, so they must run serially.
QUERIES_WITH_TABLE_NAMES = {"trade_csv_load", "named_tables_inventory"}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Four run at once, as a small query leaves most cores idle."""
    catalog_lock = threading.Lock()

    def run_query(name: str, data_dir: str):
        with catalog_lock if name in QUERIES_WITH_TABLE_NAMES else nullcontext():
            return QUERIES[name](spark, data_dir).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["regular_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(request, results, name, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(results[name, tables].result(), data_dir, SQL_STATEMENTS[name])
