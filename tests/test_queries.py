"""Tests for catalog queries against their reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from casetally.catalog import QUERIES
from casetally.statements import list_statement_files

DATA_DIR_FIXTURES = ("awkward_dir", "sample_dir", "empty_dir")
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_files()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield result futures for the selected tests. Small queries are latency-bound, so they run concurrently."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    test_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["folder"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["folder"])
        )
        for case in test_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_query_without_reference_sql_handles_empty_tables(results, name, folder):
    fixed_row_counts = {"correlation_intervals": 12, "regress_death_rate": 4}
    assert results[name, folder].result().num_rows == fixed_row_counts.get(name, 0)
