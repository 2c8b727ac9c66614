"""Tests for catalog queries, with fixtures for sample, messy and empty input tables."""

from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import nullcontext
from threading import Lock

import pytest

from tests.support.frames import collect_tuples, write_tables
from tests.support.steps import pairs_all_rows, recorded_steps
from tierwatch.queries import catalog, sql

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_sql(name)]


@pytest.fixture(scope="module")
def folders(data_dir, messy_folder, tmp_path_factory):
    empty_folder = write_tables(tmp_path_factory.mktemp("empty"))
    return {
        "sample": str(data_dir / "sf0.01"),
        "messy": messy_folder,
        "empty": empty_folder,
    }


@pytest.fixture(scope="module")
def steps():
    with recorded_steps() as plans:
        yield plans


@pytest.fixture(scope="module")
def results(request, spark, folders, steps):
    """Run the selected cases concurrently ahead of their tests, since planning dominates small query runtimes."""
    streaming_lock = Lock()

    def run_query(name: str, tables: str):
        with streaming_lock if name.startswith("stream_") else nullcontext():
            result_df = QUERIES[name](spark, folders[tables])
        return result_df.columns, collect_tuples(result_df)

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in module_items if hasattr(item, "callspec")]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["empty"])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    results, name, tables
):
    assert results[name, tables].result()[1] == []


def test_query_plans_have_no_cartesian_products(results, steps):
    wait(results.values())
    assert len(steps) >= len(results) and not list(filter(pairs_all_rows, steps))
