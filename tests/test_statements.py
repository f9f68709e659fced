"""Tests that each named query matches its ``*_SQL`` reference statement, where its module defines one."""

import sys
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.support import assert_same_table, run_sql
from tremorline.named_queries import discover_named_queries

QUERIES = discover_named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def datasets(sample, awkward, empty) -> dict[str, str]:
    return {"sample": sample, "awkward": awkward, "empty": empty}


@pytest.fixture(scope="module")
def results(request, spark, datasets) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield result futures for the selected tests. Queries run concurrently because one leaves most cores idle."""

    def run_query(name: str, dataset: str) -> pa.Table:
        return QUERIES[name](spark, datasets[dataset]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["name"], params.get("dataset", "empty")) for params in selected_params
    ]
    # PySpark initialises its first stream without a lock, so run streaming queries serially.
    batch_pool = ThreadPoolExecutor(3)
    stream_pool = ThreadPoolExecutor(1)
    yield {
        case: (stream_pool if case[0].startswith("stream_") else batch_pool).submit(
            run_query, *case
        )
        for case in cases
    }
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, datasets, name, dataset):
    expected = run_sql(STATEMENTS[name], datasets[dataset])
    assert_same_table(results[name, dataset].result(), expected)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_returns_no_rows_for_empty_input(results, name):
    assert results[name, "empty"].result().num_rows == 0
