"""Compare every catalog query with an independent SQL or brute-force reference implementation."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from loadcurve.plans.catalog import all_queries, sql_statements
from loadcurve.schemas import TABLES
from tests import brute_force
from tests.support import assert_same_rows, read_tables, run_sql, write_tables

QUERIES = all_queries()
STATEMENTS = sql_statements()
QUERIES_WITH_BRUTE_FORCE = [name for name in QUERIES if hasattr(brute_force, name)]


@pytest.fixture(scope="module")
def folders(sample_dir, awkward_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, [])
    )
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def answer(request, spark, folders) -> Iterator[Callable[[str, str], pa.Table]]:
    """Yield a function that returns the result of a query on a dataset.

    Small queries leave most cores idle, so results are prefetched in a thread pool.
    """

    def run_query(name: str, data: str) -> pa.Table:
        return QUERIES[name](spark.newSession(), folders[data]).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        (p["name"], p["data"]): pool.submit(run_query, **p) for p in selected_params
    }
    yield lambda name, data: futures.pop((name, data)).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(answer, folders, name, data):
    actual = answer(name, data)
    expected = run_sql(folders[data], STATEMENTS[name])
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_BRUTE_FORCE)
def test_query_matches_brute_force(answer, folders, name, data):
    expected = list(getattr(brute_force, name)(read_tables(folders[data])))
    assert expected
    assert_same_rows(answer(name, data).to_pylist(), expected)


@pytest.mark.parametrize("data", ["empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(answer, name, data):
    assert answer(name, data).num_rows == 0
