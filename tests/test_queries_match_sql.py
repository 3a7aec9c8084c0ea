"""Every query with an equivalent SQL statement matches that statement's result in DuckDB."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import barrelwise
from barrelwise.catalog import get_all_queries
from barrelwise.equivalent_sql import load_equivalent_sql
from tests.compare import assert_matches_sql

DATASETS = ("awkward", "scattered", "sample", "empty")
QUERIES = get_all_queries()
SQL_QUERY_NAMES = {
    path.stem for path in Path(barrelwise.__file__).parent.rglob("*.sql")
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    data_dirs = {data: request.getfixturevalue(f"{data}_dir") for data in DATASETS}

    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[data]),
            load_equivalent_sql(name),
            data_dirs[data],
        )

    selected = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        yield {item: pool.submit(compare, **item.callspec.params) for item in selected}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", sorted(QUERIES.keys() & SQL_QUERY_NAMES))
def test_query_matches_sql(request, comparisons, name, data):
    comparisons[request.node].result()
