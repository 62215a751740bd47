"""Run every query on sample, messy and empty tables, and compare with DuckDB where reference SQL exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import messy
from tests.support import assert_results_equal, run_sql
from wicketworks.catalog import all_queries

QUERIES = all_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, messy_extract, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently because one alone leaves most cores idle."""
    extract_dirs = {
        "sample": data_root / "sf0.01",
        "messy": messy_extract,
        "empty": messy.write_extract(tmp_path_factory.mktemp("empty"), seed=None),
    }

    def compare(name: str, extract: str) -> None:
        result_df = QUERIES[name].run(spark, str(extract_dirs[extract]))
        if QUERIES[name].sql:
            assert_results_equal(
                result_df, run_sql(QUERIES[name].sql, extract_dirs[extract])
            )
        else:
            result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["extract"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("extract", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(comparisons, name, extract):
    comparisons[name, extract].result()
