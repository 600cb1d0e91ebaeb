"""Check that every job with a reference SQL statement returns the same result as DuckDB."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.catalog import discover_jobs, parameters
from starmart.statements import list_statement_names
from tests.comparison import assert_matches_sql

JOBS = {
    name: job for name, job in discover_jobs().items() if name in list_statement_names()
}
CASES = [
    *((name, dataset) for dataset in ("sample", "odd", "empty") for name in JOBS),
    *((name, "warehouse") for name, job in JOBS.items() if "folder" in parameters(job)),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir, empty_dir, odd_warehouse_dir):
    """Run the selected cases concurrently, since a single job on such small data leaves most cores idle."""
    dataset_dirs = {
        "sample": sample_dir,
        "odd": odd_dir,
        "empty": empty_dir,
        "warehouse": odd_warehouse_dir,
    }

    def run_comparison(name: str, data: str) -> None:
        df = JOBS[name](spark, dataset_dirs[data])
        assert_matches_sql(
            df, odd_dir if data == "warehouse" else dataset_dirs[data], name
        )
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython",
            df._jdf.queryExecution().executedPlan().toString(),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_comparison, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), CASES)
def test_result_matches_sql(comparisons, name, data):
    comparisons[name, data].result()
