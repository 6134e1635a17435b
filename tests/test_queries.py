"""Compare every query with its DuckDB reference SQL on edge-case and empty exports."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from cirrolake.catalog import QUERIES
from tests.awkward import write_edge_case_export, write_empty_export
from tests.comparison import assert_matches_sql

MAX_CONCURRENT_QUERIES = 4


def expected_sql(name: str) -> str | None:
    """Return the query's reference SQL, or None if its result cannot be expressed in SQL."""
    module_name = QUERIES[name].__module__.replace(".queries", ".expected_sql")
    return (
        getattr(import_module(module_name), f"{name.upper()}_SQL", None)
        if find_spec(module_name)
        else None
    )


def run_and_compare(spark, name: str, data_dir: str, has_rows: bool) -> None:
    result_df = QUERIES[name](spark, data_dir)
    if sql := expected_sql(name):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        assert bool(result_df.collect()) == has_rows


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, tmp_path_factory):
    """Run the selected cases concurrently, since a single query would leave most cores idle."""
    export_dirs = {
        "awkward": write_edge_case_export(
            data_root / "sf0.001", tmp_path_factory.mktemp("awkward")
        ),
        "empty": write_empty_export(tmp_path_factory.mktemp("empty")),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        yield {
            (name, export): pool.submit(
                run_and_compare, spark, name, export_dirs[export], export != "empty"
            )
            for name, export in (
                (case["name"], case["export"]) for case in selected_cases
            )
        }


@pytest.mark.parametrize("export", ["awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_rows(comparisons, name, export):
    comparisons[name, export].result()
