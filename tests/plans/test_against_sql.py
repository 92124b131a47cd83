"""Verify that each query with a reference SQL file returns the same rows as DuckDB."""

import importlib
import pkgutil
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tabforge import plans
from tests.support import assert_matches_sql, plan_of

UNSCALABLE_OPERATORS_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"
QUERIES = sorted(
    (path.parent.name, path.stem)
    for path in Path(plans.__file__).parent.glob("*/*.sql")
)


def find_query(dataset, name):
    package = importlib.import_module(f"{plans.__name__}.{dataset}")
    module_names = (
        module.name
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    candidates = (
        getattr(importlib.import_module(module_name), name, None)
        for module_name in module_names
    )
    return next(
        query
        for query in candidates
        if query and query.__module__.startswith(package.__name__)
    )


@pytest.fixture(scope="module", params=["small_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Run the queries concurrently, since a single query leaves most cores idle."""

    def run_query(query):
        result_df = query(spark, data_dir)
        return result_df, result_df.toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {key: pool.submit(run_query, find_query(*key)) for key in QUERIES}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("dataset", "name"), QUERIES)
def test_query_matches_reference_sql(results, data_dir, dataset, name):
    result_df, arrow_table = results[dataset, name].result()
    assert_matches_sql(arrow_table, plans.get_reference_sql(dataset, name), data_dir)
    assert not re.search(UNSCALABLE_OPERATORS_PATTERN, plan_of(result_df))
