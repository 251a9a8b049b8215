"""Run every built-in query on every dataset and compare it with its reference SQL, if any."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallywatch.queries import all_queries, get_query_sql
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_SCALE, create_isolated_session

QUERIES = all_queries()
DEFAULT_DATASETS = ["sf0.001", "awkward", "extreme", "empty"]
EXTRA_DATASETS = ["sf0.01"]


def pytest_generate_tests(metafunc):
    include_extra = metafunc.config.getoption("--every-dataset", default=False)
    metafunc.parametrize("dataset", DEFAULT_DATASETS + EXTRA_DATASETS * include_extra)
    metafunc.parametrize("name", QUERIES)


@pytest.fixture(scope="module")
def comparisons(request, spark, dataset_dir):
    """Run the selected comparisons concurrently, since planning and scheduling overhead dominates on small tables."""

    def check_query(name, dataset):
        data_dir = dataset_dir(dataset)
        result = QUERIES[name](
            create_isolated_session(spark, LARGE_SCALE if dataset == "awkward" else {}),
            data_dir,
        )
        if sql := get_query_sql(QUERIES[name]):
            assert_matches_sql(result, sql, data_dir)
        else:
            result.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(check_query, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


def test_query(comparisons, name, dataset):
    comparisons[name, dataset].result()
