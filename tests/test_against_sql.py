"""Tests comparing every query expressible in SQL with its reference SQL, run in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from kerbside.catalogue import get_all_queries
from kerbside.session import session_settings
from tests.building import LARGE_DATA_SETTINGS
from tests.comparing import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    get_reference_sql,
)

QUERIES = get_all_queries()
STATEMENTS = get_reference_sql()

# Scenario name -> (fleet fixture, session settings, number of input batches for streaming queries)
SCENARIOS = {
    "realistic": ("sample_fleet", {}, 2),
    "awkward": ("awkward_fleet", {}, 4),
    "hot_keys_split": ("awkward_fleet", LARGE_DATA_SETTINGS, 2),
    "empty": ("empty_fleet", {}, 1),
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture(scope="module", params=SCENARIOS)
def outcomes(request, spark) -> dict[str, Future]:
    """Return a future per selected query. Planning dominates the runtime of jobs this small, so they run concurrently."""
    fixture_name, settings, n_batches = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str) -> tuple[str, pa.Table, pa.Table]:
        df = QUERIES[name](
            spark,
            data_dir,
            **({"waves": n_batches} if name.startswith("stream_") else {})
        )
        return get_physical_plan(df), df.toArrow(), run_sql(STATEMENTS[name], data_dir)

    with session_settings(spark, settings), ThreadPoolExecutor(5) as pool:
        return {
            case["name"]: pool.submit(run_query, case["name"])
            for case in cases
            if case["outcomes"] == request.param
        }


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(outcomes, name):
    plan, actual, expected = outcomes[name].result()
    assert_same_table(actual, expected)
    assert [operator for operator in UNSCALABLE_OPERATORS if operator in plan] == []
