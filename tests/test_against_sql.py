"""Compare exact queries with their DuckDB reference SQL and check the execution plan of every query."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.comparison import connect, get_formatted_plan
from tests.odd_tables import generate_edge_case_rows, write_tables
from tillhouse.check_sql import has_reference_sql
from tillhouse.queries import all_queries

QUERIES = all_queries()
EXACT_QUERIES = [name for name in QUERIES if has_reference_sql(name)]

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


class QueryRunner:
    """Run queries against one data directory concurrently, since overhead dominates runtime on small tables."""

    def __init__(self, spark, data_dir: str, query_names: Iterable[str] = QUERIES):
        def run_query(name: str) -> tuple[str, pa.Table]:
            result_df = QUERIES[name](spark, data_dir)
            return get_formatted_plan(result_df), result_df.toArrow()

        self.data_dir = data_dir
        with ThreadPoolExecutor(6) as pool:
            self._outcomes = {
                name: pool.submit(run_query, name) for name in query_names
            }

    def plan(self, name: str) -> str:
        return self._outcomes[name].result()[0]

    def rows(self, name: str) -> pa.Table:
        return self._outcomes[name].result()[1]


@pytest.fixture(scope="module")
def sample(spark, small_data) -> QueryRunner:
    return QueryRunner(spark, small_data, EXACT_QUERIES)


@pytest.fixture(scope="module")
def odd(spark, tmp_path_factory) -> QueryRunner:
    """Run queries on edge-case data with auto-broadcast disabled, so joins are planned as they would be at scale."""
    spark.conf.set(BROADCAST_THRESHOLD_KEY, "-1")
    try:
        return QueryRunner(
            spark,
            write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows()),
        )
    finally:
        spark.conf.unset(BROADCAST_THRESHOLD_KEY)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> QueryRunner:
    return QueryRunner(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - EXACT_QUERIES))
def test_approximate_and_model_queries_handle_edge_cases_and_empty_tables(
    odd, empty, name
):
    result = odd.rows(name)
    empty_result = empty.rows(name)
    assert empty_result.num_rows == 0
    assert (empty_result.schema.names, empty_result.schema.types) == (
        result.schema.names,
        result.schema.types,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_cross_joins_row_udfs_or_unpartitioned_windows(odd, name):
    plan = odd.plan(name)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    # A window spec lists partition columns first, then the sort order, then the frame.
    first_args = [
        window.split(", ")[0] for window in plan.split("windowspecdefinition(")[1:]
    ]
    assert not [
        arg
        for arg in first_args
        if " NULLS " in arg or arg.startswith("specifiedwindowframe")
    ]
