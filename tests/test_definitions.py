"""Tests that each named query with a SQL definition matches its columns, types and rows."""

import re
from functools import partial

import pytest

from deedbook.catalog import discover_queries
from deedbook.definitions import list_definition_names, load_sql_definition
from tests.comparing import (
    assert_matches_sql,
    run_checks_concurrently,
    get_current_plan,
)

QUERIES = discover_queries()
DEFINED_QUERY_NAMES = [name for name in QUERIES if name in list_definition_names()]
SIZE_DEPENDENT_QUERY_NAMES = [
    "iqr_outlier_flags",
    "iqr_outlier_rates",
    "repeated_transaction_ids",
    "apply_sale_changes",
    "sale_version_history",
    "update_monthly_summary",
    "figures_by_release",
    "district_scorecard",
    "top_sales_per_county",
    "local_outlier_sales",
    "iterative_outlier_trim",
    "repeat_sale_pairs",
    "portfolio_deals",
    "filtered_sales_lookup",
]


def check(spark, name: str, data_dir: str) -> None:
    sql = load_sql_definition(name)
    ends_with_order_by = re.search(r"ORDER BY [^()]*\Z", sql) is not None
    result = QUERIES[name](spark, data_dir)
    assert_matches_sql(result, sql, data_dir, ordered=ends_with_order_by)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_current_plan(result)
    )


@pytest.fixture(scope="module")
def on_sample_data(spark, request, small_sample_data):
    return run_checks_concurrently(
        spark, request, partial(check, data_dir=small_sample_data)
    )


@pytest.fixture(scope="module")
def on_odd_rows(spark, request, odd_data):
    return run_checks_concurrently(spark, request, partial(check, data_dir=odd_data))


@pytest.fixture(scope="module")
def without_any_rows(spark, request, empty_data):
    return run_checks_concurrently(spark, request, partial(check, data_dir=empty_data))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERY_NAMES)
def test_large_and_skewed_input_code_paths_match_sql(spark, odd_data, as_if_huge, name):
    check(spark, name, odd_data)
