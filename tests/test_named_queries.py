"""Tests comparing each named query that has an exact result with its DuckDB reference SQL."""

import re
from functools import partial

import pytest

from tests.support import assert_matches_sql
from tillhouse.execution import run_concurrently
from tillhouse.named_queries import discover_queries
from tillhouse.verification import expected_sql

EXACT_QUERIES = [query for query in discover_queries().values() if expected_sql(query)]

# Physical operators that compare all pairs of rows or serialize rows to Python workers.
FORBIDDEN_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)

# Together, these cover every operator that changes strategy when inputs are too large to broadcast.
SIZE_DEPENDENT_QUERIES = [
    "load_bronze",
    "fact_sales_line_grain",
    "upsert_dim_product",
    "order_value_by_segment",
    "customer_value_quartiles",
    "value_quartile_migration",
    "customer_identity_groups",
    "product_pairs",
    "duplicate_order_lines",
]


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql_without_forbidden_operators(
    spark, small_data, awkward_data, plans, query
):
    data_dirs = (small_data, awkward_data)
    run_concurrently(
        spark,
        [partial(assert_matches_sql, query, spark, data_dir) for data_dir in data_dirs],
    )
    assert plans and not any(map(FORBIDDEN_OPERATOR_PATTERN.search, plans))


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_reference_sql_without_broadcast(
    spark, awkward_data, as_if_large, name
):
    assert_matches_sql(discover_queries()[name], spark, awkward_data)
