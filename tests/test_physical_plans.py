"""Tests for scans, shuffles and join strategies in physical plans."""

import re

from tests.support import get_executed_plan
from tillhouse.datasets import ORDER_HISTORY
from tillhouse.plans.bronze import filter_history_by_lines
from tillhouse.plans.cleansing import cleanse, latest_versions
from tillhouse.reports import queries as reports
from tillhouse.star import queries as star


def get_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+)#", scan))
        for scan in re.findall(r"parquet \[(.*?)\]", plan)
    ]


def test_trend_report_scans_only_key_and_sales_columns(spark, small_data):
    keys = {"customer_id", "product_id", "country", "state", "city", "postal_code"}
    plan = get_executed_plan(reports.monthly_sales(spark, small_data))
    assert get_scanned_columns(plan) == [keys | {"order_date", "ship_mode", "sales"}]


def test_fact_table_is_not_shuffled_when_dimensions_are_broadcast(spark, small_data):
    plan = get_executed_plan(star.fact_sales(spark, small_data))
    assert plan.count("BroadcastHashJoin") == 3
    assert "ShuffleQueryStage" not in plan


def test_versions_are_partially_aggregated_before_single_shuffle(spark, small_data):
    plan = get_executed_plan(
        cleanse(latest_versions(ORDER_HISTORY.read(spark, small_data)))
    )
    _, before_shuffle = plan.split("Exchange hashpartitioning(row_id")
    assert "partial_max_by" in before_shuffle
    assert plan.count("Exchange") == 1


def test_small_batch_does_not_shuffle_history(spark, small_data):
    versions_df = ORDER_HISTORY.read(spark, small_data)
    plan = get_executed_plan(filter_history_by_lines(versions_df, versions_df.limit(5)))
    assert "ShuffleQueryStage" not in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(row_id.*LessThanOrEqual\(row_id", plan
    )


def test_report_scans_order_lines_twice(spark, small_data, plans):
    reports.margin_by_subcategory(spark, small_data).toArrow()
    assert sum(plan.count("FileScan") for plan in plans) == 2


def test_report_materializes_only_dimension_members_when_small(
    spark, small_data, plans
):
    reports.margin_by_subcategory(spark, small_data)
    assert len(plans) == 1


def test_report_does_not_broadcast_large_dimensions(spark, small_data, as_if_large):
    plan = get_executed_plan(reports.margin_by_subcategory(spark, small_data))
    assert re.search(r"SortMergeJoin.*product_id", plan)
