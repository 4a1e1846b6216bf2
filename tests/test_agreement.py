"""Reconciliation tests for jobs that compute the same results in different ways."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import values
from tillhouse.analysis.queries import sales_bridge
from tillhouse.datasets import ORDER_HISTORY
from tillhouse.history.queries import restated_monthly_sales, silver_as_of
from tillhouse.plans.cleansing import cleanse, latest_versions
from tillhouse.quality.queries import silver_rejects
from tillhouse.schema import ORDER_COLUMNS


@pytest.fixture
def silver(spark, awkward_data):
    return cleanse(latest_versions(ORDER_HISTORY.read(spark, awkward_data)))


def test_silver_as_of_future_timestamp_matches_current_silver(
    spark, awkward_data, silver
):
    as_of_df = silver_as_of(spark, awkward_data, datetime(2100, 1, 1))
    assert values(as_of_df, *ORDER_COLUMNS) == values(silver, *ORDER_COLUMNS)
    with pytest.raises(ValueError, match="time zone"):
        silver_as_of(spark, awkward_data, datetime(2100, 1, 1, tzinfo=UTC))


def test_every_line_is_either_in_silver_or_rejected(spark, awkward_data, silver):
    output_ids_df = silver.select("row_id").union(
        silver_rejects(spark, awkward_data).select("row_id")
    )
    source_ids_df = ORDER_HISTORY.read(spark, awkward_data).select("row_id").distinct()
    assert values(output_ids_df) == values(source_ids_df)


def test_latest_restatements_match_silver_monthly_totals(spark, awkward_data, silver):
    metric_columns = ("reported_lines", "reported_sales")
    latest_exprs = (F.max_by(name, "load_month").alias(name) for name in metric_columns)
    latest_df = (
        restated_monthly_sales(spark, awkward_data)
        .groupBy("order_month")
        .agg(*latest_exprs)
    )
    expected_df = silver.groupBy(F.trunc("order_date", "month")).agg(
        F.count("*"), F.sum("sales")
    )
    assert values(latest_df.filter("reported_lines > 0")) == values(expected_df)


def test_sales_bridge_effects_sum_to_year_over_year_change(spark, awkward_data):
    bridge_rows = values(sales_bridge(spark, awkward_data).drop("year", "category"))
    assert bridge_rows and all(
        sum(components) == total for *components, total in bridge_rows
    )
