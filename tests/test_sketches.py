"""Tests that compare approximate queries against exact results."""

from bisect import bisect_left, bisect_right

import pandas as pd
import pytest

from tillhouse.analysis import queries
from tillhouse.quality.deliveries import find_heavy_hitters
from tillhouse.quality.queries import approx_heavy_keys


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def lines(data_dir):
    lines_pdf = pd.read_parquet(f"{data_dir}/order_lines.parquet")
    order_dates = pd.to_datetime(lines_pdf.order_date)
    return lines_pdf.assign(year=order_dates.dt.year, month=order_dates.dt.month)


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, data_dir, lines
):
    rows = queries.approx_distinct_rollup(spark, data_dir).collect()
    rollup_cols = ["segment", "year", "month"]
    cols_by_level = {
        "all": rollup_cols[:1],
        "year": rollup_cols[:2],
        "month": rollup_cols,
    }
    groups = {
        (level, key): group
        for level, group_cols in cols_by_level.items()
        for key, group in lines.groupby(group_cols)
    }
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[
            row.period_level,
            tuple(row[column] for column in cols_by_level[row.period_level]),
        ]
        assert (row.line_items, row.total_sales) == (len(group), group.sales.sum())
        assert row.approx_customers == pytest.approx(
            group.customer_id.nunique(), rel=0.05, abs=2
        )
        assert row.approx_orders == pytest.approx(
            group.order_id.nunique(), rel=0.05, abs=2
        )


def test_value_quartiles_are_ordered_by_sales_and_balanced(spark, data_dir, lines):
    quartiles_pdf = queries.approx_value_quartiles(spark, data_dir).toPandas()
    sales = lines.groupby("customer_id").sales.sum()
    assert (
        dict(zip(quartiles_pdf.customer_id, quartiles_pdf.lifetime_sales))
        == sales.to_dict()
    )
    assert quartiles_pdf.sort_values(
        "lifetime_sales"
    ).value_quartile.is_monotonic_decreasing
    assert quartiles_pdf.groupby("lifetime_sales").value_quartile.nunique().max() == 1
    tolerance = 0.01 * len(sales) + sales.value_counts().max() + 1
    for quartile in (1, 2, 3):
        assert (
            abs(
                (quartiles_pdf.value_quartile <= quartile).sum()
                - quartile * len(sales) / 4
            )
            <= tolerance
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, lines
):
    rows = queries.approx_line_percentiles(spark, data_dir).collect()
    groups = dict(iter(lines.groupby(["year", "sub_category"])))
    assert len(rows) == len(groups) * 10
    for row in rows:
        amounts = sorted(groups[row.year, row.sub_category][row.measure])
        min_rank = bisect_left(amounts, row.approx_value) + 1
        max_rank = bisect_right(amounts, row.approx_value)
        tolerance = 0.005 * len(amounts) + 1
        assert row.line_items == len(amounts) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= row.pct * len(amounts) / 100 <= max_rank + tolerance
        )


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    staged_pdf = pd.read_parquet(f"{data_dir}/staged_orders.parquet")
    rows = approx_heavy_keys(spark, data_dir).collect()
    for column in ("customer_id", "product_id", "city"):
        exact_counts = (
            staged_pdf[column].str.strip(" ").value_counts().drop("", errors="ignore")
        )
        approx_counts = {
            row.key_value: row.approx_rows for row in rows if row.column_name == column
        }
        assert set(exact_counts[exact_counts >= 0.01 * len(staged_pdf)].index) <= set(
            approx_counts
        )
        for value, estimate in approx_counts.items():
            assert (
                abs(estimate - exact_counts[value])
                <= 0.005 * len(staged_pdf)
                <= exact_counts[value]
            )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(400_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN ' heavy' WHEN id % 201 = 1 THEN 'light'"
        " WHEN id % 3 > 0 THEN string(id) END AS key"
    )
    assert [
        row.key_value for row in find_heavy_hitters(keys_df, ["key"]).collect()
    ] == ["heavy"]
