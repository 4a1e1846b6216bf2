"""Test named queries on small datasets against hand-calculated results and column types."""

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, make_order_line, make_line_version
from tillhouse.datasets import (
    ORDER_HISTORY,
    ORDER_LINES,
    STAGED_ORDERS,
    STORED_DIMENSIONS,
)
from tillhouse.named_queries import discover_queries

DATASETS = (ORDER_LINES, ORDER_HISTORY, STAGED_ORDERS, *STORED_DIMENSIONS.values())
TYPE_ALIASES = {
    "money": "decimal(28,4)",
    "share": "decimal(9,2)",
    "growth": "decimal(18,2)",
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given rows. Omitted datasets are empty."""

    def run_query(query_name, **rows_by_dataset):
        for dataset in DATASETS:
            table = make_arrow_table(
                dataset.schema, rows_by_dataset.get(dataset.name, [])
            )
            pq.write_table(table, tmp_path / f"{dataset.name}.parquet")
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def assert_result_equals(result_df, expected_types, *expected_rows):
    """Assert column types and rows, ignoring row order. Rows are comma-separated; "-" is null."""
    assert [dtype for _, dtype in result_df.dtypes] == [
        TYPE_ALIASES.get(t, t) for t in expected_types.split()
    ]

    def format_value(value):
        if hasattr(value, "normalize"):
            return f"{value.normalize():f}"
        return "-" if value is None else str(value).removesuffix(" 00:00:00")

    assert sorted(
        ", ".join(map(format_value, row)) for row in result_df.collect()
    ) == sorted(expected_rows)


def test_calendar_fills_date_gap_including_leap_day(run):
    lines = [make_order_line(1, order_date="2020-02-28", ship_date="2020-03-01")]
    assert_result_equals(
        run("dim_calendar", order_lines=lines),
        "int date int int int string int string int",
        "20200228, 2020-02-28, 2020, 1, 2, February, 28, Friday, 0",
        "20200229, 2020-02-29, 2020, 1, 2, February, 29, Saturday, 1",
        "20200301, 2020-03-01, 2020, 1, 3, March, 1, Sunday, 1",
    )


def test_customer_history_uses_latest_daily_attributes_and_adds_version_on_revert(run):
    names_by_day = [("01", "Ada"), ("03", "Ada"), ("03", "Bea"), ("09", "Ada")]
    lines = [
        make_order_line(n, order_date=f"2023-01-{day}", customer_name=name)
        for n, (day, name) in enumerate(names_by_day)
    ]
    assert_result_equals(
        run("dim_customer_history", order_lines=lines),
        "string int string string date date boolean bigint money",
        "C1, 1, Ada, Consumer, 2023-01-01, 2023-01-03, False, 1, 100",
        "C1, 2, Bea, Consumer, 2023-01-03, 2023-01-09, False, 2, 200",
        "C1, 3, Ada, Consumer, 2023-01-09, -, True, 1, 100",
    )


def test_customer_deduplication_is_case_insensitive_and_accent_sensitive(run):
    history = [
        make_line_version(1, 1),
        make_line_version(2, 2, customer_name=" ADA", segment="consumer"),
        make_line_version(3, 3, customer_name="ada"),
        make_line_version(4, 3, customer_name="Adá"),
        make_line_version(5, 4, customer_name=None),
    ]
    assert_result_equals(
        run("dim_customer_any_case", order_history=history),
        "bigint string string string bigint bigint money",
        "1, C1, ADA, consumer, 2, 2, 200",
        "2, C1, Adá, Consumer, 1, 1, 100",
    )


def test_staging_profile_distinguishes_null_blank_padded_and_uncastable_values(run):
    staged_rows = [
        make_order_line(raw_id, batch_no=1, city=None)
        for raw_id in (None, "  ", " 7", "7", "7", "x7z")
    ]
    assert_result_equals(
        run("profile_staging", staged_orders=staged_rows).filter(
            "column_name IN ('row_id', 'city')"
        ),
        "int string bigint bigint bigint bigint bigint int bigint",
        "1, row_id, 6, 1, 1, 1, 4, 3, 3",
        "1, city, 6, 6, 0, 0, 0, -, 0",
    )


def test_delivery_diff_compares_batch_with_history_and_earlier_batches(run):
    first_batch = [
        make_order_line(1, city="Austin "),
        make_order_line(1, sales=5),
        make_order_line(2),
        make_order_line(2, sales="100.0"),
        make_order_line(None),
    ]
    staged_rows = [row | {"batch_no": 1} for row in first_batch] + [
        make_order_line(2, batch_no=4)
    ]
    assert_result_equals(
        run(
            "delivery_diff",
            staged_orders=staged_rows,
            order_history=[make_line_version(1, 1)],
        ),
        "int bigint bigint bigint bigint bigint bigint",
        "1, 5, 1, 1, 1, 1, 1",
        "4, 1, 0, 0, 1, 0, 0",
    )


CORRECTED_VERSIONS = [
    make_line_version(1, 1, "2023-01-21"),
    make_line_version(4, 1, "2023-01-22", discount="0.2", postal_code=None),
    make_line_version(2, 2, "2023-01-22", sales=30),
    make_line_version(9, 2, "2023-01-22", sales=None),
    make_line_version(3, 3, "2023-01-23", order_date=None),
]


def test_reconciliation_assigns_one_outcome_per_version(run):
    assert_result_equals(
        run("reconcile_layers", order_history=CORRECTED_VERSIONS),
        "date string bigint money money",
        "2023-01-01, superseded, 2, 130, 40",
        "2023-01-01, in_silver, 1, 100, 20",
        "2023-01-01, rejected, 1, 0, 20",
        "-, rejected, 1, 100, 20",
    )


def test_version_superseded_in_same_load_has_empty_validity_interval(run):
    assert_result_equals(
        run("line_version_history", order_history=CORRECTED_VERSIONS),
        "bigint bigint int timestamp_ntz timestamp_ntz boolean boolean",
        "1, 1, 1, 2023-01-21, 2023-01-22, False, True",
        "4, 1, 2, 2023-01-22, -, True, True",
        "2, 2, 1, 2023-01-22, 2023-01-22, False, True",
        "9, 2, 2, 2023-01-22, -, True, False",
        "3, 3, 1, 2023-01-23, -, True, False",
    )


def test_change_log_preserves_decimal_scale_and_nulls(run):
    assert_result_equals(
        run("column_change_log", order_history=CORRECTED_VERSIONS),
        "bigint string bigint bigint string string",
        "4, discount, 1, 1, 0.00, 0.20",
        "4, postal_code, 1, 1, 73301, -",
        "9, sales, 2, 2, 30.0000, -",
    )


def test_line_is_late_from_fifteen_days_after_order_date(run):
    assert_result_equals(
        run("late_arrivals", order_history=CORRECTED_VERSIONS),
        "date bigint bigint bigint money int",
        "2023-01-21, 1, 0, 0, 0, 14",
        "2023-01-22, 1, 0, 1, 30, 15",
        "2023-01-23, 1, 1, 0, 0, -",
    )


CHANGED_ATTRIBUTE_LINES = [
    make_order_line(1, postal_code=None),
    make_order_line(2, postal_code=None, region="West", customer_name="ada", sales=50),
    make_order_line(3, customer_id="C2", ship_date="2023-01-08", sales=150),
]


def test_natural_key_conflicts_are_case_sensitive_and_null_safe(run):
    assert_result_equals(
        run("natural_key_conflicts", order_lines=CHANGED_ATTRIBUTE_LINES),
        "string string bigint bigint money",
        "customer, C1, 2, 2, 150",
        "location, US|Texas|Austin|, 2, 2, 150",
    )


def test_join_fan_out_multiplies_across_conflicting_dimensions(run):
    assert_result_equals(
        run("star_integrity", order_lines=CHANGED_ATTRIBUTE_LINES),
        "int bigint bigint bigint money money growth bigint",
        "2023, 3, 9, 2, 300, 750, 150, 1",
    )


def test_dimension_drift_reports_current_outdated_missing_and_unused_members(run):
    customers = [
        (1, "C1", "Ada", "Consumer"),
        (2, "C2", "Ada", "Consumer"),
        (3, "C3", "Cy", "x"),
    ]
    locations = [
        (1, "US", "Texas", "Austin", None, region) for region in ("Central", "West")
    ]
    stored_dimensions = {"stored_customers": customers, "stored_locations": locations}
    assert_result_equals(
        run(
            "dimension_drift", order_lines=CHANGED_ATTRIBUTE_LINES, **stored_dimensions
        ),
        "string string bigint bigint money",
        "customer, outdated, 1, 2, 150",
        "customer, current, 1, 1, 150",
        "customer, unused, 1, 0, 0",
        "product, missing, 1, 3, 300",
        "location, current, 1, 2, 150",
        "location, missing, 1, 1, 150",
    )


def test_duplicate_detection_is_null_safe_and_references_lowest_row_id(run):
    lines = [
        *(make_order_line(n, postal_code=None) for n in (7, 3, 9)),
        make_order_line(1),
        make_order_line(2, profit=21),
    ]
    assert_result_equals(
        run("duplicate_order_lines", order_lines=lines),
        "bigint bigint string string decimal(18,4) decimal(18,4)",
        "7, 3, O1, P1, 100, 20",
        "9, 3, O1, P1, 100, 20",
    )


def test_sales_cube_counts_distinct_orders_across_categories(run):
    lines = [
        make_order_line(1),
        make_order_line(2, category="Technology"),
        make_order_line(3, order_id="O2", profit=-5),
    ]
    assert_result_equals(
        run("sales_cube", order_lines=lines).filter("grouping_level IN (1, 14, 15)"),
        "int int string string string bigint bigint bigint money money",
        "1, 2023, Central, Consumer, -, 3, 2, 1, 300, 35",
        "14, -, -, -, Furniture, 2, 2, 1, 200, 15",
        "14, -, -, -, Technology, 1, 1, 1, 100, 20",
        "15, -, -, -, -, 3, 2, 1, 300, 35",
    )


def test_locations_with_equal_profit_have_same_rank(run):
    lines = [
        make_order_line(1),
        make_order_line(2, city="Waco"),
        make_order_line(3, city="Paris", profit=-1),
    ]
    assert_result_equals(
        run("location_performance", order_lines=lines),
        "string string string string bigint bigint money money share bigint",
        "country, US, -, -, 3, 1, 300, 39, 100, 1",
        "state, US, Texas, -, 3, 1, 300, 39, 100, 1",
        "city, US, Texas, Austin, 1, 0, 100, 20, 33.33, 1",
        "city, US, Texas, Waco, 1, 0, 100, 20, 33.33, 1",
        "city, US, Texas, Paris, 1, 1, 100, -1, 33.33, 3",
    )


def test_top_products_break_ties_by_id_and_can_appear_in_both_rankings(run):
    lines = [
        make_order_line(n, product_id=f"P{n:02}", profit=max(8 - n, -1))
        for n in range(11)
    ]
    assert_result_equals(
        run("top_products_per_state", order_lines=lines).filter("total_profit <= 0"),
        "int string string string int string money money",
        "2023, US, Texas, profit, 9, P08, 100, 0",
        "2023, US, Texas, profit, 10, P09, 100, -1",
        "2023, US, Texas, loss, 1, P09, 100, -1",
        "2023, US, Texas, loss, 2, P10, 100, -1",
    )


def test_monthly_growth_zero_fills_months_without_sales(run):
    sales_by_date = {"2022-01-31": 30, "2022-02-01": 40, "2023-01-15": 45}
    lines = [
        make_order_line(n, order_date=day, sales=sales_by_date[day])
        for n, day in enumerate(sales_by_date)
    ]
    assert_result_equals(
        run("monthly_growth_by_subcategory", order_lines=lines).filter(
            "month(month_start) < 5"
        ),
        "string string date money growth growth money money",
        "Central, Chairs, 2022-01-01, 30, -, -, 30, 30",
        "Central, Chairs, 2022-02-01, 40, 33.33, -, 70, 70",
        "Central, Chairs, 2022-03-01, 0, -100, -, 70, 70",
        "Central, Chairs, 2022-04-01, 0, -, -, 70, 70",
        "Central, Chairs, 2023-01-01, 45, -, 50, 45, 85",
    )


SHIPPED_LINES = [
    make_order_line(1, ship_date="2023-01-08", sales=10),
    make_order_line(2, ship_date="2023-01-08", sales=20),
    make_order_line(3, ship_date="2023-01-09", sales=40),
    make_order_line(4, order_date="2023-01-08", ship_mode="Same Day"),
]


def test_delay_percentiles_use_nearest_rank(run):
    assert_result_equals(
        run("shipping_delay_profile", order_lines=SHIPPED_LINES),
        "string string bigint share int int int int",
        "Central, Standard Class, 3, 1.33, 1, 2, 2, 2",
        "Central, Same Day, 1, 0, 0, 0, 0, 0",
    )


def test_backlog_excludes_same_day_shipments(run):
    assert_result_equals(
        run("daily_shipping_backlog", order_lines=SHIPPED_LINES),
        "string date bigint bigint bigint money",
        "Standard Class, 2023-01-07, 3, 0, 3, 70",
        "Standard Class, 2023-01-08, 0, 2, 1, 40",
        "Standard Class, 2023-01-09, 0, 1, 0, 0",
        "Same Day, 2023-01-07, 0, 0, 0, 0",
        "Same Day, 2023-01-08, 1, 1, 0, 0",
        "Same Day, 2023-01-09, 0, 0, 0, 0",
    )


RETURNING_CUSTOMER_LINES = [
    make_order_line(1, customer_id="C1", order_date="2022-10-01"),
    make_order_line(2, customer_id="C2", order_date="2022-12-31"),
    make_order_line(3, customer_id="C3", order_date="2022-11-11", sales=10),
    make_order_line(4, customer_id="C3", order_date="2023-04-01", sales=70),
    make_order_line(5, customer_id="C4", order_date="2023-06-30", sales=5),
]


def test_cohort_retention_omits_inactive_quarters(run):
    assert_result_equals(
        run("cohort_retention", order_lines=RETURNING_CUSTOMER_LINES),
        "date int bigint bigint share money",
        "2022-10-01, 0, 3, 3, 100, 210",
        "2022-10-01, 2, 3, 1, 33.33, 70",
        "2023-04-01, 0, 1, 1, 100, 5",
    )


def test_quartile_migration_uses_zero_for_new_and_churned_customers(run):
    assert_result_equals(
        run("value_quartile_migration", order_lines=RETURNING_CUSTOMER_LINES),
        "int int int bigint money money",
        "2023, 1, 0, 1, 100, 0",
        "2023, 2, 0, 1, 100, 0",
        "2023, 3, 1, 1, 10, 70",
        "2023, 0, 2, 1, 0, 5",
    )


def test_identity_matching_is_transitive_and_skips_null_postal_codes(run):
    lines = [
        make_order_line(1, customer_id="C3"),
        make_order_line(2, customer_id="C2", customer_name="ADA"),
        make_order_line(3, customer_id="C2", city="Waco"),
        make_order_line(4, customer_id="C1", city="Waco"),
        *(make_order_line(n, customer_id=f"C{n}", postal_code=None) for n in (5, 6)),
    ]
    assert_result_equals(
        run("customer_identity_groups", order_lines=lines),
        "string string bigint money",
        *(f"C{n}, C1, 3, 400" for n in (1, 2, 3)),
        *(f"C{n}, C{n}, 1, 100" for n in (5, 6)),
    )


def test_abc_class_changes_when_preceding_cumulative_share_reaches_threshold(run):
    lines = [
        make_order_line(n, product_id=f"P{n}", sales=sales)
        for n, sales in enumerate([5, 80, 10, 5])
    ]
    assert_result_equals(
        run("product_abc_classes", order_lines=lines),
        "string money bigint money share string",
        "P1, 80, 1, 80, 80, A",
        "P2, 10, 2, 90, 90, B",
        "P0, 5, 3, 95, 95, B",
        "P3, 5, 4, 100, 100, C",
    )


def test_frequent_itemsets_require_three_orders_and_count_once_per_order(run):
    baskets = ["aab", "ab", "abc", "ac", "d", "d"]
    order_items = [
        (f"O{order_no}", item)
        for order_no, basket in enumerate(baskets)
        for item in basket
    ]
    lines = [
        make_order_line(n, order_id=order_id, sub_category=item)
        for n, (order_id, item) in enumerate(order_items)
    ]
    assert_result_equals(
        run("frequent_baskets", order_lines=lines),
        "string int bigint share",
        "a, 1, 4, 66.67",
        "b, 1, 3, 50",
        "a|b, 2, 3, 50",
    )


def test_sales_bridge_volume_effect_uses_mean_price(run):
    # P1 sells 2 units for 100 and then 3 for 200: one more unit, at a mean price of 60.
    lines = [
        make_order_line(1, order_date="2022-01-01"),
        make_order_line(2, quantity=3, sales=200),
        make_order_line(3, order_date="2022-01-01", product_id="P2", sales=7),
        make_order_line(4, product_id="P3", sales=9),
    ]
    assert_result_equals(
        run("sales_bridge", order_lines=lines),
        "int string money money money money money money",
        "2023, Furniture, 107, 60, 40, 9, -7, 209",
    )
