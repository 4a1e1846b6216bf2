"""Tests for all reports against hand-calculated results for six order lines."""

from decimal import Decimal

import pytest

from tests.support import make_order_line, make_order_lines_df, values
from tillhouse.datasets import ORDER_LINES
from tillhouse.plans.cleansing import enrich_sales
from tillhouse.reports.facts import SilverFacts, StarFacts
from tillhouse.reports.pack import REPORTS, save_reports
from tillhouse.reports.profitability import (
    loss_share,
    profit_by_ship_mode,
    sales_by_category,
)
from tillhouse.reports.trends import yoy_growth
from tillhouse.star.build import build_star

CUSTOMERS = {
    "C1": ("Ada", "Consumer"),
    "C2": ("Bo", "Corporate"),
    "C3": ("Cy", "Home Office"),
}
PRODUCTS = {
    "P1": ("Furniture", "Chairs", "Chair"),
    "P2": ("Office Supplies", "Paper", "Pad"),
    "P3": ("Technology", "Phones", "Phone"),
}
COLUMNS = "order_id order_date ship_date ship_mode customer_id product_id sales discount profit"
SALES = [
    ("O1", "2023-01-07", "2023-01-10", "Standard Class", "C1", "P1", 100, 0, 20),
    ("O1", "2023-01-07", "2023-01-11", "Standard Class", "C1", "P2", 50, 0.2, 10),
    ("O2", "2023-02-06", "2023-02-06", "Same Day", "C2", "P3", 200, 0.4, -50),
    ("O3", "2024-01-15", "2024-01-17", "First Class", "C1", "P3", 300, 0.6, -30),
    ("O4", "2024-02-04", "2024-02-07", "Second Class", "C3", "P2", 30, 0.8, -10),
    ("O5", "2024-02-04", "2024-02-08", "Standard Class", "C2", "P1", 120, 0.1, 40),
]

EXPECTED_REPORTS = {
    "margin_by_subcategory": [
        ("Furniture", "Chairs", 220, 60, 27.27),
        ("Office Supplies", "Paper", 80, 0, 0),
        ("Technology", "Phones", 500, -80, -16),
    ],
    "sales_by_category": [
        ("Technology", 500, -80),
        ("Furniture", 220, 60),
        ("Office Supplies", 80, 0),
    ],
    "top_loss_products": [("P3", "Phone", "Technology", -80, 500, 2)],
    "top_profit_products": [
        ("P1", "Chair", "Furniture", 60, 220),
        ("P2", "Pad", "Office Supplies", 0, 80),
        ("P3", "Phone", "Technology", -80, 500),
    ],
    "margin_by_discount_band": [
        ("1-20%", 2, 26.67, 50),
        ("0% (No Discount)", 1, 20, 20),
        ("41-60%", 1, -10, -30),
        ("21-40%", 1, -25, -50),
        ("61%+", 1, -33.33, -10),
    ],
    "profit_by_ship_mode": [
        ("Standard Class", 3, 270, 70, 3),
        ("Second Class", 1, 30, -10, 3),
        ("First Class", 1, 300, -30, 2),
        ("Same Day", 1, 200, -50, 0),
    ],
    "loss_share": [(0.5, -90)],
    "top_customers_by_sales": [
        ("C1", "Ada", "Consumer", 450, 0, 2),
        ("C2", "Bo", "Corporate", 320, -10, 2),
        ("C3", "Cy", "Home Office", 30, -10, 1),
    ],
    "top_customers_by_profit": [
        ("Ada", "Consumer", 0),
        ("Bo", "Corporate", -10),
        ("Cy", "Home Office", -10),
    ],
    "segment_contribution": [
        ("Consumer", 1, 450, 0, 56.25),
        ("Corporate", 1, 320, -10, 40),
        ("Home Office", 1, 30, -10, 3.75),
    ],
    "repeat_vs_one_time": [("One-Time Customer", 1, 30), ("Repeat Customer", 2, 770)],
    "order_value_by_segment": [
        ("Consumer", 2, 450, 225),
        ("Corporate", 2, 320, 160),
        ("Home Office", 1, 30, 30),
    ],
    "customer_value_quartiles": [
        ("C1", "Ada", "Consumer", 450, 0, 1),
        ("C2", "Bo", "Corporate", 320, -10, 2),
        ("C3", "Cy", "Home Office", 30, -10, 3),
    ],
    "monthly_trend": [
        (2023, 1, "January", 150, 30),
        (2023, 2, "February", 200, -50),
        (2024, 1, "January", 300, -30),
        (2024, 2, "February", 150, 30),
    ],
    "monthly_sales": [
        (2023, 1, "January", 150),
        (2023, 2, "February", 200),
        (2024, 1, "January", 300),
        (2024, 2, "February", 150),
    ],
    "yoy_growth": [(2023, 350, None, None), (2024, 450, 350, 28.57)],
    "seasonality": [(1, "January", 225), (2, "February", 175)],
    "ship_mode_by_year": [
        (2023, "Same Day", 200, 1),
        (2023, "Standard Class", 150, 2),
        (2024, "First Class", 300, 1),
        (2024, "Standard Class", 120, 1),
        (2024, "Second Class", 30, 1),
    ],
    "category_by_year": [
        (2023, "Technology", 200, -50),
        (2023, "Furniture", 100, 20),
        (2023, "Office Supplies", 50, 10),
        (2024, "Technology", 300, -30),
        (2024, "Furniture", 120, 40),
        (2024, "Office Supplies", 30, -10),
    ],
}


def make_silver_facts(spark, rows):
    return SilverFacts(enrich_sales(make_order_lines_df(spark, rows)))


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        make_order_line(row_id, **dict(zip(COLUMNS.split(), sale)))
        for row_id, sale in enumerate(SALES)
    ]
    for row in rows:
        row["customer_name"], row["segment"] = CUSTOMERS[row["customer_id"]]
        row["category"], row["sub_category"], row["product_name"] = PRODUCTS[
            row["product_id"]
        ]
    silver_facts = make_silver_facts(spark, rows)
    silver_facts.precompute()
    return silver_facts


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_expected_rows_in_order(facts, name):
    rows = [
        tuple(float(value) if isinstance(value, Decimal) else value for value in row)
        for row in REPORTS[name](facts).collect()
    ]
    assert (sorted(rows) if name == "repeat_vs_one_time" else rows) == EXPECTED_REPORTS[
        name
    ]


def test_exact_delay_returns_fractional_mean(facts):
    assert profit_by_ship_mode(facts, exact_delay=True).first()[-1] == Decimal("3.67")


def test_yoy_growth_skips_years_without_sales(spark):
    silver_facts = make_silver_facts(
        spark,
        [make_order_line(1), make_order_line(2, order_date="2026-01-01", sales=150)],
    )
    assert values(yoy_growth(silver_facts)) == [
        (2023, 100, None, None),
        (2026, 150, 100, 50),
    ]


def test_loss_share_returns_single_null_row_for_empty_input(spark):
    assert values(loss_share(make_silver_facts(spark, []))) == [(None, None)]


def test_join_fan_out_uses_weights_instead_of_duplicating_rows(spark):
    rows = [
        make_order_line(n, customer_name=n, product_name=n, region=n)
        for n in range(1000)
    ]
    assert values(sales_by_category(make_silver_facts(spark, rows))) == [
        ("Furniture", 10**14, 2 * 10**13)
    ]


def test_star_schema_and_silver_produce_same_reports(spark, warehouse, small_data):
    def collect_reports(facts):
        report_tables = save_reports(warehouse, facts)
        return {name: values(table.read()) for name, table in report_tables.items()}

    silver_df = enrich_sales(ORDER_LINES.read(spark, small_data))
    assert collect_reports(StarFacts(build_star(silver_df))) == collect_reports(
        SilverFacts(silver_df)
    )
