"""Profitability reports by product, category, discount band and ship mode."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import percent, ratio, integer_divide
from tillhouse.reports.facts import Facts, roll_up

# Discount bands as (label, inclusive upper bound).
DISCOUNT_BANDS = (
    ("0% (No Discount)", Decimal("0")),
    ("1-20%", Decimal("0.20")),
    ("21-40%", Decimal("0.40")),
    ("41-60%", Decimal("0.60")),
)
HIGHEST_BAND = "61%+"

_PRODUCT_COLUMNS = ("product_id", "product_name", "category")


def margin_by_subcategory(facts: Facts) -> DataFrame:
    """Return sales, profit and margin per category and sub-category, highest margin first."""
    group_by = ("category", "sub_category")
    return (
        roll_up(facts.by_product, group_by, "total_sales", "total_profit")
        .withColumn("profit_margin_pct", percent("total_profit", "total_sales"))
        .orderBy(F.desc("profit_margin_pct"), *group_by)
    )


def sales_by_category(facts: Facts) -> DataFrame:
    """Return sales and profit per category, highest sales first."""
    totals = roll_up(facts.by_product, ["category"], "total_sales", "total_profit")
    return totals.orderBy(F.desc("total_sales"), "category")


def top_loss_products(facts: Facts, limit: int = 10) -> DataFrame:
    """Return the products with the largest net loss. ``orders_count`` counts order lines."""
    return (
        roll_up(
            facts.by_product,
            _PRODUCT_COLUMNS,
            "total_profit",
            "total_sales",
            "line_items",
        )
        .withColumnRenamed("line_items", "orders_count")
        .filter("total_profit < 0")
        .orderBy("total_profit", *_PRODUCT_COLUMNS)
        .limit(limit)
    )


def top_profit_products(facts: Facts, limit: int = 10) -> DataFrame:
    """Return the top products by profit, even if that profit is zero or negative."""
    totals = roll_up(facts.by_product, _PRODUCT_COLUMNS, "total_profit", "total_sales")
    return totals.orderBy(F.desc("total_profit"), *_PRODUCT_COLUMNS).limit(limit)


def margin_by_discount_band(facts: Facts) -> DataFrame:
    """Return unweighted mean line margin and profit per discount band, highest margin first."""
    band = _discount_band().alias("discount_band")
    return (
        roll_up(facts.by_discount, [band], "line_items", "margins", "total_profit")
        .select(
            "discount_band",
            "line_items",
            percent("margins", "line_items").alias("avg_profit_margin_pct"),
            "total_profit",
        )
        .orderBy(F.desc("avg_profit_margin_pct"), "discount_band")
    )


def profit_by_ship_mode(facts: Facts, exact_delay: bool = False) -> DataFrame:
    """Return totals and mean shipping delay per ship mode, highest profit first.

    The mean is truncated to whole days by default: delays of 3, 4 and 4 give 3.00, or 3.67 with
    ``exact_delay``.
    """
    measures = ("line_items", "total_sales", "total_profit")
    if exact_delay:
        avg_delay = ratio("delay_days", "line_items", precision=9, scale=2)
    else:
        avg_delay = integer_divide("delay_days", "line_items").cast("decimal(9,2)")
    return (
        roll_up(facts.by_period, ["ship_mode"], *measures, "delay_days")
        .select("ship_mode", *measures, avg_delay.alias("avg_shipping_delay_days"))
        .orderBy(F.desc("total_profit"), "ship_mode")
    )


def loss_share(facts: Facts) -> DataFrame:
    """Return the fraction of loss-making lines and their total loss, or nulls for empty input."""
    totals = roll_up(facts.by_period, [], "loss_lines", "line_items", "total_loss")
    loss_ratio = ratio("loss_lines", "line_items", precision=29, scale=11)
    return totals.select(loss_ratio.alias("loss_ratio"), "total_loss")


def _discount_band() -> Column:
    cases = (
        F.when(F.col("discount") <= upper_bound, band)
        for band, upper_bound in DISCOUNT_BANDS
    )
    return F.coalesce(*cases, F.lit(HIGHEST_BAND))
