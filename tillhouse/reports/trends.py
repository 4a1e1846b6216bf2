"""Sales trend reports by order date. Periods with no orders are omitted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import ratio
from tillhouse.functions.calendar import month_name
from tillhouse.operators.metrics import period_growth
from tillhouse.reports.facts import Facts, roll_up


def monthly_trend(facts: Facts) -> DataFrame:
    """Return sales and profit per month, in chronological order."""
    measures = ("total_sales", "total_profit")
    return (
        roll_up(facts.by_period, ["year", "month"], *measures)
        .select("year", "month", month_name("month").alias("month_name"), *measures)
        .orderBy("year", "month")
    )


def monthly_sales(facts: Facts) -> DataFrame:
    """Return sales per month, in chronological order."""
    return monthly_trend(facts).drop("total_profit")


def yoy_growth(facts: Facts) -> DataFrame:
    """Return yearly sales and growth relative to the most recent prior year with sales."""
    yearly_df = roll_up(facts.by_period, ["year"], "total_sales")
    growth = period_growth(
        yearly_df, "year", "total_sales", "prior_year_sales", "yoy_growth_pct"
    )
    return growth.orderBy("year")


def seasonality(facts: Facts) -> DataFrame:
    """Return mean sales per calendar month, averaged over the years with sales in that month."""
    avg_sales = ratio(
        F.sum("total_sales"), F.count_distinct("year"), precision=38, scale=6
    )
    return (
        facts.by_period.groupBy("month", month_name("month").alias("month_name"))
        .agg(avg_sales.alias("avg_monthly_sales_across_years"))
        .orderBy("month")
    )


def ship_mode_by_year(facts: Facts) -> DataFrame:
    """Return sales and line count per year and ship mode, highest sales first within each year."""
    totals = roll_up(
        facts.by_period, ["year", "ship_mode"], "total_sales", "line_items"
    )
    return totals.orderBy("year", F.desc("total_sales"), "ship_mode")


def category_by_year(facts: Facts) -> DataFrame:
    """Return sales and profit per year and category, highest sales first within each year."""
    totals = roll_up(
        facts.by_product_and_year, ["year", "category"], "total_sales", "total_profit"
    )
    return totals.orderBy("year", F.desc("total_sales"), "category")
