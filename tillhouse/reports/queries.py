"""Reports exposed as named queries over the order lines in a data directory.

Results match the gold views, including join fan-out: a line is counted once per combination of
dimension members matching its customer, product and location keys.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import ORDER_LINES
from tillhouse.plans.cleansing import enrich_sales
from tillhouse.plans.warehouse import scratch_warehouse
from tillhouse.reports import customers, pack, profitability, trends
from tillhouse.reports.facts import Facts, SilverFacts


def margin_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and margin per category and sub-category."""
    return profitability.margin_by_subcategory(_read_facts(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per product category."""
    return profitability.sales_by_category(_read_facts(spark, data_dir))


def top_loss_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products with the largest net loss."""
    return profitability.top_loss_products(_read_facts(spark, data_dir))


def top_profit_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by profit."""
    return profitability.top_profit_products(_read_facts(spark, data_dir))


def margin_by_discount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean line margin and total profit per discount band."""
    return profitability.margin_by_discount_band(_read_facts(spark, data_dir))


def profit_by_ship_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count, sales, profit and mean shipping delay in whole days per ship mode."""
    return profitability.profit_by_ship_mode(_read_facts(spark, data_dir))


def loss_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of loss-making lines and their total loss."""
    return profitability.loss_share(_read_facts(spark, data_dir))


def top_customers_by_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by sales."""
    return customers.top_customers_by_sales(_read_facts(spark, data_dir))


def top_customers_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by profit, grouped by name and segment."""
    return customers.top_customers_by_profit(_read_facts(spark, data_dir))


def segment_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count, sales, profit and sales share per segment."""
    return customers.segment_contribution(_read_facts(spark, data_dir))


def repeat_vs_one_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer count and sales for one-time and repeat customers."""
    return customers.repeat_vs_one_time(_read_facts(spark, data_dir))


def order_value_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average order value per segment."""
    return customers.order_value_by_segment(_read_facts(spark, data_dir))


def customer_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's lifetime totals and value quartile."""
    return customers.customer_value_quartiles(_read_facts(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per order month."""
    return trends.monthly_trend(_read_facts(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per order month."""
    return trends.monthly_sales(_read_facts(spark, data_dir))


def yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and year-over-year growth per order year."""
    return trends.yoy_growth(_read_facts(spark, data_dir))


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean sales per calendar month across years."""
    return trends.seasonality(_read_facts(spark, data_dir))


def ship_mode_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and line count per order year and ship mode."""
    return trends.ship_mode_by_year(_read_facts(spark, data_dir))


def category_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and profit per order year and category."""
    return trends.category_by_year(_read_facts(spark, data_dir))


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all reports from a single snapshot of the facts and return their control totals."""
    with scratch_warehouse(spark) as warehouse:
        return pack.control_totals(
            pack.save_reports(warehouse, _read_facts(spark, data_dir))
        )


def _read_facts(spark: SparkSession, data_dir: str) -> Facts:
    return SilverFacts(enrich_sales(ORDER_LINES.read(spark, data_dir)))
