"""Named queries that run the sales analyses on the order lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analysis import bridge, customers, markets, products, shipping, sketches
from tillhouse.datasets import ORDER_LINES
from tillhouse.plans.warehouse import scratch_warehouse


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of sales, profit, orders and customers by year, region, segment and category."""
    return markets.sales_cube(ORDER_LINES.read(spark, data_dir))


def location_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, profit and loss counts per country, state and city, with shares and ranks."""
    return markets.location_performance(ORDER_LINES.read(spark, data_dir))


def top_products_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by profit and by loss for each state and year."""
    return markets.top_products_per_state(ORDER_LINES.read(spark, data_dir))


def monthly_growth_by_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales, growth, YTD and trailing 12-month totals per region and sub-category."""
    return markets.monthly_growth(ORDER_LINES.read(spark, data_dir))


def sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly sales change into volume, price, new and dropped product effects."""
    return bridge.sales_bridge(ORDER_LINES.read(spark, data_dir))


def shipping_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact mean, percentiles and maximum of shipping delay per region and ship mode."""
    return shipping.delay_profile(ORDER_LINES.read(spark, data_dir))


def daily_shipping_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ordered, shipped and open lines per ship mode and day."""
    return shipping.daily_backlog(ORDER_LINES.read(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly customer retention, with cohorts defined by first-order quarter."""
    return customers.cohort_retention(ORDER_LINES.read(spark, data_dir))


def value_quartile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize year-over-year customer transitions between value quartiles."""
    return customers.quartile_migration(ORDER_LINES.read(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs that belong to the same buyer, matching on name and address."""
    return customers.identity_groups(ORDER_LINES.read(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products by cumulative sales: A for the first 80%, B the next 15%, C the rest."""
    return products.abc_classes(ORDER_LINES.read(spark, data_dir))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with counts and lift."""
    return products.product_pairs(ORDER_LINES.read(spark, data_dir))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sub-category itemsets found in at least 0.5% of orders (minimum three orders)."""
    return products.frequent_baskets(ORDER_LINES.read(spark, data_dir))


def approx_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer a value quartile using approximate quartile boundaries."""
    return sketches.assign_value_quartiles(ORDER_LINES.read(spark, data_dir))


def approx_line_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of line sales and profit per year and sub-category."""
    return sketches.estimate_line_percentiles(ORDER_LINES.read(spark, data_dir))


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers and orders per segment from stored monthly HLL sketches."""
    with scratch_warehouse(spark) as warehouse:
        table = warehouse.table(sketches.SEGMENT_SKETCHES)
        table.replace(
            sketches.build_monthly_sketches(ORDER_LINES.read(spark, data_dir))
        )
        return sketches.roll_up_distinct_counts(table.read())
