"""Named queries that build dimensions and facts and run gold loads from a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import ORDER_HISTORY, ORDER_LINES, STORED_DIMENSIONS
from tillhouse.execution import materialize
from tillhouse.functions.arithmetic import money_sum
from tillhouse.operators.dimensions import build_dimension
from tillhouse.plans.cleansing import enrich_sales
from tillhouse.plans.silver import import_silver
from tillhouse.plans.warehouse import Warehouse, scratch_warehouse
from tillhouse.sources.merge import with_actions
from tillhouse.star import any_case, build, changing, stable, stored, views
from tillhouse.star.model import CUSTOMER, DIMENSIONS, LOCATION, PRODUCT


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of customer attributes, with surrogate keys 1 to N."""
    return build_dimension(ORDER_LINES.read(spark, data_dir), CUSTOMER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of product attributes, with surrogate keys 1 to N."""
    return build_dimension(ORDER_LINES.read(spark, data_dir), PRODUCT)


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct shipping locations, with surrogate keys 1 to N."""
    return build_dimension(ORDER_LINES.read(spark, data_dir), LOCATION)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calendar attributes for each distinct order date."""
    return build.dim_date(ORDER_LINES.read(spark, data_dir))


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension that covers every order and ship date."""
    return build.dim_calendar(ORDER_LINES.read(spark, data_dir))


def dim_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with each version's validity period and sales."""
    return changing.build_scd2_dimension(ORDER_LINES.read(spark, data_dir), CUSTOMER)


def dim_customer_any_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from bronze, deduplicating members case-insensitively."""
    return any_case.build_case_insensitive_dimension(
        ORDER_HISTORY.read(spark, data_dir), CUSTOMER
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact by natural key. Lines that match several dimension rows fan out."""
    return build.build_star(_read_silver(spark, data_dir)).fact


def fact_sales_line_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact with exactly one row per line, joining dimensions on all attributes."""
    return build.build_star(_read_silver(spark, data_dir), line_grain=True).fact


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order, with totals and a flag for conflicting customers or order dates."""
    return build.fact_orders(ORDER_LINES.read(spark, data_dir))


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five gold views, then load silver and return row and key statistics per view."""
    with scratch_warehouse(spark) as warehouse:
        views.publish_gold(warehouse)
        import_silver(warehouse, ORDER_LINES.read(spark, data_dir))
        view_stats = (
            views.read_view(warehouse, view).agg(
                F.lit(view).alias("view_name"),
                F.count("*").alias("row_count"),
                F.count_distinct(key).alias("distinct_keys"),
                F.max(key).cast("bigint").alias("max_key"),
            )
            for view, key in views.VIEW_KEYS.items()
        )
        return materialize(reduce(DataFrame.unionByName, view_stats))


def materialize_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the star schema and return its totals by quarter, segment, category and region."""
    with scratch_warehouse(spark) as warehouse:
        stored.store_star(warehouse, build.build_star(_read_silver(spark, data_dir)))
        star = stored.read_stored_star(warehouse)
    group_columns = ("year", "quarter", "segment", "category", "region")
    return (
        star.join(*group_columns)
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("line_items"),
            F.sum("quantity").alias("total_quantity"),
            money_sum("sales").alias("total_sales"),
            money_sum("profit").alias("total_profit"),
        )
    )


def load_gold_stable_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add new members to the persisted dimensions and return each line with its surrogate keys."""
    with scratch_warehouse(spark) as warehouse:
        _load_stable_star(warehouse, data_dir)
        fact = stable.read_stable_star(warehouse).fact
    return fact.select("sales_key", *(dim.key for dim in DIMENSIONS), "sales", "profit")


def refresh_stored_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the order history into the stored fact and return each row with its merge action."""
    with scratch_warehouse(spark) as warehouse:
        _load_stable_star(warehouse, data_dir)
        actions = stable.refresh_stable_star(
            warehouse, ORDER_HISTORY.read(spark, data_dir)
        )
        return with_actions(
            stable.read_stable_star(warehouse).fact, actions, ["sales_key"]
        )


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the persisted products (SCD Type 1) and return each row with its merge action."""
    with scratch_warehouse(spark) as warehouse:
        table = warehouse.table(changing.scd1_table_spec(PRODUCT))
        table.replace(STORED_DIMENSIONS[PRODUCT].read(spark, data_dir))
        actions = changing.upsert_dimension(
            warehouse, ORDER_LINES.read(spark, data_dir), PRODUCT
        )
        return with_actions(table.read(), actions, [PRODUCT.key])


def _load_stable_star(warehouse: Warehouse, data_dir: str) -> None:
    spark = warehouse.spark
    members = {
        dim: dataset.read(spark, data_dir) for dim, dataset in STORED_DIMENSIONS.items()
    }
    stable.import_members(warehouse, members)
    stable.load_stable_star(warehouse, _read_silver(spark, data_dir))


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_sales(ORDER_LINES.read(spark, data_dir))
