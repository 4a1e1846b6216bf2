"""Data quality checks exposed as named queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import (
    EXTRACT_LINES,
    ORDER_HISTORY,
    ORDER_LINES,
    STAGED_ORDERS,
    STORED_DIMENSIONS,
)
from tillhouse.plans.bronze import cast_to_bronze_types
from tillhouse.plans.cleansing import enrich_sales
from tillhouse.plans.silver import try_import_silver
from tillhouse.plans.warehouse import scratch_warehouse
from tillhouse.quality import deliveries, layers, upkeep
from tillhouse.schema import ORDER_COLUMNS
from tillhouse.sources.csv_files import filter_data_lines, split_lines


def malformed_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV lines that cannot be parsed into the order columns, with the failure reason."""
    lines = filter_data_lines(
        split_lines(EXTRACT_LINES.read(spark, data_dir), ORDER_COLUMNS)
    )
    malformed_df = lines.filter("reason IS NOT NULL")
    return malformed_df.select(
        "file_id", "line_no", "reason", "field_count", "line_text"
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each staged row to the bronze types and list the columns that failed to cast."""
    return cast_to_bronze_types(STAGED_ORDERS.read(spark, data_dir)).drop("raw")


def profile_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw string values of each column in each staged batch."""
    return deliveries.profile_batches(STAGED_ORDERS.read(spark, data_dir))


def delivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the new, changed, already loaded, duplicate and invalid rows per staged batch."""
    staged_df = STAGED_ORDERS.read(spark, data_dir)
    history = ORDER_HISTORY.read(spark, data_dir)
    return deliveries.diff_batches(staged_df, history)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and cities that appear in roughly 1% or more of staged rows."""
    columns = ["customer_id", "product_id", "city"]
    return deliveries.find_heavy_hitters(STAGED_ORDERS.read(spark, data_dir), columns)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines rejected by the silver load, with the rules they violate."""
    return layers.silver_rejects(ORDER_HISTORY.read(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to import the raw history into silver and report the violations per constraint."""
    with scratch_warehouse(spark) as warehouse:
        return try_import_silver(warehouse, ORDER_HISTORY.read(spark, data_dir))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze version counts and amounts by order month and load outcome."""
    return layers.reconcile_layers(ORDER_HISTORY.read(spark, data_dir))


def natural_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys with conflicting attributes, which cause fan-out in the fact view."""
    return layers.natural_key_conflicts(ORDER_LINES.read(spark, data_dir))


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare facts to silver by year: duplicated lines, inflated sales and orphan ship dates."""
    return layers.star_integrity(enrich_sales(ORDER_LINES.read(spark, data_dir)))


def duplicate_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines that were re-entered under a new ``row_id`` and are double-counted."""
    return upkeep.find_duplicate_lines(ORDER_LINES.read(spark, data_dir))


def dimension_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key counts and sales by drift status for each persisted dimension."""
    members = {
        dim: dataset.read(spark, data_dir) for dim, dataset in STORED_DIMENSIONS.items()
    }
    return upkeep.dimension_drift(ORDER_LINES.read(spark, data_dir), members)
