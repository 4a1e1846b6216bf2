"""Named queries over the bronze history in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.datasets import ORDER_HISTORY
from tillhouse.history import lines, loads

DEFAULT_AS_OF = datetime(2025, 7, 1)


def line_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order line version with its number, effective period and validation result."""
    return lines.version_history(ORDER_HISTORY.read(spark, data_dir))


def column_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-level changes made by each correction."""
    return lines.column_changes(ORDER_HISTORY.read(spark, data_dir))


def silver_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a point-in-time view of silver."""
    return lines.silver_as_of(ORDER_HISTORY.read(spark, data_dir), as_of)


def restated_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales restatements caused by late arrivals, corrections and removals."""
    return loads.restated_sales(ORDER_HISTORY.read(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new order lines per load day, and those that arrived over 14 days after the order."""
    return loads.late_arrivals(ORDER_HISTORY.read(spark, data_dir))
