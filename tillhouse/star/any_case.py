"""Dimensions built with case-insensitive collation semantics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import money_sum
from tillhouse.functions.text import fold_case
from tillhouse.operators.dimensions import Dimension
from tillhouse.operators.ordering import number_rows
from tillhouse.plans.cleansing import is_valid, latest_versions, trim_text


def build_case_insensitive_dimension(
    history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build a dimension from bronze, ignoring case in validation and deduplication.

    Each member uses the case variant that sorts first, and includes its variant count
    (``spellings``) and totals. Lines are pre-aggregated by exact spelling, so case folding runs
    only once per variant.
    """
    attributes = dimension.attributes
    flagged = history.select(
        "row_id",
        "bronze_id",
        *attributes,
        "sales",
        is_valid(ignore_case=True).alias("valid")
    )
    variant_totals = (
        trim_text(latest_versions(flagged).filter("valid"))
        .groupBy(*attributes)
        .agg(F.count("*").alias("line_items"), F.sum("sales").alias("sales"))
    )
    members = (
        variant_totals.groupBy(*map(fold_case, attributes))
        .agg(
            F.min(F.struct(*attributes)).alias("shown"),
            F.count("*").alias("spellings"),
            F.sum("line_items").alias("line_items"),
            money_sum("sales").alias("total_sales"),
        )
        .select("shown.*", "spellings", "line_items", "total_sales")
    )
    return number_rows(members, attributes, dimension.key)
