"""Audit trail of individual order lines. Versions are always ordered by ``bronze_id``."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.versions import chain_versions, latest_per_key
from tillhouse.plans.cleansing import is_valid, trim_text
from tillhouse.schema import ORDER_COLUMNS


def version_history(history_df: DataFrame) -> DataFrame:
    """Return each version's number, effective period and validation result."""
    validated_df = history_df.select(
        "bronze_id", "row_id", "bronze_load_date", is_valid().alias("passes_rules")
    )
    return chain_versions(
        validated_df, "row_id", "bronze_id", following=["bronze_load_date"]
    ).selectExpr(
        "bronze_id",
        "row_id",
        "int(version_no) AS version_no",
        "bronze_load_date AS valid_from",
        "following.bronze_load_date AS valid_to",
        "following IS NULL AS is_current",
        "passes_rules",
    )


def column_changes(history_df: DataFrame) -> DataFrame:
    """Return one row per column changed between consecutive versions, with old and new values."""
    tracked_columns = [name for name in ORDER_COLUMNS if name != "row_id"]
    changes_sql = ", ".join(f"""IF({name} <=> previous.{name}, NULL, struct(
            '{name}' AS column_name,
            string(previous.{name}) AS old_value,
            string({name}) AS new_value
        ))""" for name in tracked_columns)
    return (
        chain_versions(history_df, "row_id", "bronze_id", previous=tracked_columns)
        .filter("previous IS NOT NULL")
        .withColumn("change", F.expr(f"explode(array({changes_sql}))"))
        .filter("change IS NOT NULL")
        .selectExpr(
            "bronze_id",
            "change.column_name",
            "row_id",
            "previous.bronze_id AS previous_bronze_id",
            "change.old_value",
            "change.new_value",
        )
    )


def silver_as_of(history_df: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct silver at a point in time, flagging order lines that were revised later."""
    if as_of.tzinfo is not None:
        raise ValueError("Load stamps have no time zone, so as_of must not have one")
    is_loaded = F.col("bronze_load_date") <= F.lit(as_of.isoformat()).cast(
        "timestamp_ntz"
    )
    as_of_df = latest_per_key(
        history_df,
        ["row_id"],
        F.when(is_loaded, F.col("bronze_id")),
        F.bool_or(~is_loaded).alias("revised_later"),
    )
    valid_df = trim_text(as_of_df.filter(is_valid()))
    return valid_df.select(*ORDER_COLUMNS, "bronze_id", "revised_later")
