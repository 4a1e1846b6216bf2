"""Slowly changing dimensions (SCD). See ``stable`` for an append-only alternative.

- ``upsert_dimension`` (Type 1) overwrites the attributes and keeps the surrogate key.
- ``build_scd2_dimension`` (Type 2) records each version of the attributes with its validity period.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.functions.arithmetic import money_sum
from tillhouse.operators.dimensions import Dimension, next_surrogate_key
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.versions import latest_per_key
from tillhouse.plans.warehouse import TableSpec, Warehouse
from tillhouse.sources.merge import merge_into
from tillhouse.star.model import dimension_schema


def scd1_table_spec(dimension: Dimension) -> TableSpec:
    """Return the spec of the SCD Type 1 table that ``upsert_dimension`` maintains."""
    return TableSpec(
        "gold", f"current_dim_{dimension.name}", dimension_schema(dimension)
    )


def upsert_dimension(
    warehouse: Warehouse, lines: DataFrame, dimension: Dimension
) -> DataFrame:
    """Upsert the latest attributes per natural key and return each changed key's ``action``.

    Existing rows keep their surrogate keys, new natural keys get new ones, and nothing is deleted.
    """
    table = warehouse.table(scd1_table_spec(dimension))
    existing_keys = table.read().select(dimension.key, *dimension.natural_key)
    line_attributes = lines.select(*dimension.attributes, "order_date", "row_id")
    latest = latest_per_key(
        line_attributes, dimension.natural_key, F.struct("order_date", "row_id")
    )
    build_lookup = partial(
        Lookup, on=dimension.natural_key, null_safe=dimension.nullable
    )
    latest_lookup, existing_lookup, next_key = run_concurrently(
        warehouse.spark,
        [
            lambda: build_lookup(latest),
            lambda: build_lookup(existing_keys.drop(dimension.key).distinct()),
            lambda: next_surrogate_key(existing_keys, dimension.key),
        ],
    )
    updates = look_up(
        existing_keys, latest_lookup, spread_by=dimension.key, how="inner"
    )
    new_members = look_up(
        latest_lookup.table, existing_lookup, spread_by="row_id", how="left_anti"
    )
    inserts = number_rows(new_members, dimension.natural_key, dimension.key, next_key)
    return merge_into(table, updates.unionByName(inserts), [dimension.key])


def build_scd2_dimension(lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per natural key and version, plus sales totals.

    Each day's attributes come from its last line, and any change starts a new version.
    ``valid_to`` is exclusive, and null for the current version. Lines are pre-aggregated by order
    date, so even a skewed key has at most one row per day in its window partition.
    """
    key = dimension.natural_key
    description = F.struct(*dimension.description)
    daily_totals = lines.groupBy(*key, "order_date").agg(
        F.max_by(description, "row_id").alias("description"),
        F.count("*").alias("line_items"),
        F.sum("sales").alias("sales"),
    )
    date_window = Window.partitionBy(*key).orderBy("order_date")
    is_new_version = ~F.col("description").eqNullSafe(
        F.lag("description").over(date_window)
    )
    versions = (
        daily_totals.withColumn("starts", is_new_version)
        .withColumn("version_no", F.count_if("starts").over(date_window).cast("int"))
        .groupBy(*key, "version_no", "description")
        .agg(
            F.min("order_date").alias("valid_from"),
            F.sum("line_items").alias("line_items"),
            money_sum("sales").alias("total_sales"),
        )
    )
    version_window = Window.partitionBy(*key).orderBy("version_no")
    return versions.withColumn(
        "valid_to", F.lead("valid_from").over(version_window)
    ).select(
        *key,
        "version_no",
        "description.*",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
        "line_items",
        "total_sales",
    )
