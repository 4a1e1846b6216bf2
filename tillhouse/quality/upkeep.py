"""Checks for issues that validation rules miss: duplicate order lines and stale dimensions."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.arithmetic import money_sum
from tillhouse.operators.dimensions import Dimension
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.schema import ORDER_COLUMNS
from tillhouse.star.build import Members


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return order lines that match a line with a lower ``row_id`` on all other columns.

    Nearly all lines are unique, so the first pass shuffles only their hashes. Lines that share a
    hash are then compared in full to rule out hash collisions.
    """
    content_columns = [name for name in ORDER_COLUMNS if name != "row_id"]
    hashed_df = lines.withColumn("content_hash", F.xxhash64(*content_columns))
    dup_hashes = Lookup(
        hashed_df.groupBy("content_hash").count().filter("count > 1"), ["content_hash"]
    )
    candidates = materialize(
        look_up(hashed_df, dup_hashes, spread_by="row_id", how="left_semi").select(
            "row_id", F.struct(*content_columns).alias("content")
        )
    )
    originals = candidates.groupBy("content").agg(
        F.min("row_id").alias("original_row_id")
    )
    output_columns = ("order_id", "product_id", "sales", "profit")
    return (
        look_up(candidates, Lookup(originals, ["content"]), spread_by="row_id")
        .filter("row_id > original_row_id")
        .select(
            "row_id", "original_row_id", *(f"content.{name}" for name in output_columns)
        )
    )


def dimension_drift(lines: DataFrame, stored_members: Members) -> DataFrame:
    """Compare each stored dimension with the order lines and count natural keys per ``status``.

    A key is ``missing`` if it has lines but is not stored, ``unused`` if it is stored but has no
    lines, ``outdated`` if any line's attributes match no stored member, and ``current`` otherwise.
    """

    def compute_drift(dimension: Dimension) -> DataFrame:
        source_df = lines.selectExpr(
            *dimension.attributes, "1 AS lines", "sales", "false AS stored"
        )
        stored_df = stored_members[dimension].selectExpr(
            *dimension.attributes, "0", "0", "true"
        )
        sums = [F.sum(name).alias(name) for name in ("lines", "sales")]
        status = F.expr("""CASE
                WHEN NOT bool_or(stored) THEN 'missing'
                WHEN sum(lines) = 0 THEN 'unused'
                WHEN bool_and(stored) THEN 'current'
                ELSE 'outdated'
            END""")
        return (
            source_df.union(stored_df)
            .groupBy(*dimension.attributes)
            .agg(F.bool_or("stored").alias("stored"), *sums)
            .groupBy(*dimension.natural_key)
            .agg(status.alias("status"), *sums)
            .groupBy(F.lit(dimension.name).alias("dimension"), "status")
            .agg(
                F.count("*").alias("natural_keys"),
                F.sum("lines").alias("line_items"),
                money_sum("sales").alias("total_sales"),
            )
        )

    return reduce(DataFrame.unionByName, map(compute_drift, stored_members))
