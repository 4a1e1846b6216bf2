"""Reconciliation checks for rows dropped or duplicated between the bronze and gold layers."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import money_sum, percent
from tillhouse.functions.calendar import year_from_date_key
from tillhouse.operators.dimensions import Dimension
from tillhouse.operators.rules import broken_rules
from tillhouse.plans.cleansing import is_valid, latest_versions, build_silver_rules
from tillhouse.reports.facts import SilverFacts
from tillhouse.star.build import dim_date
from tillhouse.star.model import DIMENSIONS


def silver_rejects(history: DataFrame) -> DataFrame:
    """Return order lines whose latest version fails silver validation, with the violated rules.

    ``had_valid_version`` distinguishes lines invalidated by an update from lines that were never
    valid.
    """
    violations = broken_rules(build_silver_rules()).alias("broken_rules")
    checked_df = history.select("row_id", "bronze_id", "order_id", "sales", violations)
    valid = F.col("broken_rules") == ""
    return latest_versions(
        checked_df, F.bool_or(valid).alias("had_valid_version")
    ).filter(~valid)


def reconcile_layers(history: DataFrame) -> DataFrame:
    """Total versions and amounts by order month and outcome: superseded, rejected or in silver.

    All versions are first counted as superseded, then signed adjustments move each line's latest
    version to its actual outcome. This avoids joining every version to the latest one.
    """
    versions = history.select(
        "row_id",
        "bronze_id",
        F.trunc("order_date", "month").alias("order_month"),
        F.when(is_valid(), "in_silver").otherwise("rejected").alias("if_latest"),
        F.zeroifnull("sales").alias("sales"),
        F.zeroifnull("profit").alias("profit"),
    )
    base_columns = ("order_month", "sales", "profit")
    baseline_df = versions.selectExpr(
        *base_columns, "'superseded' AS outcome", "1 AS sign"
    )
    adjustments = latest_versions(versions).selectExpr(
        *base_columns, "stack(2, 'superseded', -1, if_latest, 1) AS (outcome, sign)"
    )
    return (
        baseline_df.unionByName(adjustments)
        .groupBy("order_month", "outcome")
        .agg(
            F.sum("sign").alias("versions"),
            money_sum(F.col("sales") * F.col("sign")).alias("total_sales"),
            money_sum(F.col("profit") * F.col("sign")).alias("total_profit"),
        )
        .filter("versions > 0")
    )


def natural_key_conflicts(lines: DataFrame) -> DataFrame:
    """Return customer, product and location keys with conflicting attributes, and their totals.

    These keys cause join fan-out, so their order lines appear more than once in the fact view.
    """

    def find_conflicts(dimension: Dimension) -> DataFrame:
        members = lines.groupBy(*dimension.attributes).agg(
            F.count("*").alias("line_items"), F.sum("sales").alias("sales")
        )
        key_parts = (
            F.expr(f"coalesce(string({name}), '')") for name in dimension.natural_key
        )
        return (
            members.groupBy(*dimension.natural_key)
            .agg(
                F.lit(dimension.name).alias("dimension"),
                F.concat_ws("|", *key_parts).alias("natural_key"),
                F.count("*").alias("descriptions"),
                F.sum("line_items").alias("line_items"),
                money_sum("sales").alias("total_sales"),
            )
            .filter("descriptions > 1")
            .drop(*dimension.natural_key)
        )

    return reduce(DataFrame.unionByName, map(find_conflicts, DIMENSIONS))


def star_integrity(silver: DataFrame) -> DataFrame:
    """Reconcile the fact view against silver by order year.

    Reports lines duplicated by join fan-out, the resulting sales inflation, and orphan lines whose
    ship date key has no match in the date dimension.
    """
    by_ship_date = (
        SilverFacts(silver)
        .rows()
        .groupBy(year_from_date_key("order_date_key"), "ship_date_key")
        .agg(
            F.count("*").alias("lines"),
            F.sum("copies").alias("facts"),
            F.count_if(F.col("copies") > 1).alias("multiplied"),
            F.sum("sales").alias("sales"),
            F.sum(F.col("sales") * F.col("copies")).alias("inflated"),
        )
    )
    # Safe to broadcast: at most one row per calendar day.
    date_keys = F.broadcast(dim_date(silver).select("date_key"))
    silver_sales = money_sum("sales")
    fact_sales = money_sum("inflated")
    return (
        by_ship_date.join(
            date_keys, F.col("ship_date_key") == F.col("date_key"), "left"
        )
        .groupBy("year")
        .agg(
            F.sum("lines").alias("silver_lines"),
            F.sum("facts").alias("fact_rows"),
            F.sum("multiplied").alias("multiplied_lines"),
            silver_sales.alias("silver_sales"),
            fact_sales.alias("fact_sales"),
            percent(fact_sales - silver_sales, silver_sales, precision=18).alias(
                "inflation_pct"
            ),
            F.expr("sum(IF(date_key IS NULL, lines, 0)) AS orphan_ship_lines"),
        )
    )
