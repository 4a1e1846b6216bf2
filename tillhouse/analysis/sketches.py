"""Approximate aggregations using fixed-size sketches, for when exact ones shuffle too much data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analysis.measures import line_items, order_year, total_sales
from tillhouse.execution import materialize
from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.plans.warehouse import TableSpec
from tillhouse.schema import ORDER_LINE

SEGMENT_SKETCHES = TableSpec(
    "gold",
    "segment_month_sketches",
    {
        "segment": "string",
        "year": "int",
        "month": "int",
        "line_items": "bigint",
        "total_sales": MONEY_TOTAL_TYPE,
        "customers": "binary",
        "orders": "binary",
    },
)

# 2**14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# Below this limit, amounts with four decimal places round-trip through a double without loss.
_MAX_EXACT_DOUBLE_AMOUNT = 1e11


def build_monthly_sketches(lines_df: DataFrame) -> DataFrame:
    """Build exact totals and mergeable customer and order HLL sketches per segment and month."""
    return lines_df.groupBy(
        "segment", order_year(), F.month("order_date").alias("month")
    ).agg(
        line_items(),
        total_sales(),
        F.hll_sketch_agg(F.xxhash64("customer_id"), _HLL_LG_CONFIG_K).alias(
            "customers"
        ),
        F.hll_sketch_agg(F.xxhash64("order_id"), _HLL_LG_CONFIG_K).alias("orders"),
    )


def roll_up_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers and orders per segment by month, year and overall."""
    group_cols = ("segment", "year", "month")
    rollup_df = sketches_df.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        F.lit(["month", "year", "all"])[F.bit_count(F.grouping_id())].alias(
            "period_level"
        ),
        F.sum("line_items").alias("line_items"),
        money_sum("total_sales").alias("total_sales"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
    )
    leading_cols = ["segment", "period_level"]
    return rollup_df.select(
        *leading_cols, *(name for name in rollup_df.columns if name not in leading_cols)
    )


def assign_value_quartiles(lines_df: DataFrame) -> DataFrame:
    """Assign each customer a value quartile, using approximate boundaries to avoid a global sort."""
    customers_df = materialize(
        lines_df.groupBy("customer_id").agg(money_sum("sales").alias("lifetime_sales"))
    )
    lifetime_sales = F.col("lifetime_sales").cast("double")
    boundaries = customers_df.agg(
        F.percentile_approx(lifetime_sales, [0.25, 0.5, 0.75], _PERCENTILE_ACCURACY)
    ).first()[0]
    quartile = sum(
        ((lifetime_sales <= boundary).cast("bigint") for boundary in boundaries or []),
        F.lit(1).cast("bigint"),
    )
    return customers_df.withColumn("value_quartile", quartile)


def estimate_line_percentiles(
    lines_df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate percentiles of line sales and line profit per year and sub-category.

    Each estimate is an amount that occurs in its group. The sketch operates on doubles, so if an
    estimate is large enough to lose precision, the exact decimal is looked up in the order lines.
    """
    group_cols = ["year", "sub_category", "measure"]
    amounts_df = lines_df.withColumn("year", order_year()).unpivot(
        ["row_id", "year", "sub_category"], ["sales", "profit"], "measure", "amount"
    )
    amounts_df = amounts_df.withColumn("estimate", F.col("amount").cast("double"))
    probabilities = [pct / 100 for pct in percentiles]
    estimates_df = materialize(
        amounts_df.groupBy(*group_cols)
        .agg(
            line_items(),
            F.percentile_approx("estimate", probabilities, _PERCENTILE_ACCURACY).alias(
                "all"
            ),
        )
        .selectExpr(
            *group_cols, "line_items", "posexplode(all) AS (position, estimate)"
        )
    )

    approx_value = F.col("estimate").try_cast(ORDER_LINE["sales"])
    imprecise_df = estimates_df.filter(
        F.abs("estimate") >= _MAX_EXACT_DOUBLE_AMOUNT
    ).select(*group_cols, "estimate")
    if not imprecise_df.isEmpty():
        imprecise_lookup = Lookup(imprecise_df, imprecise_df.columns)
        matched_df = look_up(
            amounts_df, imprecise_lookup, spread_by="row_id", how="left_semi"
        )
        exact_amounts_df = matched_df.groupBy(imprecise_df.columns).agg(
            F.min("amount").alias("amount")
        )
        estimates_df = estimates_df.join(exact_amounts_df, imprecise_df.columns, "left")
        approx_value = F.coalesce("amount", approx_value)
    pct = F.lit(list(percentiles))[F.col("position")]
    return estimates_df.select(
        *group_cols, pct.alias("pct"), "line_items", approx_value.alias("approx_value")
    )
