"""Product ABC classification and market basket analysis."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analysis.measures import total_sales
from tillhouse.execution import materialize
from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, percent
from tillhouse.operators.cooccurrence import count_frequent_pairs
from tillhouse.operators.ordering import rank_with_running_total


def abc_classes(
    lines_df: DataFrame, a_threshold_pct: int = 80, b_threshold_pct: int = 95
) -> DataFrame:
    """Rank products by sales and classify each by the cumulative share of higher-ranked products."""
    ranked_df = rank_with_running_total(
        lines_df.groupBy("product_id").agg(total_sales()),
        [F.desc("total_sales"), "product_id"],
        measure="total_sales",
        rank="sales_rank",
        running_total="cumulative_sales",
    )
    ranked_df = ranked_df.withColumn(
        "all_sales", ranked_df.agg(F.sum("total_sales")).scalar()
    )
    preceding_sales_x100 = (F.col("cumulative_sales") - F.col("total_sales")) * 100
    return ranked_df.select(
        "product_id",
        "total_sales",
        "sales_rank",
        F.col("cumulative_sales").cast(MONEY_TOTAL_TYPE),
        percent("cumulative_sales", "all_sales").alias("cumulative_pct"),
        F.when(preceding_sales_x100 < F.col("all_sales") * a_threshold_pct, "A")
        .when(preceding_sales_x100 < F.col("all_sales") * b_threshold_pct, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def product_pairs(lines_df: DataFrame) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    basket_items_df = materialize(
        lines_df.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
    total_orders = basket_items_df.agg(F.count_distinct("basket")).scalar()
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return count_frequent_pairs(basket_items_df).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("baskets_both").alias("orders_both"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (F.col("baskets_both").cast("double") * total_orders / lift_denominator).alias(
            "lift"
        ),
    )


def frequent_baskets(
    lines_df: DataFrame, min_support: Fraction = Fraction(1, 200), min_orders: int = 3
) -> DataFrame:
    """Find sub-category itemsets of any size that meet both ``min_support`` and ``min_orders``.

    Basket size is bounded by the number of sub-categories, regardless of an order's line count.
    """
    baskets_df = materialize(
        lines_df.groupBy("order_id")
        .agg(F.collect_set("sub_category").alias("items"))
        .select("items")
    )
    total_orders = baskets_df.count()
    min_count = max(min_orders, math.ceil(min_support * total_orders))
    # FP-growth rounds support * count up; subtract half an order to absorb floating-point error.
    adjusted_support = min(1.0, (min_count - 0.5) / max(total_orders, 1))
    itemsets_df = FPGrowth(minSupport=adjusted_support).fit(baskets_df).freqItemsets
    return itemsets_df.filter(F.col("freq") >= min_count).select(
        F.array_join(F.sort_array("items"), "|").alias("itemset"),
        F.size("items").alias("item_count"),
        F.col("freq").alias("order_count"),
        percent("freq", F.lit(total_orders)).alias("support_pct"),
    )
