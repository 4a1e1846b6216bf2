"""Shipping delay and backlog analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, ratio
from tillhouse.operators.series import fill_gaps


def delay_profile(
    lines_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute the exact mean, percentiles and maximum of shipping delay per region and ship mode.

    Delays are whole days, so a histogram with one row per delay gives exact nearest-rank
    percentiles without sorting the order lines.
    """
    group_cols = ("region", "ship_mode")
    delay = F.datediff("ship_date", "order_date").alias("delay")
    group_window = Window.partitionBy(*group_cols)
    histogram_df = (
        lines_df.groupBy(*group_cols, delay)
        .agg(F.count("*").alias("lines"))
        .withColumn("reached", F.sum("lines").over(group_window.orderBy("delay")))
        .withColumn("all_lines", F.sum("lines").over(group_window))
    )

    def compute_percentile(pct: int) -> Column:
        return F.expr(f"min(delay) FILTER (WHERE reached * 100 >= all_lines * {pct})")

    mean_delay = ratio(
        F.sum(F.col("delay") * F.col("lines")), F.sum("lines"), precision=9, scale=2
    )
    return histogram_df.groupBy(*group_cols).agg(
        F.sum("lines").alias("line_items"),
        mean_delay.alias("avg_delay_days"),
        *(compute_percentile(pct).alias(f"p{pct}_days") for pct in percentiles),
        F.max("delay").alias("max_days"),
    )


def daily_backlog(lines_df: DataFrame) -> DataFrame:
    """Count lines ordered, shipped and still open at end of day, per ship mode and day.

    Each line enters and leaves the backlog once, so the open count is a running sum of daily
    changes. This avoids exploding each line into one row per day it is open.
    """
    events_df = lines_df.selectExpr(
        "ship_mode",
        "stack(2, order_date, 1, 0, sales, ship_date, 0, 1, -sales)"
        " AS (full_date, ordered, shipped, sales_change)",
    )
    daily_totals_df = events_df.groupBy("ship_mode", "full_date").agg(
        F.sum("ordered").alias("ordered_lines"),
        F.sum("shipped").alias("shipped_lines"),
        F.sum("sales_change").alias("sales_change"),
    )
    running_window = Window.partitionBy("ship_mode").orderBy("full_date")
    return (
        fill_gaps(daily_totals_df, ["ship_mode"], "full_date")
        .withColumn(
            "open_lines",
            F.sum(F.expr("ordered_lines - shipped_lines")).over(running_window),
        )
        .withColumn(
            "open_sales",
            F.sum("sales_change").over(running_window).cast(MONEY_TOTAL_TYPE),
        )
        .drop("sales_change")
    )
