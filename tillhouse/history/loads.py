"""Sales restatements and late-arriving data across loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum
from tillhouse.operators.versions import chain_versions
from tillhouse.plans.cleansing import is_valid


def restated_sales(history_df: DataFrame) -> DataFrame:
    """Compute line count and sales deltas by order month and load month, with running totals.

    A valid version is added when it is loaded and reversed when the next version is loaded.
    """
    versions_df = history_df.select(
        "row_id",
        "bronze_id",
        F.trunc("order_date", "month").alias("order_month"),
        F.trunc(F.to_date("bronze_load_date"), "month").alias("loaded"),
        "sales",
        is_valid().alias("valid"),
    )
    deltas_df = (
        chain_versions(versions_df, "row_id", "bronze_id", following=["loaded"])
        .filter("valid")
        .selectExpr(
            "*", "stack(2, loaded, 1, following.loaded, -1) AS (load_month, sign)"
        )
        .filter("load_month IS NOT NULL")
        .groupBy("order_month", "load_month")
        .agg(
            F.sum("sign").alias("line_change"),
            money_sum(F.col("sales") * F.col("sign")).alias("sales_change"),
        )
    )
    cumulative_window = Window.partitionBy("order_month").orderBy("load_month")
    return deltas_df.withColumns(
        {
            "reported_lines": F.sum("line_change").over(cumulative_window),
            "reported_sales": F.sum("sales_change")
            .over(cumulative_window)
            .cast(MONEY_TOTAL_TYPE),
        }
    )


def late_arrivals(history_df: DataFrame, allowed_lag_days: int = 14) -> DataFrame:
    """Summarize new and late-arriving order lines by the day they were first loaded."""
    load_day = F.to_date("bronze_load_date")
    arrival = F.struct(
        load_day.alias("load_day"),
        F.datediff(load_day, "order_date").alias("lag_days"),
        "sales",
    )
    arrivals_df = history_df.groupBy("row_id").agg(
        F.min_by(arrival, "bronze_id").alias("first")
    )
    is_late = F.col("lag_days") > allowed_lag_days
    return (
        arrivals_df.select("first.*")
        .groupBy("load_day")
        .agg(
            F.count("*").alias("new_lines"),
            F.count_if(F.isnull("lag_days")).alias("undated_lines"),
            F.count_if(is_late).alias("late_lines"),
            money_sum(F.zeroifnull(F.when(is_late, F.col("sales")))).alias(
                "late_sales"
            ),
            F.max("lag_days").alias("max_lag_days"),
        )
    )
