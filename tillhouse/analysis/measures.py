"""Common measures and column expressions shared by the analyses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import money_sum


def order_year() -> Column:
    return F.year("order_date").alias("year")


def line_items() -> Column:
    return F.count("*").alias("line_items")


def loss_lines() -> Column:
    return F.count_if(F.col("profit") < 0).alias("loss_lines")


def total_sales() -> Column:
    return money_sum("sales").alias("total_sales")


def total_profit() -> Column:
    return money_sum("profit").alias("total_profit")
