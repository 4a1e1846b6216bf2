"""Customer reports: rankings, segments, order frequency and lifetime value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import money_sum, ratio
from tillhouse.operators.metrics import share_of_total
from tillhouse.operators.ordering import assign_tiers
from tillhouse.reports.facts import Facts, roll_up
from tillhouse.star.model import CUSTOMER


def customer_type(order_count_column: str) -> Column:
    """Classify a customer as one-time or repeat based on their distinct order count."""
    return F.when(F.col(order_count_column) == 1, "One-Time Customer").otherwise(
        "Repeat Customer"
    )


def top_customers_by_sales(facts: Facts, limit: int = 10) -> DataFrame:
    """Return the top customers by sales, with their profit and order count."""
    output_columns = (
        *CUSTOMER.attributes,
        "total_sales",
        "total_profit",
        "total_orders",
    )
    customers = facts.by_customer_with_orders.select(*output_columns)
    return customers.orderBy(F.desc("total_sales"), *CUSTOMER.attributes).limit(limit)


def top_customers_by_profit(facts: Facts, limit: int = 10) -> DataFrame:
    """Return the top customers by profit, combining those with the same name and segment."""
    totals = roll_up(facts.by_customer, CUSTOMER.description, "total_profit")
    return totals.orderBy(F.desc("total_profit"), *CUSTOMER.description).limit(limit)


def segment_contribution(facts: Facts) -> DataFrame:
    """Return customer count, sales, profit and sales share per segment, highest sales first."""
    segments = facts.by_customer.groupBy("segment").agg(
        F.count_distinct("customer_id").alias("customer_count"),
        money_sum("total_sales").alias("total_sales"),
        money_sum("total_profit").alias("total_profit"),
    )
    shares = share_of_total(segments, "total_sales", "pct_of_total_sales")
    return shares.orderBy(F.desc("total_sales"), "segment")


def repeat_vs_one_time(facts: Facts) -> DataFrame:
    """Return customer count and sales for one-time and repeat customers."""
    return (
        _orders_and_sales(facts, "customer_id")
        .groupBy(customer_type("total_orders").alias("customer_type"))
        .agg(
            F.count("*").alias("customer_count"),
            money_sum("total_sales").alias("total_sales"),
        )
    )


def order_value_by_segment(facts: Facts) -> DataFrame:
    """Return the average order value per segment, highest first."""
    return (
        _orders_and_sales(facts, "segment")
        .withColumn(
            "avg_order_value",
            ratio("total_sales", "total_orders", precision=18, scale=2),
        )
        .orderBy(F.desc("avg_order_value"), "segment")
    )


def customer_value_quartiles(facts: Facts) -> DataFrame:
    """Return each customer's lifetime totals and quartile, ranked by descending sales."""
    lifetime_totals = facts.by_customer.select(
        *CUSTOMER.attributes,
        F.col("total_sales").alias("lifetime_sales"),
        F.col("total_profit").alias("lifetime_profit"),
    )
    order_by = [F.desc("lifetime_sales"), *CUSTOMER.attributes]
    return assign_tiers(lifetime_totals, order_by, "value_quartile")


def _orders_and_sales(facts: Facts, group_by: str) -> DataFrame:
    return facts.by_customer_order.groupBy(group_by).agg(
        F.count_distinct("order_number").alias("total_orders"),
        money_sum("total_sales").alias("total_sales"),
    )
