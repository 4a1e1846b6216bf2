"""Build the star schema from silver order lines."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.functions.arithmetic import money_sum
from tillhouse.functions.calendar import date_attributes_sql
from tillhouse.operators.dimensions import Dimension, build_dimension, key_lookup
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.star.model import DIMENSIONS, fact_columns_sql

Members = Mapping[Dimension, DataFrame]
"""The members of the customer, product and location dimensions, with their surrogate keys."""


@dataclass(frozen=True)
class StarSchema:
    """A fact table and the dimensions that its foreign keys reference."""

    fact: DataFrame
    members: Members
    dates: DataFrame

    def join(self, *attributes: str) -> DataFrame:
        """Join the given dimension attributes to the fact. Date attributes use the order date."""
        tables = {dimension.key: members for dimension, members in self.members.items()}
        tables["order_date_key"] = self.dates.withColumnRenamed(
            "date_key", "order_date_key"
        )
        jobs = [
            partial(Lookup, table.select(key, *selected_columns), [key])
            for key, table in tables.items()
            if (
                selected_columns := [
                    name for name in attributes if name in table.columns
                ]
            )
        ]
        lookups = run_concurrently(self.fact.sparkSession, jobs)
        return look_up(self.fact, *lookups, spread_by="sales_key", how="inner")


def build_star(silver: DataFrame, line_grain: bool = False) -> StarSchema:
    """Build the star schema from enriched lines. Keys are valid only for this silver snapshot.

    By default, dimensions are joined on the natural key, as in the gold views, so a customer,
    product or location with two descriptions duplicates its lines and inflates every total. With
    ``line_grain``, the join also uses the descriptive attributes, so the totals match silver.
    """
    jobs = [partial(build_dimension, silver, dimension) for dimension in DIMENSIONS]
    members = dict(zip(DIMENSIONS, run_concurrently(silver.sparkSession, jobs)))
    fact = add_surrogate_keys(
        silver, build_key_lookups(members, line_grain)
    ).selectExpr(*fact_columns_sql())
    return StarSchema(fact, members, dim_date(silver))


def build_key_lookups(members: Members, by_description: bool = False) -> list[Lookup]:
    """Build the surrogate key lookups for several dimensions concurrently."""
    spark = next(iter(members.values())).sparkSession
    jobs = [partial(key_lookup, df, dim, by_description) for dim, df in members.items()]
    return run_concurrently(spark, jobs)


def add_surrogate_keys(lines: DataFrame, lookups: Sequence[Lookup]) -> DataFrame:
    """Add surrogate keys to order lines. Unmatched lines are kept with a null key."""
    return look_up(lines, *lookups, spread_by="row_id")


def dim_date(
    lines: DataFrame, date_columns: Sequence[str] = ("order_date",)
) -> DataFrame:
    """Build a date dimension from the distinct dates in the given columns."""
    dates = lines.select(
        F.explode(F.array(*date_columns)).alias("full_date")
    ).distinct()
    return dates.selectExpr(*date_attributes_sql("full_date"))


def dim_calendar(lines: DataFrame) -> DataFrame:
    """Build a date dimension with every day from the earliest to the latest order or ship date."""
    date_range = lines.agg(
        F.min(F.least("order_date", "ship_date")).alias("first_day"),
        F.max(F.greatest("order_date", "ship_date")).alias("last_day"),
    )
    dates = date_range.select(
        F.explode(F.sequence("first_day", "last_day")).alias("full_date")
    )
    return dates.selectExpr(*date_attributes_sql("full_date"))


def fact_orders(lines: DataFrame) -> DataFrame:
    """Aggregate lines to order grain, flagging orders with conflicting customers or order dates.

    The customer is taken from the order's first line. Every aggregate has a fixed-size buffer, so
    orders of any size can be partially aggregated map-side.
    """
    orders = lines.groupBy(F.col("order_id").alias("order_number")).agg(
        F.min_by("customer_id", "row_id").alias("first_customer"),
        (F.min("customer_id") != F.max("customer_id")).alias("customers_differ"),
        F.min("order_date").alias("first_day"),
        F.max("order_date").alias("last_day"),
        F.max("ship_date").alias("last_ship_date"),
        F.count("*").alias("line_items"),
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").alias("total_quantity"),
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
    )
    return orders.selectExpr(
        "order_number",
        "first_customer AS customer_id",
        "first_day AS order_date",
        "last_ship_date",
        "datediff(last_ship_date, first_day) AS days_to_complete",
        "line_items",
        "products",
        "total_quantity",
        "total_sales",
        "total_profit",
        "total_profit < 0 AS is_loss_making",
        "customers_differ OR first_day <> last_day AS has_conflict",
    )
