"""Sales fact summaries shared by the reports, computed from silver or from a star schema.

Facts are aggregated by join key before any dimension is joined. The join then has one row per
member, so a hot key, such as a customer with a third of all order lines, does not skew it.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterable
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize, snapshot
from tillhouse.functions.arithmetic import money_sum
from tillhouse.functions.calendar import month_from_date_key, year_from_date_key
from tillhouse.operators.dimensions import Dimension, extract_all_members
from tillhouse.operators.joins import Lookup, broadcast_threshold, look_up
from tillhouse.star.build import StarSchema
from tillhouse.star.model import (
    CUSTOMER,
    DIMENSIONS,
    FACT_SALES,
    PRODUCT,
    fact_columns_sql,
)

_SUMMARIES = (
    "by_period",
    "by_discount",
    "by_product",
    "by_product_and_year",
    "by_customer_with_orders",
    "by_customer_order",
)


class Facts(ABC):
    """Weighted fact rows and their dimensions. Each row represents ``copies`` facts."""

    member_bytes: float = math.inf
    """Upper bound on the size in bytes of any dimension, and thus of its grouped counts."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def rows(self, join_dimension: Dimension | None = None) -> DataFrame:
        """Return fact rows, weighted to give correct totals once joined to ``join_dimension``."""

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's attributes, along with the join keys from ``link``."""

    @abstractmethod
    def link(self, dimension: Dimension) -> list[str]:
        """Return the join keys between ``rows`` and ``members``."""

    @cached_property
    def by_period(self) -> DataFrame:
        """Totals, shipping delay and losses per order month and ship mode."""
        loss_weight = F.when(F.col("is_loss_making"), F.col("copies")).otherwise(0)
        return (
            self.rows()
            .groupBy(
                year_from_date_key("order_date_key"),
                month_from_date_key("order_date_key"),
                "ship_mode",
            )
            .agg(
                *_totals(),
                F.sum(_weighted("shipping_delay_days")).alias("delay_days"),
                F.sum(loss_weight).alias("loss_lines"),
                money_sum(F.col("profit") * loss_weight).alias("total_loss"),
            )
        )

    @cached_property
    def by_discount(self) -> DataFrame:
        """Totals and summed line margins per discount."""
        margin_sum = F.sum(_weighted("profit_margin")).alias("margins")
        return self.rows().groupBy("discount").agg(*_totals(), margin_sum)

    @cached_property
    def by_product(self) -> DataFrame:
        """Totals per member of the product dimension."""
        return self._per_member(PRODUCT, _totals())

    @cached_property
    def by_product_and_year(self) -> DataFrame:
        """Totals per member of the product dimension and order year."""
        return self._per_member(
            PRODUCT, _totals(), year_from_date_key("order_date_key")
        )

    @cached_property
    def by_customer(self) -> DataFrame:
        """Totals per member of the customer dimension."""
        return self._per_member(CUSTOMER, _totals())

    @cached_property
    def by_customer_with_orders(self) -> DataFrame:
        """Same as ``by_customer`` plus a distinct order count, which requires a larger shuffle."""
        order_count = F.count_distinct("order_number").alias("total_orders")
        return self._per_member(CUSTOMER, [*_totals(), order_count])

    @cached_property
    def by_customer_order(self) -> DataFrame:
        """Line-level sales with customer, segment and order, for non-additive distinct counts."""
        join_keys = self.link(CUSTOMER)
        group_by = dict.fromkeys([*join_keys, "customer_id", "segment"])
        segments = (
            self.members(CUSTOMER).groupBy(*group_by).agg(F.count("*").alias("members"))
        )
        build_lookup = partial(
            Lookup, segments, join_keys, most_bytes=self.member_bytes
        )
        fact_df, lookup = run_concurrently(
            self.spark, [lambda: self.rows(CUSTOMER), build_lookup]
        )
        return look_up(fact_df, lookup, spread_by="sales_key", how="inner").select(
            "customer_id",
            "segment",
            "order_number",
            (_weighted("sales") * F.col("members")).alias("total_sales"),
        )

    def precompute(self) -> None:
        """Materialize all summaries so that subsequent reports do not rescan the facts."""

        def materialize_summary(name: str) -> None:
            setattr(self, name, materialize(getattr(self, name)))

        run_concurrently(
            self.spark, [partial(materialize_summary, name) for name in _SUMMARIES]
        )
        self.by_customer = self.by_customer_with_orders

    def _per_member(
        self, dimension: Dimension, aggregates: list[Column], *extra_group_by: Column
    ) -> DataFrame:
        join_keys = self.link(dimension)
        members = self.members(dimension)
        totals = (
            self.rows(dimension).groupBy(*join_keys, *extra_group_by).agg(*aggregates)
        )
        if self.member_bytes <= broadcast_threshold(self.spark):
            return F.broadcast(members).join(totals, join_keys)
        attribute_struct = F.struct(*dimension.description)
        return look_up(
            members, Lookup(totals, join_keys), spread_by=attribute_struct, how="inner"
        )


class StarFacts(Facts):
    """Facts backed by a built or persisted star schema, joined on surrogate keys."""

    def __init__(self, star: StarSchema) -> None:
        super().__init__(star.fact.sparkSession)
        self._star = star

    def rows(self, join_dimension: Dimension | None = None) -> DataFrame:
        return self._star.fact.withColumn("copies", F.lit(1))

    def members(self, dimension: Dimension) -> DataFrame:
        return self._star.members[dimension]

    def link(self, dimension: Dimension) -> list[str]:
        return [dimension.key]


class SilverFacts(Facts):
    """Facts equivalent to the gold views, computed from silver without building the star schema.

    In the fact view, a line fans out to one row per combination of members matching its natural
    keys. This class weights the line by that count instead, avoiding surrogate key generation and
    row explosion. Each report scans silver twice: once for all members and once for its totals.
    """

    def __init__(self, silver: DataFrame) -> None:
        super().__init__(silver.sparkSession)
        self._members, self.member_bytes = extract_all_members(silver, DIMENSIONS)
        surrogate_keys = {dimension.key for dimension in DIMENSIONS}
        self._rows = silver.selectExpr(
            *fact_columns_sql(
                name for name in FACT_SALES if name not in surrogate_keys
            ),
            *(name for dimension in DIMENSIONS for name in dimension.natural_key),
        )

    def rows(self, join_dimension: Dimension | None = None) -> DataFrame:
        other_dims = [dim for dim in DIMENSIONS if dim != join_dimension]
        weight = " * ".join(
            f"coalesce({_description_count_column(dim)}, 1)" for dim in other_dims
        )
        return self._with_counts(other_dims).withColumn("copies", F.expr(weight))

    def members(self, dimension: Dimension) -> DataFrame:
        return self._members[dimension]

    def link(self, dimension: Dimension) -> list[str]:
        return list(dimension.natural_key)

    def precompute(self) -> None:
        self._rows = snapshot(self._with_counts(DIMENSIONS))
        super().precompute()

    def _with_counts(self, dimensions: Iterable[Dimension]) -> DataFrame:
        """Add the member count for each natural key that has more than one dimension member."""
        missing = [
            dim
            for dim in dimensions
            if _description_count_column(dim) not in self._rows.columns
        ]
        lookups = run_concurrently(
            self.spark, [partial(self._conflicts, dim) for dim in missing]
        )
        return look_up(self._rows, *lookups, spread_by="sales_key")

    def _conflicts(self, dimension: Dimension) -> Lookup:
        count_column = _description_count_column(dimension)
        counts = self.members(dimension).groupBy(*dimension.natural_key).count()
        conflicts = counts.filter("count > 1").withColumnRenamed("count", count_column)
        return Lookup(
            conflicts, dimension.natural_key, dimension.nullable, self.member_bytes
        )


def roll_up(
    summary: DataFrame, group_by: Iterable[Column | str], *measures: str
) -> DataFrame:
    """Sum a summary's measures to a coarser grain, preserving their names and types."""
    dtypes = dict(summary.dtypes)
    sums = (F.sum(name).cast(dtypes[name]).alias(name) for name in measures)
    return summary.groupBy(*group_by).agg(*sums)


def _description_count_column(dimension: Dimension) -> str:
    return f"{dimension.name}_descriptions"


def _weighted(measure: str) -> Column:
    return F.expr(f"{measure} * copies")


def _totals() -> list[Column]:
    return [
        F.sum("copies").alias("line_items"),
        money_sum(_weighted("sales")).alias("total_sales"),
        money_sum(_weighted("profit")).alias("total_profit"),
    ]
