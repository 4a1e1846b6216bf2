"""Customer cohort retention, value quartile migration and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analysis.measures import order_year, total_sales
from tillhouse.execution import materialize
from tillhouse.functions.arithmetic import money_sum, percent
from tillhouse.functions.calendar import month_index
from tillhouse.functions.text import fold_ascii_case
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.operators.ordering import assign_tiers
from tillhouse.operators.series import pair_periods
from tillhouse.star.model import LOCATION


def cohort_retention(lines_df: DataFrame) -> DataFrame:
    """Compute quarterly customer retention, with cohorts defined by first-order quarter.

    Lines are pre-aggregated by customer and quarter, so each window partition holds at most one
    row per quarter.
    """
    quarter = F.trunc("order_date", "quarter").alias("quarter")
    cohort_age_months = month_index("quarter") - month_index("cohort_start")
    activity_df = (
        lines_df.groupBy("customer_id", quarter)
        .agg(F.sum("sales").alias("sales"))
        .withColumn(
            "cohort_start", F.min("quarter").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_start", (cohort_age_months / 3).cast("int").alias("quarters_since")
        )
        .agg(F.count("*").alias("active_customers"), total_sales())
    )
    cohort_window = Window.partitionBy("cohort_start").orderBy("quarters_since")
    return activity_df.withColumn(
        "cohort_size", F.first("active_customers").over(cohort_window)
    ).select(
        "cohort_start",
        "quarters_since",
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size").alias("retention_pct"),
        "total_sales",
    )


def quartile_migration(lines_df: DataFrame) -> DataFrame:
    """Summarize year-over-year customer transitions between sales quartiles.

    Quartile 0 represents a year with no orders, so new customers move from quartile 0 and churned
    customers move to it.
    """
    yearly_sales_df = lines_df.groupBy(order_year(), "customer_id").agg(total_sales())
    sort_cols = [F.desc("total_sales"), "customer_id"]
    quartiles_df = assign_tiers(yearly_sales_df, sort_cols, "quartile", within=["year"])
    return (
        pair_periods(quartiles_df, ["customer_id"], "year")
        .groupBy(
            "year",
            F.col("prior_quartile").cast("int").alias("from_quartile"),
            F.col("quartile").cast("int").alias("to_quartile"),
        )
        .agg(
            F.count("*").alias("customer_count"),
            money_sum("prior_total_sales").alias("prior_year_sales"),
            money_sum("total_sales").alias("total_sales"),
        )
    )


def identity_groups(lines_df: DataFrame) -> DataFrame:
    """Group customer IDs that are linked, directly or transitively, by a shared name and address.

    Each ID is linked only to the smallest ID with the same name and address. This avoids pairwise
    edges, so a common name produces no more edges than it has IDs.
    """
    identity_key = F.struct(
        fold_ascii_case("customer_name").alias("name"), *LOCATION.natural_key
    )
    identities_df = materialize(
        lines_df.filter("customer_name <> '' AND postal_code IS NOT NULL")
        .select("customer_id", identity_key.alias("identity"))
        .distinct()
    )
    shared_identities_df = (
        identities_df.groupBy("identity")
        .agg(F.min("customer_id").alias("first_id"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    edges_df = look_up(
        identities_df,
        Lookup(shared_identities_df, ["identity"]),
        spread_by="customer_id",
        how="inner",
    )
    components_df = connected_components(edges_df, "customer_id", "first_id")

    customers_df = materialize(
        lines_df.groupBy("customer_id")
        .agg(total_sales())
        .join(
            components_df.withColumnRenamed("node", "customer_id"),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            F.coalesce("root", "customer_id").alias("group_id"),
            "total_sales",
        )
    )
    group_totals_df = customers_df.groupBy("group_id").agg(
        F.count("*").alias("group_size"), money_sum("total_sales").alias("group_sales")
    )
    enriched_df = look_up(
        customers_df, Lookup(group_totals_df, ["group_id"]), spread_by="customer_id"
    )
    return enriched_df.drop("total_sales")
