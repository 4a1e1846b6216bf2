"""Generate and publish all reports in a single run."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.plans.warehouse import TableSpec, Warehouse
from tillhouse.reports import customers, profitability, trends
from tillhouse.reports.facts import Facts
from tillhouse.sources.tables import Draft, Table, publish_atomically

REPORTS: dict[str, Callable[[Facts], DataFrame]] = {
    report.__name__: report
    for report in (
        profitability.margin_by_subcategory,
        profitability.sales_by_category,
        profitability.top_loss_products,
        profitability.top_profit_products,
        profitability.margin_by_discount_band,
        profitability.profit_by_ship_mode,
        profitability.loss_share,
        customers.top_customers_by_sales,
        customers.top_customers_by_profit,
        customers.segment_contribution,
        customers.repeat_vs_one_time,
        customers.order_value_by_segment,
        customers.customer_value_quartiles,
        trends.monthly_trend,
        trends.monthly_sales,
        trends.yoy_growth,
        trends.seasonality,
        trends.ship_mode_by_year,
        trends.category_by_year,
    )
}


def save_reports(warehouse: Warehouse, facts: Facts) -> dict[str, Table]:
    """Write each report to the gold table ``report_<name>``, overwriting any previous version.

    The reports share precomputed summaries and are published atomically, so they always reflect
    the same snapshot of the facts.
    """
    facts.precompute()

    def stage_report(name: str) -> Draft:
        df = REPORTS[name](facts)
        return warehouse.table(
            TableSpec("gold", f"report_{name}", dict(df.dtypes))
        ).draft(df)

    writes = run_concurrently(
        warehouse.spark, [partial(stage_report, name) for name in REPORTS]
    )
    publish_atomically(writes)
    return {name: write.table for name, write in zip(REPORTS, writes)}


def control_totals(tables: dict[str, Table]) -> DataFrame:
    """Return each saved report's row count and the sum of its sales column, if it has one."""

    def summarize(name: str, table: Table) -> DataFrame:
        sales_cols = [
            col for col in ("total_sales", "lifetime_sales") if col in table.schema
        ]
        return table.read().agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.sum(sales_cols[0] if sales_cols else F.lit(None))
            .cast("decimal(38,4)")
            .alias("sales_sum"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarize(name, table) for name, table in tables.items()),
    )
