"""Daily streaming aggregations. State holds one entry per day and group, not per line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analysis.measures import (
    line_items,
    loss_lines,
    total_profit,
    total_sales,
)
from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum, percent
from tillhouse.operators.rules import violation_counts
from tillhouse.plans.cleansing import build_silver_rules
from tillhouse.plans.warehouse import TableSpec, Warehouse
from tillhouse.sources.merge import upsert
from tillhouse.streaming.runner import start

DAILY_SALES = TableSpec(
    "gold",
    "daily_sales",
    {
        "order_date": "date",
        "region": "string",
        "category": "string",
        "line_items": "bigint",
        "total_sales": MONEY_TOTAL_TYPE,
        "total_profit": MONEY_TOTAL_TYPE,
        "loss_lines": "bigint",
        "total_loss": MONEY_TOTAL_TYPE,
    },
)

RULE_VIOLATIONS = TableSpec(
    "audit",
    "rule_violations",
    {
        "load_day": "date",
        "rule_name": "string",
        "versions": "bigint",
        "violations": "bigint",
        "violation_pct": "decimal(9,2)",
    },
)


def daily_sales(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain sales, profit and loss totals by order date, region and category."""
    key_columns = ["order_date", "region", "category"]
    totals_df = lines.groupBy(key_columns).agg(
        line_items(),
        total_sales(),
        total_profit(),
        loss_lines(),
        money_sum(F.least("profit", F.lit(0))).alias("total_loss"),
    )
    return _start_upsert_stream(warehouse, DAILY_SALES, totals_df, key_columns, every)


def rule_monitor(
    warehouse: Warehouse, versions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track each silver rule's violation rate across incoming versions, by load day."""
    rules = build_silver_rules()
    rates_df = (
        versions.groupBy(F.to_date("bronze_load_date").alias("load_day"))
        .agg(F.count("*").alias("versions"), *violation_counts(rules))
        .unpivot(
            ["load_day", "versions"],
            [rule.name for rule in rules],
            "rule_name",
            "violations",
        )
        .withColumn("violation_pct", percent("violations", "versions"))
    )
    return _start_upsert_stream(
        warehouse, RULE_VIOLATIONS, rates_df, ["load_day", "rule_name"], every
    )


def _start_upsert_stream(
    warehouse: Warehouse,
    spec: TableSpec,
    totals_df: DataFrame,
    key_columns: list[str],
    every: str | None,
) -> StreamingQuery:
    """Upsert updated totals. They are cumulative, not deltas, so retries are idempotent."""
    table = warehouse.table(spec)
    return start(
        warehouse,
        spec.name,
        totals_df,
        lambda batch_df, _: upsert(table, batch_df, key_columns),
        every,
    )
