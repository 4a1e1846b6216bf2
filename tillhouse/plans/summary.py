"""Summary table by order month and category, refreshed incrementally by month partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import scratch_scope, snapshot
from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE, money_sum
from tillhouse.functions.calendar import month_key
from tillhouse.plans.cleansing import is_valid, latest_versions, trim_text
from tillhouse.plans.warehouse import TableSpec, Warehouse

MONTHLY_SUMMARY = TableSpec(
    "gold",
    "monthly_summary",
    {
        "year": "int",
        "month": "int",
        "category": "string",
        "line_items": "bigint",
        "total_sales": MONEY_TOTAL_TYPE,
        "total_profit": MONEY_TOTAL_TYPE,
        "month_key": "int",
    },
    "month_key",
)

_SUMMARY_INPUT_COLUMNS = ("row_id", "order_date", "category", "sales", "profit")


def store_summary(warehouse: Warehouse, lines: DataFrame) -> None:
    """Aggregate the order lines and overwrite the entire summary table."""
    warehouse.table(MONTHLY_SUMMARY).replace(_summarise(lines))


@scratch_scope()
def refresh_summary(
    warehouse: Warehouse, lines: DataFrame, versions: DataFrame
) -> list[int]:
    """Apply newer versions to the summary of ``lines`` and return the overwritten month keys.

    Both the old and new months of a changed line are affected. These are recomputed rather than
    adjusted by deltas, so the refresh is idempotent. Call this before merging the versions into
    ``lines``, because the merge loses each line's previous month.
    """
    validated = versions.select(
        "bronze_id", *_SUMMARY_INPUT_COLUMNS, is_valid().alias("valid")
    )
    changes = snapshot(trim_text(latest_versions(validated)))
    lines = lines.select(*_SUMMARY_INPUT_COLUMNS)
    superseded = lines.join(changes, "row_id", "left_semi")
    upserts = changes.filter("valid").select(*_SUMMARY_INPUT_COLUMNS)

    months = superseded.unionByName(upserts).select(month_key("order_date")).distinct()
    affected_months = sorted(row[0] for row in months.collect())
    if affected_months:
        # Unlike the month key filter, a plain date predicate is pushed down to skip older files.
        year, month = divmod(affected_months[0], 100)
        recent_lines = lines.filter(
            F.col("order_date") >= F.expr(f"make_date({year}, {month}, 1)")
        )
        affected_lines = recent_lines.filter(
            month_key("order_date").isin(affected_months)
        )
        current_lines = affected_lines.join(changes, "row_id", "left_anti").unionByName(
            upserts
        )
        warehouse.table(MONTHLY_SUMMARY).replace(
            _summarise(current_lines), affected_months
        )
    return affected_months


def _summarise(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        F.year("order_date").alias("year"),
        F.month("order_date").alias("month"),
        month_key("order_date").alias("month_key"),
        "category",
    ).agg(
        F.count("*").alias("line_items"),
        money_sum("sales").alias("total_sales"),
        money_sum("profit").alias("total_profit"),
    )
