"""Incrementally maintain customer lifetime value from bronze versions.

A correction must reverse its line's previous contribution, possibly for another customer or order.
Each new latest version is therefore written to a ledger, along with a reversal of its predecessor.
The ledger is a table rather than streaming state: it grows with the number of lines, and a single
customer's entries would not fit in one state store value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.execution import snapshot
from tillhouse.functions.arithmetic import MONEY_TOTAL_TYPE
from tillhouse.operators.joins import filter_by_keys
from tillhouse.plans.cleansing import is_valid, latest_versions
from tillhouse.plans.warehouse import TableSpec, Warehouse
from tillhouse.reports.customers import customer_type
from tillhouse.schema import ORDER_LINE
from tillhouse.sources.compaction import COMPACTION_INTERVAL, compact_old_partitions
from tillhouse.streaming.runner import start

LEDGER = TableSpec(
    "gold",
    "customer_ledger",
    {
        "row_id": "bigint",
        "bronze_id": "bigint",
        "customer_id": "string",
        "order_id": "string",
        "sales": ORDER_LINE["sales"],
        "profit": ORDER_LINE["profit"],
        "sign": "int",
        "epoch": "bigint",
    },
    "epoch",
)
"""``sign`` is 1 for a valid version, 0 for an invalid one and -1 for a reversal."""

_MEASURES = {
    "line_items": "bigint",
    "total_orders": "bigint",
    "lifetime_sales": MONEY_TOTAL_TYPE,
    "lifetime_profit": MONEY_TOTAL_TYPE,
}

TOTALS = TableSpec(
    "gold",
    "customer_value",
    {"customer_id": "string", **_MEASURES, "epoch": "bigint", "bucket": "int"},
    partition_by="bucket",
    sort_by="customer_id",
)
"""``epoch`` is the last micro-batch that updated the row. Rows whose totals reach 0 are kept."""


def track_customer_value(
    warehouse: Warehouse,
    versions: DataFrame,
    every: str | None = None,
    fold_every: int = COMPACTION_INTERVAL,
    num_buckets: int = 32,
) -> StreamingQuery:
    """Maintain customer totals from versions that may arrive out of order.

    Customers are hash-partitioned into buckets, and a micro-batch rewrites only the affected ones.
    Size ``num_buckets`` for future growth: it cannot change once totals have been written.
    """
    ledger_table = warehouse.table(LEDGER)
    totals_table = warehouse.table(TOTALS)
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(num_buckets))

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        if not totals_table.read().filter(F.col("epoch") == epoch).isEmpty():
            return
        history_df = ledger_table.read().filter(F.col("epoch") < epoch).drop("epoch")
        draft = ledger_table.draft(
            _build_ledger_entries(batch_df, history_df).withColumn(
                "epoch", F.lit(epoch)
            ),
            [epoch],
        )
        draft.publish()
        deltas_df = _compute_customer_deltas(draft.read(), history_df)
        deltas_df = snapshot(
            deltas_df.withColumns({"epoch": F.lit(epoch), "bucket": bucket})
        )
        affected_buckets = [
            row.bucket for row in deltas_df.select("bucket").distinct().collect()
        ]
        totals_table.replace(
            _apply_deltas(
                totals_table.read().filter(F.col("bucket").isin(affected_buckets)),
                deltas_df,
            ),
            affected_buckets,
        )
        compact_old_partitions(
            ledger_table, ["row_id"], fold_every, _unreversed_entries
        )

    return start(warehouse, "customer_value", versions, process_batch, every)


def current_customer_value(warehouse: Warehouse) -> DataFrame:
    """Return the totals and repeat status of each customer with at least one line item."""
    customers_df = (
        warehouse.table(TOTALS).read().filter("line_items > 0").drop("epoch", "bucket")
    )
    return customers_df.withColumn("customer_type", customer_type("total_orders"))


def _build_ledger_entries(batch_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return each line's new latest version, plus a reversal of any valid version it supersedes."""
    entries_df = batch_df.select(
        "row_id",
        "bronze_id",
        F.trim("customer_id").alias("customer_id"),
        F.trim("order_id").alias("order_id"),
        "sales",
        "profit",
        is_valid().cast("int").alias("sign"),
    )
    incoming_df = snapshot(latest_versions(entries_df))
    matched_history_df = filter_by_keys(
        history_df.filter("sign >= 0"), incoming_df, ["row_id"], spread_by="bronze_id"
    )
    current_df = latest_versions(matched_history_df)
    reversals_df = current_df.withColumn("sign", -F.col("sign"))
    return (
        incoming_df.select("row_id", F.struct("*").alias("new"))
        .join(
            reversals_df.select("row_id", F.struct("*").alias("old")), "row_id", "left"
        )
        .filter("old IS NULL OR new.bronze_id > old.bronze_id")
        .selectExpr("inline(IF(old.sign = -1, array(new, old), array(new)))")
    )


def _compute_customer_deltas(entries_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Aggregate entries into per-customer deltas. An order counts while it has any lines."""
    order_key = ["customer_id", "order_id"]
    nonzero_entries_df = entries_df.filter("sign <> 0")
    order_deltas_df = nonzero_entries_df.groupBy(order_key).agg(
        F.sum("sign").alias("lines"),
        F.expr("sum(sign * sales) AS sales"),
        F.expr("sum(sign * profit) AS profit"),
    )
    matched_history_df = filter_by_keys(
        history_df, nonzero_entries_df, order_key, spread_by="row_id"
    )
    prior_counts_df = matched_history_df.groupBy(order_key).agg(
        F.sum("sign").alias("had")
    )
    return (
        order_deltas_df.join(prior_counts_df, order_key, "left")
        .fillna({"had": 0})
        .groupBy("customer_id")
        .agg(
            F.sum("lines").alias("line_items"),
            F.expr("sum(int(had + lines > 0) - int(had > 0)) AS total_orders"),
            F.sum("sales").alias("lifetime_sales"),
            F.sum("profit").alias("lifetime_profit"),
        )
    )


def _apply_deltas(totals_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in _MEASURES)
    grouped = totals_df.unionByName(deltas_df).groupBy("bucket", "customer_id")
    return grouped.agg(*sum_exprs, F.max("epoch").alias("epoch"))


def _unreversed_entries(entries_df: DataFrame) -> DataFrame:
    """Drop each reversal together with the entry it reverses, and return the remaining entries."""
    grouped = entries_df.groupBy(
        *(name for name in entries_df.columns if name != "sign")
    )
    return grouped.agg(F.expr("IF(count(*) = 1, max(sign), NULL) AS sign")).dropna(
        subset="sign"
    )
