"""Layer loads as named queries. Each runs on a scratch warehouse and returns the stored result."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.datasets import ORDER_HISTORY, ORDER_LINES, STAGED_ORDERS
from tillhouse.plans import bronze, replay, runs, silver, summary
from tillhouse.plans.audit import LOAD_LOG, SUCCEEDED, logged
from tillhouse.plans.batches import assign_batch_numbers
from tillhouse.plans.options import LoadOptions
from tillhouse.plans.warehouse import BRONZE, SILVER, Warehouse, scratch_warehouse
from tillhouse.schema import ENRICHED_LINE, ORDER_COLUMNS
from tillhouse.sources.merge import with_actions


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged batches and return the typed, deduplicated versions appended to bronze."""
    with scratch_warehouse(spark) as warehouse:
        return _appended_versions(
            _load_onto_history(warehouse, data_dir, LoadOptions())
        )


def load_bronze_with_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze with ``keep_reverts`` and return the appended versions, with reverts flagged."""
    with scratch_warehouse(spark) as warehouse:
        history = _load_onto_history(
            warehouse, data_dir, LoadOptions(keep_reverts=True)
        )
    return bronze.mark_reverts(_appended_versions(history), history)


def load_bronze_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in strict mode and return each batch's outcome and the running bronze row count."""
    with scratch_warehouse(spark) as warehouse:
        history = _load_onto_history(warehouse, data_dir, LoadOptions(strict=True))
        load_log = warehouse.table(LOAD_LOG).read()
    base_count = history.filter("batch_no IS NULL").count()
    return load_log.select(
        "batch_no",
        F.when(F.col("status") == SUCCEEDED, "loaded")
        .otherwise("failed")
        .alias("status"),
        F.col("rows_read").alias("staged_rows"),
        F.col("rows_rejected").alias("bad_rows"),
        F.col("rows_written").alias("appended_rows"),
        (F.sum("rows_written").over(Window.orderBy("batch_no")) + base_count).alias(
            "bronze_rows"
        ),
    )


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver rebuilt from the history: latest versions, validated, trimmed and enriched."""
    with scratch_warehouse(spark) as warehouse:
        with logged(warehouse, "silver") as results:
            results.append(
                silver.rebuild_silver(warehouse, ORDER_HISTORY.read(spark, data_dir))
            )
        return warehouse.table(SILVER).read().select(*ENRICHED_LINE)


def load_silver_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver after incrementally loading the versions added by the staged batches."""
    with scratch_warehouse(spark) as warehouse:
        bronze.import_history(warehouse, ORDER_HISTORY.read(spark, data_dir))
        silver.load_silver(warehouse)
        runs.backfill(
            warehouse,
            STAGED_ORDERS.read(spark, data_dir),
            LoadOptions(incremental=True),
        )
        return warehouse.table(SILVER).read().select(*ENRICHED_LINE)


def merge_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the history into the existing order lines and return each row with its merge action."""
    with scratch_warehouse(spark) as warehouse:
        silver.import_silver(warehouse, ORDER_LINES.read(spark, data_dir))
        load_ts = F.col("dwh_create_date")
        watermark = (
            warehouse.table(SILVER).read().agg(F.max(load_ts).cast("string")).first()[0]
        )
        actions = silver.merge_silver(warehouse, ORDER_HISTORY.read(spark, data_dir))
        merged = warehouse.table(SILVER).read()
    was_written = load_ts > F.lit(watermark).cast("timestamp_ntz")
    return with_actions(merged, actions, ["row_id"], was_written).select(
        *ORDER_COLUMNS, "action"
    )


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the monthly summary from the history and return it with changed groups flagged."""
    lines = ORDER_LINES.read(spark, data_dir)
    with scratch_warehouse(spark) as warehouse:
        table = warehouse.table(summary.MONTHLY_SUMMARY)
        summary.store_summary(warehouse, lines)
        before = table.read().withColumn("changed", F.lit(False))
        summary.refresh_summary(warehouse, lines, ORDER_HISTORY.read(spark, data_dir))
        after = table.read()
    return (
        after.join(before, after.columns, "left")
        .fillna({"changed": True})
        .drop("month_key")
    )


def resume_interrupted_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a backfill that is interrupted halfway and resumed, and return bronze.

    The interruption is the worst case: a batch is in bronze but not yet logged as completed.
    ``in_silver`` flags the versions present in the rebuilt silver table.
    """
    staged = STAGED_ORDERS.read(spark, data_dir)
    batch_no = F.col("batch_no")
    interrupted_batch = staged.agg(F.percentile_approx(batch_no, 0.5)).first()[0]
    with scratch_warehouse(spark) as warehouse:
        bronze.load_batches(warehouse, staged.filter(batch_no < interrupted_batch))
        unlogged, _ = assign_batch_numbers(
            warehouse, staged.filter(batch_no == interrupted_batch)
        )
        bronze.append_batches(warehouse, unlogged)

        reopened_warehouse = Warehouse(spark, warehouse.name, warehouse.root)
        runs.backfill(reopened_warehouse, staged)
        history = reopened_warehouse.table(BRONZE).read()
        lines = reopened_warehouse.table(SILVER).read()

    current_ids = (
        history.groupBy("row_id")
        .agg(F.max("bronze_id").alias("bronze_id"))
        .join(lines.select("row_id"), "row_id")
        .select("bronze_id", F.lit(True).alias("in_silver"))
    )
    versions = history.select("bronze_id", "batch_no", "row_id", "sales", "profit")
    return versions.join(current_ids, "bronze_id", "left").fillna({"in_silver": False})


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the staged batches' quarantined rows with common repairs and return the outcomes."""
    with scratch_warehouse(spark) as warehouse:
        _load_onto_history(warehouse, data_dir, LoadOptions())
        replayed = replay.replay_quarantine(warehouse, replay.COMMON_REPAIRS)
    repaired_columns = ("row_id", "postal_code", "sales", "profit")
    return replayed.select(
        "batch_no", *repaired_columns, "bad_columns", "outcome", "bronze_id"
    )


def _load_onto_history(
    warehouse: Warehouse, data_dir: str, options: LoadOptions
) -> DataFrame:
    bronze.import_history(warehouse, ORDER_HISTORY.read(warehouse.spark, data_dir))
    bronze.load_batches(
        warehouse, STAGED_ORDERS.read(warehouse.spark, data_dir), options
    )
    return warehouse.table(BRONZE).read()


def _appended_versions(history: DataFrame) -> DataFrame:
    return history.filter("batch_no IS NOT NULL").select(
        "bronze_id", "batch_no", *ORDER_COLUMNS
    )
