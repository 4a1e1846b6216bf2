"""Streaming loads for the bronze, silver and fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.execution import snapshot
from tillhouse.operators.joins import Lookup, look_up, filter_by_keys
from tillhouse.plans.audit import get_completed_batches, logged
from tillhouse.plans.batches import assign_batch_number
from tillhouse.plans.bronze import FILE_SORT_COLUMNS, load_bronze
from tillhouse.plans.cleansing import enrich_sales, latest_versions
from tillhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from tillhouse.plans.silver import load_silver, merge_latest
from tillhouse.plans.staging import stage_lines
from tillhouse.plans.warehouse import BRONZE, SILVER, TableSpec, Warehouse
from tillhouse.schema import ENRICHED_LINE
from tillhouse.sources.compaction import COMPACTION_INTERVAL, compact_old_partitions
from tillhouse.sources.csv_files import read_lines
from tillhouse.star.build import Members, build_key_lookups, add_surrogate_keys
from tillhouse.star.model import DIMENSIONS, FACT_SALES, fact_columns_sql
from tillhouse.streaming.runner import start

APPLIED_VERSIONS = TableSpec(
    "silver",
    "applied_versions",
    {"row_id": "bigint", "bronze_id": "bigint", "epoch": "bigint"},
    "epoch",
)
"""The versions each micro-batch applied to silver, including those that deleted a line."""

STREAMED_FACT = TableSpec(
    "gold",
    "streamed_fact_sales",
    {**FACT_SALES, "has_unknown_member": "boolean", "epoch": "bigint"},
    "epoch",
)


def csv_to_bronze(
    warehouse: Warehouse,
    folder: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    every: str | None = None,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Stream CSV files from a folder into bronze, with one load batch per micro-batch.

    Rows are deduplicated against the bronze table rather than streaming state, so duplicates are
    detected however late they arrive. With the ``incremental`` option, each load updates silver.
    """

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        source = f"stream {query_id}, micro-batch {epoch}"
        if get_completed_batches(warehouse).filter(F.col("source") == source).isEmpty():
            batch_no = assign_batch_number(warehouse, source)
            with logged(warehouse, "staging", {batch_no: source}) as results:
                results.append(stage_lines(warehouse, batch_df, batch_no))
            load_bronze(warehouse, options)
        if options.incremental:
            load_silver(warehouse, options=options)
        compact_old_partitions(warehouse.table(BRONZE), FILE_SORT_COLUMNS, fold_every)

    stream_df = read_lines(warehouse.spark.readStream, folder, options.line_end)
    return start(warehouse, "csv_to_bronze", stream_df, process_batch, every)


def versions_to_silver(
    warehouse: Warehouse,
    versions: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
    every: str | None = None,
    fold_every: int = COMPACTION_INTERVAL,
) -> StreamingQuery:
    """Merge bronze versions into silver, handling out-of-order arrival.

    A version is skipped if a newer one was already applied for its line. Applied ids are tracked in
    a separate table, since silver keeps no record of lines deleted by an invalid version.
    """
    applied_table = warehouse.table(APPLIED_VERSIONS)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        incoming_df = snapshot(latest_versions(batch_df))
        latest_applied_df = _latest_applied_ids(
            filter_by_keys(
                applied_table.read(), incoming_df, ["row_id"], spread_by="bronze_id"
            )
        )
        latest_applied_df = latest_applied_df.withColumnRenamed(
            "bronze_id", "applied_id"
        )
        # An equal id means this micro-batch is being retried, so reapply it to complete the merge.
        apply_condition = "applied_id IS NULL OR bronze_id >= applied_id"
        matched_df = incoming_df.select("row_id", "bronze_id").join(
            latest_applied_df.hint("merge"), "row_id"
        )
        stale_lookup = Lookup(
            matched_df.filter(f"({apply_condition}) IS NOT TRUE").select("row_id"),
            ["row_id"],
        )
        updates_df = look_up(
            incoming_df, stale_lookup, spread_by="bronze_id", how="left_anti"
        )
        applied_table.replace(updates_df.withColumn("epoch", F.lit(epoch)), [epoch])
        merge_latest(warehouse, updates_df, options)
        compact_old_partitions(
            applied_table, ["row_id"], fold_every, _latest_applied_ids
        )

    return start(warehouse, "versions_to_silver", versions, process_batch, every)


def read_streamed_silver(warehouse: Warehouse) -> DataFrame:
    """Read the silver lines with the ``bronze_id`` last applied by ``versions_to_silver``."""
    latest_applied_df = _latest_applied_ids(warehouse.table(APPLIED_VERSIONS).read())
    return (
        warehouse.table(SILVER)
        .read()
        .select(*ENRICHED_LINE)
        .join(latest_applied_df, "row_id", "left")
    )


def lines_to_fact(
    warehouse: Warehouse,
    lines: DataFrame,
    dimensions: Members,
    every: str | None = None,
) -> StreamingQuery:
    """Write one fact row per incoming line, with surrogate keys from static dimensions.

    If a natural key matches several members, the latest (highest surrogate key) is used. Lines
    with an unknown member are kept and flagged.
    """
    latest_members = {
        dim: members_df.groupBy(*dim.natural_key).agg(F.max(dim.key).alias(dim.key))
        for dim, members_df in dimensions.items()
    }
    lookups = build_key_lookups(latest_members)
    unknown_member_sql = " OR ".join(
        f"{dimension.key} IS NULL" for dimension in DIMENSIONS
    )
    fact_table = warehouse.table(STREAMED_FACT)

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        fact_df = add_surrogate_keys(enrich_sales(batch_df), lookups).selectExpr(
            *fact_columns_sql(),
            f"{unknown_member_sql} AS has_unknown_member",
            f"{epoch} AS epoch",
        )
        fact_table.replace(fact_df, [epoch])
        compact_old_partitions(fact_table, ["order_date_key", "sales_key"])

    return start(warehouse, "lines_to_fact", lines, process_batch, every)


def _latest_applied_ids(applied_df: DataFrame) -> DataFrame:
    return applied_df.groupBy("row_id").agg(F.max("bronze_id").alias("bronze_id"))
