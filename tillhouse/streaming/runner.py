"""Helpers for reading file streams and starting streaming queries that write to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.execution import scratch_scope
from tillhouse.plans.warehouse import Warehouse
from tillhouse.schema import Schema, to_ddl


def watch_parquet(
    spark: SparkSession, folder: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a folder as a streaming DataFrame."""
    reader = spark.readStream.schema(to_ddl(schema))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its epoch id.

    If ``every`` is a trigger interval such as ``"5 minutes"``, the query runs until stopped.
    Otherwise it processes all available data and terminates. Aggregations emit only updated rows.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.queryName(f"{warehouse.name}_{name}")
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .outputMode("update")
        .foreachBatch(scratch_scope()(process_batch))
        .trigger(**trigger)
        .start()
    )
