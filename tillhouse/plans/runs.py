"""Pipeline entry points for a scheduler. A failure in one layer stops all downstream layers."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.plans.audit import LoadResult, logged
from tillhouse.plans.batches import filter_completed_batches, assign_batch_numbers
from tillhouse.plans.bronze import append_batches, load_bronze
from tillhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from tillhouse.plans.silver import load_silver
from tillhouse.plans.staging import load_staging
from tillhouse.plans.warehouse import Warehouse
from tillhouse.star.views import publish_gold


def build_warehouse(
    spark: SparkSession,
    source: str,
    name: str,
    root: str | None = None,
    reset: bool = False,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> Warehouse:
    """Set up a warehouse, load the delivery at ``source`` and publish the gold views."""
    warehouse = Warehouse(spark, name, root, reset)
    warehouse.create_layer_tables()
    refresh_warehouse(warehouse, source, options)
    publish_gold(warehouse)
    return warehouse


def refresh_warehouse(
    warehouse: Warehouse, source: str, options: LoadOptions = DEFAULT_OPTIONS
) -> dict[str, LoadResult]:
    """Run the regular load of one delivery through staging, bronze and silver."""
    staging_result = load_staging(warehouse, source, options)
    return {
        "staging": staging_result,
        "bronze": load_bronze(warehouse, options),
        "silver": load_silver(warehouse, staging_result.batch_no, options),
    }


def backfill(
    warehouse: Warehouse,
    staged: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
    batches_per_load: int = 100,
) -> list[LoadResult]:
    """Load the pending staged batches into bronze, then load silver.

    A batch that arrives out of order is loaded under the next available batch number.

    Call again to resume after an interruption. Each append is atomic, and a load that was appended
    but not logged is only logged on retry, so no version is lost, duplicated or renumbered.
    A smaller ``batches_per_load`` loses less work on failure but scans the history more often.
    """
    staged, sources = assign_batch_numbers(warehouse, staged)
    pending_batches = sorted(
        sources.keys() - filter_completed_batches(warehouse, sources)
    )
    all_results = []
    for batch_nos in batched(pending_batches, batches_per_load):
        with logged(
            warehouse, "bronze", {batch: sources[batch] for batch in batch_nos}
        ) as results:
            batch_rows = staged.filter(F.col("batch_no").isin(*batch_nos))
            results += append_batches(warehouse, batch_rows, options)
        all_results += results
    load_silver(warehouse, options=options)
    return all_results
