"""Staging layer: the latest delivery as raw strings. Invalid values never fail this load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, scratch_scope
from tillhouse.plans.audit import LoadResult, logged
from tillhouse.plans.batches import assign_batch_number
from tillhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from tillhouse.plans.warehouse import STAGING, TableSpec, Warehouse
from tillhouse.schema import ORDER_COLUMNS
from tillhouse.sources.csv_files import read_lines, read_records

MALFORMED_LINES = TableSpec(
    "staging",
    "malformed_lines",
    {
        "file": "string",
        "line_no": "bigint",
        "reason": "string",
        "field_count": "int",
        "line_text": "string",
        "batch_no": "int",
    },
    "batch_no",
)
"""Quarantine table for CSV lines that cannot be parsed into the order columns."""


def load_staging(
    warehouse: Warehouse, source: str, options: LoadOptions = DEFAULT_OPTIONS
) -> LoadResult:
    """Overwrite staging with the CSV file or folder ``source`` as a new batch, and log the load."""
    batch_no = assign_batch_number(warehouse, source)
    with logged(warehouse, "staging", {batch_no: source}) as results:
        raw_lines = read_lines(warehouse.spark.read, source, options.line_end)
        results.append(stage_lines(warehouse, raw_lines, batch_no))
    return results[0]


@scratch_scope()
def stage_lines(
    warehouse: Warehouse, raw_lines: DataFrame, batch_no: int
) -> LoadResult:
    """Overwrite staging with well-formed lines and the batch's quarantine with malformed ones."""
    records = read_records(raw_lines, ORDER_COLUMNS).withColumn(
        "batch_no", F.lit(batch_no)
    )
    is_malformed = F.col("reason").isNotNull()
    staging_draft, quarantine_draft, (n_read, n_rejected) = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.table(STAGING).draft(records.filter(~is_malformed)),
            lambda: warehouse.table(MALFORMED_LINES).draft(
                records.filter(is_malformed), [batch_no]
            ),
            lambda: records.agg(F.count("*"), F.count_if(is_malformed)).first(),
        ],
    )
    quarantine_draft.publish()
    staging_draft.publish()
    return LoadResult(batch_no, n_read, n_read - n_rejected, n_rejected)
