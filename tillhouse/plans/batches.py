"""Batch registry. Each number is permanently assigned to one source before any data is written.

Quarantine tables, bronze rows and the load log are all keyed by batch number, so a number must
never be reused for, or attributed to, a different batch.
"""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.plans.audit import append_records, get_completed_batches
from tillhouse.plans.warehouse import TableSpec, Warehouse
from tillhouse.schema import ORDER_COLUMNS
from tillhouse.sources.compaction import checksum

BATCHES = TableSpec(
    "audit",
    "batches",
    {"batch_no": "int", "source": "string", "entry_no": "int"},
    "entry_no",
)


def assign_batch_number(warehouse: Warehouse, source: str) -> int:
    """Assign a new batch number, or reuse the last one when retrying that incomplete batch."""
    last_batch = warehouse.table(BATCHES).read().orderBy(F.desc("batch_no")).first()
    if (
        last_batch
        and last_batch.source == source
        and not filter_completed_batches(warehouse, {last_batch.batch_no: source})
    ):
        return last_batch.batch_no
    batch_no = last_batch.batch_no + 1 if last_batch else 1
    _register_batches(warehouse, {batch_no: source})
    return batch_no


def assign_batch_numbers(
    warehouse: Warehouse, staged: DataFrame
) -> tuple[DataFrame, dict[int, str]]:
    """Map each input ``batch_no`` to a warehouse batch number; return the rows and their sources.

    A batch is identified by its input number and a checksum of its rows, so it gets the same
    number when a load is resumed. A new batch keeps its input number if that is higher than every
    number assigned so far.
    """
    checksums = staged.groupBy("batch_no").agg(checksum(ORDER_COLUMNS)).collect()
    input_numbers = {
        f"batch {batch_no}, checksum {digest}": batch_no
        for batch_no, digest in sorted(checksums)
    }
    matching_entry = F.when(
        F.col("source").isin(list(input_numbers)), F.struct("source", "batch_no")
    )
    registry = warehouse.table(BATCHES).read()
    last_batch_no, existing_entries = registry.agg(
        F.max("batch_no"), F.collect_list(matching_entry)
    ).first()

    assigned_numbers = dict(existing_entries)
    new_batches = {}
    for source in (
        source for source in input_numbers if source not in assigned_numbers
    ):
        last_batch_no = (
            input_numbers[source]
            if last_batch_no is None
            else max(input_numbers[source], last_batch_no + 1)
        )
        assigned_numbers[source], new_batches[last_batch_no] = last_batch_no, source
    if new_batches:
        _register_batches(warehouse, new_batches)
    if assigned_numbers != input_numbers:
        map_args = chain.from_iterable(
            (input_numbers[source], assigned_numbers[source])
            for source in input_numbers
        )
        staged = staged.withColumn(
            "batch_no", F.create_map(*map(F.lit, map_args))[F.col("batch_no")]
        )
    return staged, dict(
        sorted((batch_no, source) for source, batch_no in assigned_numbers.items())
    )


def filter_completed_batches(
    warehouse: Warehouse, sources: Mapping[int, str | None]
) -> set[int]:
    """Return the batch numbers in ``sources`` logged as successfully loaded into bronze."""
    completed = (
        get_completed_batches(warehouse)
        .filter(F.col("batch_no").isin(list(sources)))
        .collect()
    )
    return {batch_no for batch_no, source in completed if source == sources[batch_no]}


def _register_batches(warehouse: Warehouse, sources: Mapping[int, str]) -> None:
    records = [
        {"batch_no": batch_no, "source": source} for batch_no, source in sources.items()
    ]
    append_records(warehouse.table(BATCHES), records)
