"""Audit log of each load's outcome and duration, also used to track completed batches."""

import json
import logging
import time
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.plans.warehouse import TableSpec, Warehouse
from tillhouse.schema import to_ddl
from tillhouse.sources.compaction import compact_old_partitions
from tillhouse.sources.tables import Table

logger = logging.getLogger(__name__)

SUCCEEDED, FAILED = "succeeded", "failed"

LOAD_LOG = TableSpec(
    "audit",
    "load_log",
    {
        "layer": "string",
        "batch_no": "int",
        "source": "string",
        "status": "string",
        "rows_read": "bigint",
        "rows_written": "bigint",
        "rows_rejected": "bigint",
        "seconds": "bigint",
        "error": "string",
        "through_load": "int",
        "basis": "string",
        "finished_at": "timestamp_ntz",
        "entry_no": "int",
    },
    "entry_no",
)


@dataclass(frozen=True)
class LoadResult:
    """The outcome of loading one batch into one layer. Counts are unknown if the load aborted."""

    batch_no: int | None = None
    rows_read: int | None = None
    rows_written: int | None = None
    rows_rejected: int | None = None
    error: str | None = None
    through_load: int | None = None
    """For silver, the high-water mark: the last bronze ``load_no`` processed."""

    basis: str | None = field(default=None, compare=False)
    """For silver, identifies the write and load options for which ``through_load`` is valid."""

    @property
    def status(self) -> str:
        return FAILED if self.error else SUCCEEDED


@contextmanager
def logged(
    warehouse: Warehouse,
    layer: str,
    sources: Mapping[int | None, str | None] | None = None,
) -> Iterator[list[LoadResult]]:
    """Time a load of the batches in ``sources`` and log the results added to the yielded list.

    Batches loaded in one pass share a duration, which is recorded on the last entry. An exception
    is logged as a failure for every batch and re-raised, so that downstream layers do not
    run.
    """
    sources = sources or {None: None}
    results: list[LoadResult] = []
    start_time = time.monotonic()
    try:
        yield results
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        results[:] = [LoadResult(batch_no, error=message) for batch_no in sources]
        raise
    finally:
        if results:
            _record(
                warehouse, layer, sources, results, int(time.monotonic() - start_time)
            )


def get_load_report(warehouse: Warehouse) -> DataFrame:
    """Return each load's status, row counts, duration and error, newest first. Times are UTC."""
    return _read_log_newest_first(warehouse).drop("entry_no", "through_load", "basis")


def get_completed_batches(warehouse: Warehouse) -> DataFrame:
    """Return the ``batch_no`` and ``source`` of each batch successfully loaded into bronze."""
    log = warehouse.table(LOAD_LOG).read()
    return log.filter(f"layer = 'bronze' AND status = '{SUCCEEDED}'").select(
        "batch_no", "source"
    )


def get_last_successful_load(warehouse: Warehouse, layer: str) -> Row | None:
    """Return the log entry for a layer's latest successful load, if any."""
    return (
        _read_log_newest_first(warehouse)
        .filter(f"layer = '{layer}' AND status = '{SUCCEEDED}'")
        .first()
    )


def append_records(table: Table, records: Sequence[Mapping]) -> None:
    """Append a small number of records to an audit table and compact its old partitions."""
    records_array = F.from_json(
        F.lit(json.dumps(records)), f"array<struct<{to_ddl(table.schema)}>>"
    )
    table.draft_next(table.spark.tvf.inline(records_array)).publish()
    compact_old_partitions(table, ["batch_no"])


def _read_log_newest_first(warehouse: Warehouse) -> DataFrame:
    log = warehouse.table(LOAD_LOG).read()
    return log.orderBy(["entry_no", "finished_at", "batch_no"], ascending=False)


def _record(
    warehouse: Warehouse,
    layer: str,
    sources: Mapping,
    results: list[LoadResult],
    seconds: int,
) -> None:
    logger.info("%s load took %d s: %s", layer, seconds, results)
    common_fields = {
        "layer": layer,
        "finished_at": datetime.now(UTC).replace(tzinfo=None).isoformat(),
    }
    entries = [
        asdict(result)
        | common_fields
        | {"source": sources[result.batch_no], "status": result.status}
        for result in results
    ]
    entries[-1]["seconds"] = seconds
    append_records(warehouse.table(LOAD_LOG), entries)
