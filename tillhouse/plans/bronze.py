"""Bronze layer: the typed, append-only version history of every order line.

Multiple batches are loaded in one pass, with the same result as loading them sequentially by
``batch_no``. The history, which is far larger than a batch, is thus read once instead of per batch.
"""

from collections import Counter

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, scratch_scope, snapshot
from tillhouse.operators.coercion import coerce_types
from tillhouse.operators.dimensions import next_surrogate_key
from tillhouse.operators.equality import RowEquality, deduplicate_rows, new_rows
from tillhouse.operators.joins import Lookup, look_up, filter_by_keys
from tillhouse.operators.ordering import number_rows
from tillhouse.operators.versions import latest_per_key
from tillhouse.plans.audit import (
    LoadResult,
    get_completed_batches,
    get_last_successful_load,
    logged,
)
from tillhouse.plans.batches import assign_batch_numbers
from tillhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from tillhouse.plans.warehouse import BRONZE, STAGING, TableSpec, Warehouse
from tillhouse.schema import ORDER_COLUMNS, ORDER_LINE, RAW_LINE, TEXT_LIMITS
from tillhouse.sources.compaction import (
    TARGET_FILE_BYTES,
    compact,
    compact_old_partitions,
)
from tillhouse.sources.tables import Draft, Table

UNCONVERTIBLE_ROWS = TableSpec(
    "bronze",
    "unconvertible_rows",
    {**RAW_LINE, "bad_columns": "string", "batch_no": "int"},
    "batch_no",
)
"""Quarantine table for staged rows that fail type conversion, with their raw values."""

DELIVERED_LINES = TableSpec(
    "bronze",
    "delivered_lines",
    {"row_id": "bigint", "batch_no": "int", "load_no": "int"},
    "load_no",
)
"""Per load, the last batch containing each order line, whether or not it created a new version."""

FILE_SORT_COLUMNS = ("row_id", "bronze_id")
REQUIRED_COLUMNS = ("row_id",)
CONVERTIBLE_CONDITION = "bad_columns = ''"


class BatchRejectedError(ValueError):
    """Raised when a value fails type conversion during a strict load."""


def cast_to_bronze_types(staged: DataFrame) -> DataFrame:
    """Cast staged strings to the bronze types. Only ``row_id`` is required."""
    return coerce_types(staged, ORDER_LINE, TEXT_LIMITS, REQUIRED_COLUMNS)


def count_batch_rows(typed: DataFrame) -> DataFrame:
    """Count ``read`` and ``rejected`` rows per batch in the output of ``cast_to_bronze_types``."""
    return typed.groupBy("batch_no").agg(
        F.count("*").alias("read"),
        F.expr(f"count_if(NOT {CONVERTIBLE_CONDITION}) AS rejected"),
    )


def import_history(warehouse: Warehouse, versions: DataFrame) -> None:
    """Atomically append externally loaded versions, preserving their ids and timestamps."""
    warehouse.table(BRONZE).draft_next(
        versions.withColumn("batch_no", F.lit(None))
    ).publish()


def compact_bronze(warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES) -> None:
    """Compact small bronze files into larger ones, sorted by order line. Data is unchanged."""
    compact(warehouse.table(BRONZE), FILE_SORT_COLUMNS, target_bytes)


def load_bronze(
    warehouse: Warehouse, options: LoadOptions = DEFAULT_OPTIONS
) -> LoadResult:
    """Load the staged batch into bronze. Raises ``BatchRejectedError`` if a strict load fails."""
    staging_load = get_last_successful_load(warehouse, "staging")
    if not staging_load:
        raise ValueError("Nothing has been loaded into staging yet")
    batch_no = staging_load.batch_no
    with logged(warehouse, "bronze", {batch_no: staging_load.source}) as results:
        staged = warehouse.table(STAGING).read().withColumn("batch_no", F.lit(batch_no))
        results += append_batches(warehouse, staged, options) or [
            LoadResult(batch_no, 0, 0, 0)
        ]
    if results[0].error:
        raise BatchRejectedError(results[0].error)
    return results[0]


def load_batches(
    warehouse: Warehouse, staged: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> list[LoadResult]:
    """Load staged rows that have a ``batch_no`` column, and log each batch.

    A batch rejected in strict mode is logged as failed and does not block later batches.
    """
    staged, sources = assign_batch_numbers(warehouse, staged)
    with logged(warehouse, "bronze", sources) as results:
        results += append_batches(warehouse, staged, options)
    return results


@scratch_scope()
def append_batches(
    warehouse: Warehouse, staged: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> list[LoadResult]:
    """Quarantine unconvertible rows and append new versions, without writing to the load log.

    Batch numbers must be assigned by the warehouse. Safe to retry: each batch's quarantine is
    overwritten, and rows already written to bronze but not yet logged are only counted.
    """
    typed = snapshot(cast_to_bronze_types(staged))
    batch_counts = sorted(count_batch_rows(typed).collect())
    errors = _first_errors(typed) if options.strict else {}
    batch_column = F.col("batch_no")
    accepted = typed.filter(CONVERTIBLE_CONDITION).filter(
        ~batch_column.isin(list(errors))
    )

    history = warehouse.table(BRONZE).read()
    existing_counts = _count_per_batch(
        history.filter(batch_column.isin([batch.batch_no for batch in batch_counts]))
    )
    incoming = accepted.select("batch_no", *ORDER_COLUMNS)
    if existing_counts:
        if options.keep_reverts:
            # Skip batches already applied: compared with the current state, they look like reverts.
            incoming = incoming.filter(batch_column > max(existing_counts))
        completed = get_completed_batches(warehouse).filter(
            batch_column.isin(*existing_counts)
        )
        for completed_batch_no, _ in completed.collect():
            existing_counts.pop(completed_batch_no, None)

    pending_write, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: prepare_new_versions(warehouse, incoming, options),
            lambda: _quarantine(warehouse, typed, batch_counts),
            lambda: _record_deliveries(warehouse, accepted),
        ],
    )
    pending_write.publish()
    written_counts = existing_counts + _count_per_batch(pending_write.read())
    return [
        LoadResult(
            batch_no,
            rows_read,
            written_counts[batch_no],
            rows_rejected,
            errors.get(batch_no),
        )
        for batch_no, rows_read, rows_rejected in batch_counts
    ]


def prepare_new_versions(
    warehouse: Warehouse, incoming: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> Draft:
    """Prepare a write of new versions, with ids and timestamps, from typed rows with ``batch_no``."""
    bronze = warehouse.table(BRONZE)
    matching_history, first_id = run_concurrently(
        warehouse.spark,
        [
            lambda: filter_history_by_lines(bronze.read(), incoming),
            lambda: _next_bronze_id(bronze),
        ],
    )
    select_new = _changed_rows if options.keep_reverts else new_rows
    new_versions = select_new(
        incoming, matching_history, RowEquality(ORDER_LINE, options.ignore_case)
    )
    numbered = number_rows(
        new_versions, ["batch_no", *ORDER_COLUMNS], "bronze_id", first_id
    )
    return bronze.draft_next(
        numbered.withColumn("bronze_load_date", F.localtimestamp())
    )


def filter_history_by_lines(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the history rows whose ``row_id`` appears in ``lines``."""
    return filter_by_keys(history, lines, ["row_id"], spread_by="bronze_id")


def mark_reverts(versions: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``is_revert`` to a subset of the history, flagging versions that equal an older one.

    Full rows are sorted and compared only for order lines where two versions share a hash.
    """
    equality = RowEquality(ORDER_LINE)
    hashes = history.select("bronze_id", "row_id", equality.hashed().alias("hash"))
    duplicate_hashes = (
        filter_history_by_lines(hashes, versions)
        .groupBy("row_id", "hash")
        .count()
        .filter("count > 1")
    )
    candidates = filter_history_by_lines(
        history, snapshot(duplicate_hashes.select("row_id"))
    )
    originals = deduplicate_rows(
        candidates.select("bronze_id", *ORDER_COLUMNS), equality
    )
    reverts = candidates.join(
        originals.select("bronze_id").hint("merge"), "bronze_id", "left_anti"
    )
    flags = Lookup(reverts.selectExpr("bronze_id", "true AS is_revert"), ["bronze_id"])
    return look_up(versions, flags, spread_by="bronze_id").fillna({"is_revert": False})


def _next_bronze_id(bronze: Table) -> int:
    """Return the highest id plus 1. Scans only the latest load, unless it has imported ids."""
    history = bronze.read()
    load_numbers = bronze.partitions()
    latest_load = history.filter(F.col("load_no") == max(load_numbers, default=0))
    max_id, is_import = latest_load.selectExpr(
        "max(bronze_id)", "some(batch_no IS NULL)"
    ).first()
    return (
        next_surrogate_key(history, "bronze_id")
        if is_import and len(load_numbers) > 1
        else (max_id or 0) + 1
    )


def _count_per_batch(versions: DataFrame) -> Counter[int]:
    return Counter(dict(versions.groupBy("batch_no").count().collect()))


def _record_deliveries(warehouse: Warehouse, accepted: DataFrame) -> None:
    table = warehouse.table(DELIVERED_LINES)
    table.draft_next(
        accepted.groupBy("row_id").agg(F.max("batch_no").alias("batch_no"))
    ).publish()
    compact_old_partitions(table, ["row_id"])


def _changed_rows(
    incoming: DataFrame, history: DataFrame, equality: RowEquality
) -> DataFrame:
    """Return each batch's last-sorting row per order line, if it differs from the previous state.

    Each line's window holds its latest stored version and at most one row per batch.
    """
    deduplicated = deduplicate_rows(incoming, equality, within=["batch_no"])
    last_per_batch = deduplicated.groupBy("batch_no", "row_id").agg(
        F.max(F.struct("*")).alias("last")
    )
    latest_stored = latest_per_key(
        history.select("bronze_id", *ORDER_COLUMNS), ["row_id"], "bronze_id"
    )
    states = last_per_batch.select("last.*").unionByName(
        latest_stored.drop("bronze_id"), allowMissingColumns=True
    )
    normalized = F.struct(*equality.compared().values())
    line_window = Window.partitionBy("row_id").orderBy(F.asc_nulls_first("batch_no"))
    return (
        states.withColumn(
            "is_change", ~normalized.eqNullSafe(F.lag(normalized).over(line_window))
        )
        .filter("batch_no IS NOT NULL AND is_change")
        .drop("is_change")
    )


def _quarantine(
    warehouse: Warehouse, typed: DataFrame, batch_counts: list[Row]
) -> None:
    table = warehouse.table(UNCONVERTIBLE_ROWS)
    existing_partitions = set(table.partitions())
    affected_partitions = [
        batch.batch_no
        for batch in batch_counts
        if batch.rejected or batch.batch_no in existing_partitions
    ]
    if affected_partitions:
        rejected = typed.filter(f"NOT {CONVERTIBLE_CONDITION}").select(
            "raw.*", "bad_columns", "batch_no"
        )
        table.replace(rejected, affected_partitions)


def _first_errors(typed: DataFrame) -> dict[int, str]:
    """Return an error message per batch with unconvertible rows, citing one column and value."""
    column = F.substring_index("bad_columns", ",", 1)
    value = F.from_json(F.to_json("raw"), "map<string, string>")[column]
    examples = (
        typed.filter(f"NOT {CONVERTIBLE_CONDITION}")
        .groupBy("batch_no")
        .agg(F.min(F.struct(column.alias("column"), value.alias("value"))))
    )
    return {
        batch_no: f"Cannot convert the {example.column} value {example.value!r}"
        for batch_no, example in examples.collect()
    }
