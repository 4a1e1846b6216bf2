"""Silver layer: one valid, current row per order line, via full rebuild or incremental merge."""

from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize, scratch_scope
from tillhouse.functions.calendar import month_key
from tillhouse.operators.rules import check_constraints
from tillhouse.operators.versions import latest_by_version_id
from tillhouse.plans.audit import LoadResult, get_last_successful_load, logged
from tillhouse.plans.cleansing import (
    cleanse,
    enrich_sales,
    is_valid,
    latest_versions,
    build_silver_constraints,
    trim_text,
)
from tillhouse.plans.options import DEFAULT_OPTIONS, LoadOptions
from tillhouse.plans.warehouse import BRONZE, SILVER, Warehouse
from tillhouse.schema import ORDER_COLUMNS
from tillhouse.sources.merge import DELETED, merge_into
from tillhouse.sources.tables import Table


@scratch_scope()
def load_silver(
    warehouse: Warehouse,
    batch_no: int | None = None,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> LoadResult:
    """Sync silver with bronze and log the load.

    An incremental load reads only the versions added to bronze since the last silver load and
    produces the same rows as a full rebuild. It falls back to a rebuild if another writer modified
    silver, if the rules changed, or if versions were imported, since those may be of any age.
    """
    bronze = warehouse.table(BRONZE)
    watermark = max(bronze.partitions(), default=0)
    history = bronze.read()
    with logged(warehouse, "silver", {batch_no: None}) as results:
        pending_versions = _get_pending_versions(warehouse, history, watermark, options)
        if pending_versions is None:
            result = rebuild_silver(warehouse, history, options, is_bronze=True)
        else:
            result = _load_incrementally(warehouse, pending_versions, options)
        state = _silver_state_token(warehouse, options)
        results.append(
            replace(result, batch_no=batch_no, through_load=watermark, basis=state)
        )
    return results[0]


def rebuild_silver(
    warehouse: Warehouse,
    history: DataFrame,
    options: LoadOptions = DEFAULT_OPTIONS,
    is_bronze: bool = False,
) -> LoadResult:
    """Overwrite silver with the valid latest versions in ``history``, without logging the load.

    The written rows are revalidated before they replace the existing ones. On a
    ``ConstraintViolation``, silver is left unchanged.

    Set ``is_bronze`` only if the history satisfies the bronze constraints. The latest versions can
    then be selected by ID, which avoids sorting and shuffling full rows.
    """
    versions = history.select("bronze_id", *ORDER_COLUMNS)
    observation = Observation()
    if is_bronze:
        latest, line_count = latest_by_version_id(versions, ["row_id"], "bronze_id")
    else:
        latest = latest_versions(versions, F.count("*").alias("n")).observe(
            observation, F.sum("n").alias("versions"), F.count("row_id").alias("lines")
        )
    lines = _add_load_metadata(cleanse(latest, options.ignore_case))
    draft, n_read = run_concurrently(
        warehouse.spark,
        [lambda: _table(warehouse, options).draft(lines), history.count],
    )
    n_written = draft.checked_rows
    if not is_bronze:
        # Observed metrics are missing when the output is empty, and task retries double-count them.
        if n_written and observation.get["versions"] == n_read:
            line_count = observation.get["lines"]
        else:
            line_count = history.agg(F.count_distinct("row_id")).first()[0]
    draft.publish()
    return LoadResult(
        rows_read=n_read, rows_written=n_written, rows_rejected=line_count - n_written
    )


def import_silver(warehouse: Warehouse, lines: DataFrame) -> None:
    """Overwrite silver with external order lines, untrimmed, if they satisfy its constraints."""
    warehouse.table(SILVER).replace(_add_load_metadata(enrich_sales(lines)))


def append_silver(warehouse: Warehouse, lines: DataFrame) -> None:
    """Like ``import_silver``, but append. Only the affected month partitions are rewritten."""
    table = warehouse.table(SILVER)
    new_lines = _add_load_metadata(enrich_sales(lines))
    months = [
        row.month_key for row in new_lines.select("month_key").distinct().collect()
    ]
    existing_lines = table.read().filter(F.col("month_key").isin(months))
    table.replace(existing_lines.union(new_lines.select(*table.schema)), months)


def try_import_silver(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Import order lines only if they satisfy all silver constraints, and return the check results.

    Nothing is written if there is any violation.
    """
    check_results = materialize(
        check_constraints(lines, SILVER.constraints.rules, key=["row_id"])
    )
    if check_results.filter("NOT passed").isEmpty():
        import_silver(warehouse, lines)
    return check_results


def merge_silver(
    warehouse: Warehouse, versions: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Merge newer versions into silver and return the ``action`` for each affected order line.

    A line's latest version is upserted if it is valid; otherwise the existing row is deleted.
    Only the order month partitions that change are rewritten.
    """
    latest = latest_versions(versions.select("bronze_id", *ORDER_COLUMNS))
    return merge_latest(warehouse, latest, options)


def merge_latest(
    warehouse: Warehouse, latest: DataFrame, options: LoadOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Like ``merge_silver``, for input already deduplicated to one version per order line."""
    validated = latest.withColumn("valid", is_valid(options.ignore_case))
    return merge_into(
        _table(warehouse, options),
        _add_load_metadata(enrich_sales(trim_text(validated))),
        key=["row_id"],
        compared=ORDER_COLUMNS,
        delete_when=~F.col("valid"),
    )


def _table(warehouse: Warehouse, options: LoadOptions) -> Table:
    return warehouse.table(SILVER).under(build_silver_constraints(options.ignore_case))


def _silver_state_token(warehouse: Warehouse, options: LoadOptions) -> str:
    return f"write {warehouse.table(SILVER).last_write()}, ignore_case={options.ignore_case}"


def _get_pending_versions(
    warehouse: Warehouse, history: DataFrame, watermark: int, options: LoadOptions
) -> DataFrame | None:
    """Return the versions not yet applied to silver, or None if a full rebuild is required."""
    last_load = options.incremental and get_last_successful_load(warehouse, "silver")
    if (
        not last_load
        or last_load.basis != _silver_state_token(warehouse, options)
        or last_load.through_load > watermark
    ):
        return None
    versions = history.filter(F.col("load_no") > last_load.through_load)
    return versions if versions.filter("batch_no IS NULL").isEmpty() else None


def _load_incrementally(
    warehouse: Warehouse, versions: DataFrame, options: LoadOptions
) -> LoadResult:
    actions = merge_silver(warehouse, versions, options)
    validated = versions.select(
        "row_id", "bronze_id", is_valid(options.ignore_case).alias("valid")
    )
    upserted = actions.filter(F.col("action") != DELETED)
    rejected = latest_versions(validated).filter("NOT valid")
    counts = run_concurrently(
        warehouse.spark, [versions.count, upserted.count, rejected.count]
    )
    return LoadResult(None, *counts)


def _add_load_metadata(lines: DataFrame) -> DataFrame:
    # A null order date still needs a partition value so the constraint check can reject the row.
    month = F.zeroifnull(month_key("order_date"))
    return lines.withColumns(
        {"dwh_create_date": F.localtimestamp(), "month_key": month}
    )
