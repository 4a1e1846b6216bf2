"""Repair quarantined rows and replay them into bronze."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize, scratch_scope, snapshot
from tillhouse.operators.joins import Lookup, look_up, filter_by_keys
from tillhouse.plans.audit import LoadResult, get_completed_batches, logged
from tillhouse.plans.bronze import (
    CONVERTIBLE_CONDITION,
    DELIVERED_LINES,
    UNCONVERTIBLE_ROWS,
    prepare_new_versions,
    cast_to_bronze_types,
)
from tillhouse.plans.warehouse import TableSpec, Warehouse
from tillhouse.schema import ORDER_COLUMNS, ORDER_LINE, RAW_LINE, to_ddl
from tillhouse.sources.tables import publish_atomically

REPLAYED_ROWS = TableSpec(
    "bronze",
    "replayed_rows",
    {
        "batch_no": "int",
        **ORDER_LINE,
        "bad_columns": "string",
        "outcome": "string",
        "bronze_id": "bigint",
        "quarantined": f"struct<{to_ddl(RAW_LINE)}, bad_columns string>",
        "replay_no": "int",
    },
    "replay_no",
)
"""Replay audit table: each row's original ``quarantined`` values and its repaired, typed values."""

COMMON_REPAIRS = {
    "sales": "translate(sales, '$,', '')",
    "profit": "translate(profit, '$,', '')",
    "postal_code": r"regexp_replace(postal_code, r'\A([0-9]+)-[0-9]{4}\z', '$1')",
}
"""Strip dollar signs and thousands separators from amounts, and ZIP+4 postal code suffixes."""


@scratch_scope()
def replay_quarantine(warehouse: Warehouse, repairs: Mapping[str, str]) -> DataFrame:
    """Apply SQL ``repairs`` to the raw quarantined columns and return each row's ``outcome``.

    A row that still fails to cast is ``unconvertible`` and remains quarantined. A row is
    ``superseded`` if a later batch contained its order line, since loading it would override newer
    data. All other rows are loaded normally and are either ``appended`` or already ``known``.
    Batches rejected by a strict load are skipped. Bronze, the quarantine table and the replay audit
    table are updated atomically.
    """
    quarantine = warehouse.table(UNCONVERTIBLE_ROWS)
    with logged(warehouse, "bronze", {None: "quarantine"}) as results:
        quarantined = quarantine.read()
        completed_batches = get_completed_batches(warehouse)
        batch_keys = Lookup(
            completed_batches.select("batch_no").distinct(), ["batch_no"]
        )
        join_batches = partial(
            look_up, quarantined, batch_keys, spread_by=F.struct(*ORDER_COLUMNS)
        )
        repaired = snapshot(
            _repair_and_validate(warehouse, join_batches(how="left_semi"), repairs)
        )

        content = F.struct("batch_no", *ORDER_COLUMNS).alias("content")
        first_row = F.min("row").alias("row")
        deduped = materialize(
            repaired.filter("outcome IS NULL").groupBy(content).agg(first_row)
        )
        bronze_draft = prepare_new_versions(warehouse, deduped.select("content.*"))
        ids = deduped.join(
            bronze_draft.read().select(content, "bronze_id"), "content"
        ).drop("content")
        outcome = F.expr(
            "coalesce(outcome, IF(bronze_id IS NULL, 'known', 'appended'))"
        )
        outcomes = repaired.join(ids, "row", "left").withColumn("outcome", outcome)
        invalid = repaired.filter(f"NOT {CONVERTIBLE_CONDITION}").select(
            "quarantined.*", "batch_no"
        )

        audit_draft, quarantine_draft = run_concurrently(
            warehouse.spark,
            [
                partial(warehouse.table(REPLAYED_ROWS).draft_next, outcomes),
                partial(
                    quarantine.draft, invalid.unionByName(join_batches(how="left_anti"))
                ),
            ],
        )
        publish_atomically([bronze_draft, audit_draft, quarantine_draft])
        count_exprs = (
            "count(*)",
            "count(bronze_id)",
            f"count_if(NOT {CONVERTIBLE_CONDITION})",
        )
        results.append(
            LoadResult(None, *audit_draft.read().selectExpr(*count_exprs).first())
        )
    return audit_draft.read()


def _repair_and_validate(
    warehouse: Warehouse, quarantined: DataFrame, repairs: Mapping[str, str]
) -> DataFrame:
    """Assign row IDs, repair and cast, setting ``outcome`` on rows that must not be loaded."""
    repaired = quarantined.select(
        F.monotonically_increasing_id().alias("row"),
        "batch_no",
        F.struct(*RAW_LINE, "bad_columns").alias("quarantined"),
        *(F.expr(repairs.get(name, name)).alias(name) for name in ORDER_COLUMNS),
    )
    typed = snapshot(cast_to_bronze_types(repaired).drop("raw"))
    delivered_lines = warehouse.table(DELIVERED_LINES).read()
    last_batch_per_line = (
        filter_by_keys(delivered_lines, typed, ["row_id"], spread_by="batch_no")
        .groupBy("row_id")
        .agg(F.max("batch_no").alias("last_batch_no"))
    )
    outcome = F.when(~F.expr(CONVERTIBLE_CONDITION), "unconvertible").when(
        F.col("last_batch_no") > F.col("batch_no"), "superseded"
    )
    with_last_batch = look_up(
        typed, Lookup(last_batch_per_line, ["row_id"]), spread_by="row"
    )
    return with_last_batch.withColumn("outcome", outcome)
