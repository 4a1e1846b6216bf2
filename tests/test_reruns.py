"""Tests for loads that run after earlier loads, failures, imports and repairs."""

import pytest

from tests.support import (
    make_df,
    make_order_line,
    make_order_lines_df,
    make_staged_df,
    read_table_values,
    values,
    make_line_version,
    write_csv,
)
from tillhouse.operators.rules import ConstraintViolation
from tillhouse.plans import audit
from tillhouse.plans.audit import get_load_report
from tillhouse.plans.bronze import (
    UNCONVERTIBLE_ROWS,
    BatchRejectedError,
    compact_bronze,
    import_history,
    load_batches,
)
from tillhouse.plans.imports import ImportResult, try_import
from tillhouse.plans.options import LoadOptions
from tillhouse.plans.replay import COMMON_REPAIRS, replay_quarantine
from tillhouse.plans.runs import backfill, refresh_warehouse
from tillhouse.plans.silver import (
    append_silver,
    import_silver,
    load_silver,
    merge_silver,
)
from tillhouse.plans.warehouse import BRONZE, SILVER
from tillhouse.schema import LINE_VERSION

INCREMENTAL_OPTIONS = LoadOptions(incremental=True)


def make_history_df(spark, *versions):
    return make_df(spark, LINE_VERSION, versions)


def test_new_batches_do_not_reuse_batch_numbers_or_overwrite_quarantine(
    spark, warehouse, tmp_path
):
    invalid_csv = write_csv(tmp_path / "refused.csv", [make_order_line(1, sales="$5")])
    for _ in range(2):
        with pytest.raises(BatchRejectedError):
            refresh_warehouse(warehouse, invalid_csv, LoadOptions(strict=True))
    refresh_warehouse(warehouse, write_csv(tmp_path / "next.csv", [make_order_line(2)]))
    backfill(
        warehouse, make_staged_df(spark, [make_order_line(3)], [make_order_line(4)])
    )
    load_batches(warehouse, make_staged_df(spark, [make_order_line(5)]))

    assert read_table_values(warehouse, BRONZE, "batch_no", "row_id") == [
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 5),
    ]
    assert replay_quarantine(warehouse, COMMON_REPAIRS).isEmpty()
    assert read_table_values(warehouse, UNCONVERTIBLE_ROWS, "batch_no", "sales") == [
        (1, "$5")
    ]


def test_retry_after_audit_log_failure_does_not_duplicate_reverts(
    spark, warehouse, monkeypatch
):
    import_history(warehouse, make_history_df(spark, make_line_version(1, 1, sales=1)))
    staged_df = make_staged_df(
        spark, *([make_order_line(1, sales=sales)] for sales in (1, 2, 1, 3, 3))
    )
    options = LoadOptions(keep_reverts=True)
    with monkeypatch.context() as patched, pytest.raises(TypeError):
        patched.setattr(audit, "_record", None)
        backfill(warehouse, staged_df, options)

    assert [
        result.rows_written for result in backfill(warehouse, staged_df, options)
    ] == [0, 1, 1, 1, 0]
    assert read_table_values(warehouse, BRONZE, "bronze_id", "sales") == [
        (1, 1),
        (2, 2),
        (3, 1),
        (4, 3),
    ]
    timed_loads_df = get_load_report(warehouse).filter(
        "layer = 'bronze' AND seconds IS NOT NULL"
    )
    assert values(timed_loads_df, "batch_no") == [(5,)]


def test_incremental_silver_rebuilds_when_state_is_stale(spark, warehouse):
    def load_and_read_silver(options=INCREMENTAL_OPTIONS):
        load_silver(warehouse, options=options)
        return read_table_values(warehouse, SILVER, "row_id", "sales")

    import_history(
        warehouse,
        make_history_df(
            spark, make_line_version(5, 1), make_line_version(6, 2, segment="consumer")
        ),
    )
    assert load_and_read_silver() == [(1, 100)]
    warehouse.recreate(SILVER)
    assert load_and_read_silver() == [(1, 100)]
    import_silver(warehouse, make_order_lines_df(spark, [make_order_line(9)]))
    assert load_and_read_silver() == [(1, 100)]
    import_history(warehouse, make_history_df(spark, make_line_version(4, 1, sales=4)))
    assert load_and_read_silver() == [(1, 100)]
    assert load_and_read_silver(LoadOptions(incremental=True, ignore_case=True)) == [
        (1, 100),
        (2, 100),
    ]


def test_compaction_does_not_affect_subsequent_loads(spark, warehouse):
    import_history(warehouse, make_history_df(spark, make_line_version(7, 1)))
    import_history(warehouse, make_history_df(spark, make_line_version(3, 2)))
    compact_bronze(warehouse)
    load_batches(
        warehouse, make_staged_df(spark, [make_order_line(1), make_order_line(3)])
    )
    assert read_table_values(warehouse, BRONZE, "bronze_id", "row_id") == [
        (3, 2),
        (7, 1),
        (8, 3),
    ]


def test_merge_silver_rewrites_only_affected_month_partitions(spark, warehouse):
    order_dates = [
        f"{year}-0{month}-01" for year in range(2019, 2024) for month in (1, 2, 3)
    ]
    lines = [
        make_order_line(row_id, order_date=order_date)
        for row_id, order_date in enumerate(order_dates)
    ]
    import_silver(warehouse, make_order_lines_df(spark, lines))
    files_before = set(warehouse.table(SILVER).read().inputFiles())
    corrections = (
        make_line_version(n, n, order_date=order_dates[n], sales=5)
        for n in range(0, 15, 3)
    )
    merge_silver(warehouse, make_history_df(spark, *corrections))
    files_after = set(warehouse.table(SILVER).read().inputFiles())
    assert (len(files_before), len(files_after), len(files_after - files_before)) == (
        15,
        15,
        5,
    )


def test_constraints_are_enforced_on_every_write_path(spark, warehouse):
    with pytest.raises(ConstraintViolation, match="text_length"):
        import_history(
            warehouse,
            make_history_df(spark, make_line_version(1, 1, order_id="x" * 40)),
        )
    with pytest.raises(ConstraintViolation, match="not_null"):
        import_silver(
            warehouse, make_order_lines_df(spark, [make_order_line(1, order_date=None)])
        )
    import_silver(warehouse, make_order_lines_df(spark, [make_order_line(1)]))
    with pytest.raises(ConstraintViolation, match="primary_key"):
        append_silver(
            warehouse,
            make_order_lines_df(spark, [make_order_line(1, order_date="2019-01-01")]),
        )
    assert (
        read_table_values(warehouse, BRONZE),
        read_table_values(warehouse, SILVER, "order_year"),
    ) == ([], [(2023,)])


def test_import_is_atomic_and_reports_violations(spark, warehouse):
    def import_lines(*lines):
        return try_import(warehouse, "silver", make_order_lines_df(spark, lines))

    assert import_lines(make_order_line(1, city=" Austin")) == ImportResult(
        "imported", 1, 0, 0, 0
    )
    null_key_lines = [make_order_line(None), make_order_line(None, state="x" * 101)]
    invalid_lines = [
        make_order_line(1),
        make_order_line(2),
        make_order_line(2, sales=0, quantity=0),
        *null_key_lines,
    ]
    assert import_lines(*invalid_lines, make_order_line(3)) == ImportResult(
        "refused", 6, 3, 1, 3
    )
    assert "positive_quantity (1 rows)" in get_load_report(warehouse).first().error
    assert import_lines(make_order_line(3, profit=-1)).status == "imported"
    cities = read_table_values(warehouse, SILVER, "city", "is_loss_making")
    assert cities == [(" Austin", False), ("Austin", True)]


def test_replay_loads_repaired_rows_once_without_overriding_newer_versions(
    spark, warehouse
):
    import_history(
        warehouse,
        make_history_df(spark, make_line_version(1, 1), make_line_version(2, 2)),
    )
    repairable_line = make_order_line(3, sales="$1,200", postal_code="73301-0001")
    first_batch = [
        make_order_line(1, sales="$100"),
        make_order_line(2, sales="$7"),
        repairable_line,
        repairable_line,
        make_order_line(4, sales="?"),
    ]
    load_batches(warehouse, make_staged_df(spark, first_batch, [make_order_line(2)]))

    replayed_df = replay_quarantine(warehouse, COMMON_REPAIRS)
    assert values(
        replayed_df, "row_id", "quarantined.sales", "sales", "outcome", "bronze_id"
    ) == [
        (1, "$100", 100, "known", None),
        (2, "$7", 7, "superseded", None),
        (3, "$1,200", 1200, "appended", 3),
        (3, "$1,200", 1200, "known", None),
        (4, "?", None, "unconvertible", None),
    ]
    assert values(replay_quarantine(warehouse, COMMON_REPAIRS), "outcome") == [
        ("unconvertible",)
    ]
    assert read_table_values(warehouse, BRONZE, "row_id", "sales") == [
        (1, 100),
        (2, 100),
        (3, 1200),
    ]
