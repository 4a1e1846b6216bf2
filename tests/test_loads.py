"""Tests for warehouse loads, from CSV ingestion to the gold views."""

from decimal import Decimal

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
from tillhouse.operators.rules import ConstraintViolation, apply_rules
from tillhouse.plans import audit, summary
from tillhouse.plans.audit import LoadResult, get_load_report
from tillhouse.plans.bronze import (
    UNCONVERTIBLE_ROWS,
    BatchRejectedError,
    import_history,
    load_batches,
)
from tillhouse.plans.cleansing import cleanse, enrich_sales, build_silver_rules
from tillhouse.plans.options import LoadOptions
from tillhouse.plans.runs import backfill, build_warehouse, refresh_warehouse
from tillhouse.plans.silver import (
    import_silver,
    load_silver,
    merge_latest,
    try_import_silver,
)
from tillhouse.plans.staging import MALFORMED_LINES
from tillhouse.plans.warehouse import BRONZE, SILVER, STAGING, Warehouse
from tillhouse.schema import LINE_VERSION, ORDER_COLUMNS
from tillhouse.sources.tables import Draft
from tillhouse.star.views import read_view


def test_batches_load_through_all_layers(spark, warehouse, tmp_path):
    first_batch = [
        make_order_line(1, product_id="P2", product_name='Pad 8", 電話'),
        make_order_line(2, postal_code=None, customer_name=" Ada "),
        make_order_line(3),
        make_order_line(4, quantity="abc"),
    ]
    source_path = write_csv(tmp_path / "first.csv", first_batch)
    with open(source_path, "a", encoding="utf-8") as file:
        file.write('5,"cut short')
    build_warehouse(spark, source_path, warehouse.name, warehouse.root)
    assert read_table_values(warehouse, MALFORMED_LINES, "line_no", "reason") == [
        (6, "quoting")
    ]
    assert read_table_values(
        warehouse, UNCONVERTIBLE_ROWS, "quantity", "bad_columns"
    ) == [("abc", "quantity")]
    assert read_table_values(
        warehouse, SILVER, "row_id", "customer_name", "product_name"
    ) == [
        (1, "Ada", 'Pad 8", 電話'),
        (2, "Ada", "Chair, oak"),
        (3, "Ada", "Chair, oak"),
    ]

    reformatted_line = {**first_batch[1], "sales": "100.00", "order_date": "1/7/2023"}
    second_batch = [
        reformatted_line,
        reformatted_line,
        make_order_line(3, quantity=0),
        make_order_line(6, sales=90),
        make_order_line(6, sales=110),
    ]
    results = refresh_warehouse(
        warehouse, write_csv(tmp_path / "second.csv", second_batch)
    )
    assert results == {
        "staging": LoadResult(2, 5, 5, 0),
        "bronze": LoadResult(2, 5, 3, 0),
        "silver": LoadResult(2, 6, 3, 1, through_load=2),
    }
    assert warehouse.table(STAGING).read().count() == 5
    fact_df = read_view(warehouse, "fact_sales")
    assert values(fact_df, "sales_key", "sales") == [(1, 100), (2, 100), (6, 110)]
    assert values(get_load_report(warehouse), "status") == [("succeeded",)] * 6


def test_reset_clears_warehouse_and_header_only_csv_loads_no_rows(
    spark, warehouse, tmp_path
):
    import_history(warehouse, make_df(spark, LINE_VERSION, [make_line_version(1, 1)]))
    with pytest.raises(ConstraintViolation, match="primary_key"):
        import_history(
            warehouse, make_df(spark, LINE_VERSION, [make_line_version(1, 1)])
        )

    source_path = write_csv(tmp_path / "empty.csv", [])
    rebuilt_warehouse = build_warehouse(
        spark, source_path, warehouse.name, warehouse.root, reset=True
    )
    assert spark.table(rebuilt_warehouse.table(BRONZE).name).isEmpty()
    assert read_view(rebuilt_warehouse, "fact_sales").isEmpty()


def test_failed_layer_is_logged_and_skips_downstream_layers(warehouse, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        refresh_warehouse(warehouse, str(tmp_path / "missing"))
    source_path = write_csv(
        tmp_path / "bad.csv",
        [make_order_line(1), make_order_line(2, ship_date="2/30/2023")],
    )
    with pytest.raises(BatchRejectedError, match="ship_date value '2/30/2023'"):
        refresh_warehouse(warehouse, source_path, LoadOptions(strict=True))

    audit_log = get_load_report(warehouse).collect()
    assert [(row.layer, row.status, bool(row.error)) for row in audit_log] == [
        ("bronze", "failed", True),
        ("staging", "succeeded", False),
        ("staging", "failed", True),
    ]
    assert read_table_values(warehouse, BRONZE) == []


@pytest.mark.parametrize(
    "keep_reverts, sales", [(False, [100, 110]), (True, [100, 110, 100])]
)
def test_reverted_version_is_stored_only_with_keep_reverts(
    spark, warehouse, keep_reverts, sales
):
    options = LoadOptions(keep_reverts=keep_reverts)
    batches_df = make_staged_df(
        spark,
        [make_order_line(1)],
        [make_order_line(1, sales=110)],
        [make_order_line(1)],
    )
    load_batches(warehouse, batches_df, options)
    load_batches(warehouse, batches_df.filter("batch_no = 3"), options)
    assert read_table_values(warehouse, BRONZE, "bronze_id", "sales") == list(
        enumerate(sales, 1)
    )


@pytest.mark.parametrize("owner, step", [(Draft, "publish"), (audit, "_record")])
def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    spark, warehouse, monkeypatch, owner, step
):
    batches_df = make_staged_df(
        spark,
        [make_order_line(2), make_order_line(1)],
        [make_order_line(1), make_order_line(3), make_order_line(None)],
        [make_order_line(1, sales=5)],
    )
    load_batches(warehouse, batches_df.filter("batch_no = 1"))

    def simulate_crash(*_):
        raise SystemExit

    with monkeypatch.context() as patched, pytest.raises(SystemExit):
        patched.setattr(owner, step, simulate_crash)
        backfill(warehouse, batches_df, batches_per_load=1)

    restarted_warehouse = Warehouse(spark, warehouse.name, warehouse.root)
    assert [
        result.batch_no for result in backfill(restarted_warehouse, batches_df)
    ] == [2, 3]
    assert read_table_values(
        restarted_warehouse, BRONZE, "bronze_id", "batch_no", "row_id"
    ) == [
        (1, 1, 1),
        (2, 1, 2),
        (3, 2, 3),
        (4, 3, 1),
    ]
    assert read_table_values(
        restarted_warehouse, UNCONVERTIBLE_ROWS, "batch_no", "bad_columns"
    ) == [(2, "row_id")]
    assert read_table_values(restarted_warehouse, SILVER, "row_id", "sales") == [
        (1, 5),
        (2, 100),
        (3, 100),
    ]


def test_incremental_load_reads_only_new_versions_and_preserves_other_partitions(
    spark, warehouse
):
    initial_versions = [
        make_line_version(1, 1, order_date="2019-01-01"),
        make_line_version(2, 2),
        make_line_version(3, 3),
    ]
    import_history(warehouse, make_df(spark, LINE_VERSION, initial_versions))
    options = LoadOptions(incremental=True)
    assert load_silver(warehouse, options=options).rows_read == 3
    files_before = set(warehouse.table(SILVER).read().inputFiles())

    changes = [
        make_order_line(2, sales=5),
        make_order_line(3, quantity=0),
        make_order_line(4),
        make_order_line(4, sales=200),
    ]
    load_batches(warehouse, make_staged_df(spark, changes))
    assert load_silver(warehouse, 1, options) == LoadResult(1, 4, 2, 1, through_load=2)
    assert read_table_values(warehouse, SILVER, "row_id", "sales") == [
        (1, 100),
        (2, 5),
        (4, 200),
    ]
    unchanged_files = files_before & set(warehouse.table(SILVER).read().inputFiles())
    assert unchanged_files and all(
        "month_key=201901" in file for file in unchanged_files
    )


def test_each_silver_rule_rejects_violating_rows(spark):
    cases = [
        (
            {
                "postal_code": None,
                "discount": 1,
                "customer_name": " ",
                "segment": "Consumer ",
            },
            "",
        ),
        ({"sales": 2, "profit": "199999.9998", "ship_date": "2112-09-24"}, ""),
        ({"ship_date": "2023-01-06"}, "ship_after_order"),
        ({"ship_mode": "Drone"}, "known_ship_mode"),
        ({"segment": " Consumer"}, "known_segment"),
        ({"category": "furniture"}, "known_category"),
        ({"sales": 0, "quantity": 0}, "positive_sales,positive_quantity"),
        ({"discount": "-0.01"}, "discount_range"),
        ({"discount": "1.01"}, "discount_range"),
        ({"sales": 2, "profit": "-199999.9999"}, "margin_fits"),
        ({"ship_date": "2112-09-25"}, "delay_fits"),
        *(
            ({column: None}, "not_null")
            for column in ORDER_COLUMNS[1:]
            if column != "postal_code"
        ),
    ]
    lines_df = make_order_lines_df(
        spark, [make_order_line(row_id, **case[0]) for row_id, case in enumerate(cases)]
    )
    _, rejected_df = apply_rules(lines_df, build_silver_rules())
    expected = [
        (row_id, violations)
        for row_id, (_, violations) in enumerate(cases)
        if violations
    ]
    assert values(rejected_df, "row_id", "broken_rules") == expected

    valid_df = cleanse(lines_df, ignore_case=True)
    assert values(
        valid_df, "row_id", "customer_name", "profit_margin", "shipping_delay_days"
    ) == [
        (0, "", Decimal("0.2"), 0),
        (1, "Ada", Decimal("99999.9999"), 32767),
        (5, "Ada", Decimal("0.2"), 0),
    ]


def test_silver_import_accepts_valid_data_and_rejects_invalid_data(spark, warehouse):
    try_import_silver(warehouse, make_order_lines_df(spark, [make_order_line(1)]))
    invalid_df = make_order_lines_df(
        spark,
        [make_order_line(2), make_order_line(2), make_order_line(3, order_id="x" * 21)],
    )
    failed_checks_df = try_import_silver(warehouse, invalid_df).filter("NOT passed")
    assert values(failed_checks_df, "rule_name", "violations") == [
        ("primary_key", 2),
        ("text_length", 1),
    ]
    assert read_table_values(warehouse, SILVER, "row_id") == [(1,)]


def test_rebuild_failing_validation_leaves_silver_unchanged(
    spark, warehouse, monkeypatch
):
    import_silver(warehouse, make_order_lines_df(spark, [make_order_line(1)]))
    monkeypatch.setattr(
        "tillhouse.plans.silver.cleanse", lambda df, _: enrich_sales(df)
    )
    import_history(
        warehouse, make_df(spark, LINE_VERSION, [make_line_version(1, 2, quantity=0)])
    )
    with pytest.raises(ConstraintViolation, match="positive_quantity"):
        load_silver(warehouse)
    assert read_table_values(warehouse, SILVER, "row_id") == [(1,)]
    assert values(get_load_report(warehouse), "layer", "status") == [
        ("silver", "failed")
    ]


def test_merge_with_duplicate_keys_leaves_silver_unchanged(spark, warehouse):
    import_silver(warehouse, make_order_lines_df(spark, [make_order_line(1)]))
    with pytest.raises(ConstraintViolation, match="primary_key"):
        merge_latest(
            warehouse,
            make_order_lines_df(
                spark, [make_order_line(2), make_order_line(2, order_date="2020-01-01")]
            ),
        )
    assert read_table_values(warehouse, SILVER, "row_id") == [(1,)]


def test_summary_refresh_applies_month_changes_and_deletes_idempotently(
    spark, warehouse
):
    lines_df = make_order_lines_df(
        spark,
        [make_order_line(month, order_date=f"2023-0{month}-01") for month in (1, 2, 3)],
    )
    changes = [
        make_line_version(1, 1, order_date="2023-04-01", sales=7),
        make_line_version(2, 2, order_date=None),
    ]
    summary.store_summary(warehouse, lines_df)
    for _ in range(2):
        affected_months = summary.refresh_summary(
            warehouse, lines_df, make_df(spark, LINE_VERSION, changes)
        )
        assert affected_months == [202301, 202302, 202304]
        monthly_totals = read_table_values(
            warehouse, summary.MONTHLY_SUMMARY, "month", "total_sales"
        )
        assert monthly_totals == [(3, 100), (4, 7)]
