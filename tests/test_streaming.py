"""Compare streaming jobs with their batch equivalents under out-of-order rows, restart and replay."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_df,
    make_order_line,
    generate_versions_df,
    values,
    make_line_version,
    write_csv,
)
from tillhouse.datasets import ORDER_HISTORY, ORDER_LINES, STORED_DIMENSIONS
from tillhouse.execution import get_shared_dir
from tillhouse.operators.rules import check_constraints
from tillhouse.plans.audit import get_completed_batches
from tillhouse.plans.bronze import UNCONVERTIBLE_ROWS, import_history
from tillhouse.plans.cleansing import cleanse, latest_versions, build_silver_rules
from tillhouse.plans.options import LoadOptions
from tillhouse.plans.warehouse import BRONZE, SILVER
from tillhouse.schema import LINE_VERSION
from tillhouse.streaming import customer_value, layers, totals
from tillhouse.streaming.runner import watch_parquet


def delete_last_commit(warehouse):
    """Simulate a crash after the last micro-batch was applied but before it was committed."""
    checkpoint_root = Path(warehouse.stream_checkpoint("").removeprefix("file:"))
    last_commit = max(checkpoint_root.glob("*/commits/[0-9]"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.fixture
def feed(spark, warehouse, awkward_data, tmp_path):
    """Run a job over a dataset in three micro-batches, the second of which is applied twice."""

    def run_job(job, dataset):
        source_df = dataset.read(spark, awkward_data)
        in_first_run = F.xxhash64(source_df.columns[0]) < 2**61
        read_stream = partial(
            watch_parquet, spark, str(tmp_path), dataset.schema, files_per_batch=1
        )

        source_df.filter(in_first_run).repartition(2).write.parquet(
            str(tmp_path), mode="append"
        )
        job(warehouse, read_stream()).awaitTermination()
        delete_last_commit(warehouse)
        source_df.filter(~in_first_run).write.parquet(str(tmp_path), mode="append")
        restarted_query = job(warehouse, read_stream())
        restarted_query.awaitTermination()
        assert [progress.batchId for progress in restarted_query.recentProgress] == [
            1,
            2,
        ]
        return source_df

    return run_job


def test_csv_stream_writes_to_bronze_and_quarantine_exactly_once(
    spark, warehouse, tmp_path
):
    import_history(warehouse, make_df(spark, LINE_VERSION, [make_line_version(7, 1)]))
    write_csv(
        tmp_path / "a.csv",
        [make_order_line(1), make_order_line(2), make_order_line(3, sales="$5")],
    )
    write_csv(tmp_path / "b.csv", [make_order_line(2, city="Austin ")])
    layers.csv_to_bronze(warehouse, str(tmp_path)).awaitTermination()
    delete_last_commit(warehouse)
    write_csv(tmp_path / "c.csv", [make_order_line(2), make_order_line(1, sales=5)])
    restarted_query = layers.csv_to_bronze(
        warehouse, str(tmp_path), LoadOptions(incremental=True)
    )
    restarted_query.awaitTermination()

    bronze_df = warehouse.table(BRONZE).read()
    assert values(bronze_df, "bronze_id", "row_id", "sales") == [
        (7, 1, 100),
        (8, 2, 100),
        (9, 1, 5),
    ]
    assert values(warehouse.table(SILVER).read(), "row_id", "sales") == [
        (1, 5),
        (2, 100),
    ]
    assert values(warehouse.table(UNCONVERTIBLE_ROWS).read(), "sales") == [("$5",)]
    assert all(
        str(restarted_query.id) in row.source
        for row in get_completed_batches(warehouse).collect()
    )


def test_streamed_silver_matches_batch_rebuild(warehouse, feed):
    history_df = feed(layers.versions_to_silver, ORDER_HISTORY)
    streamed_df = layers.read_streamed_silver(warehouse)
    assert values(streamed_df) == values(
        cleanse(latest_versions(history_df)), *streamed_df.columns
    )


def test_few_late_versions_do_not_cause_extra_full_batch_shuffle(
    spark, warehouse, tmp_path, shuffled_lines
):
    first_batch_df = make_df(
        spark,
        LINE_VERSION,
        [make_line_version(5000, 1, sales=5), make_line_version(-1, 2, sales=7)],
    )
    for batch_df in (first_batch_df, generate_versions_df(spark, 0, 1000)):
        batch_df.write.parquet(str(tmp_path), mode="append")
        stream_df = watch_parquet(spark, str(tmp_path), LINE_VERSION)
        layers.versions_to_silver(warehouse, stream_df).awaitTermination()

    streamed_rows = values(
        layers.read_streamed_silver(warehouse), "row_id", "bronze_id", "sales"
    )
    assert streamed_rows == [
        (1, 5000, 5) if n == 1 else (n, n, 100) for n in range(1000)
    ]
    assert 2000 < sum(shuffled_lines) < 2020


def test_customer_value_matches_totals_over_rebuilt_silver(warehouse, feed):
    history_df = feed(customer_value.track_customer_value, ORDER_HISTORY)
    expected_df = (
        cleanse(latest_versions(history_df))
        .groupBy("customer_id")
        .agg(
            F.count("*"), F.count_distinct("order_id"), F.sum("sales"), F.sum("profit")
        )
    )
    actual_df = customer_value.current_customer_value(warehouse)
    assert values(actual_df.drop("customer_type")) == values(expected_df)


@pytest.mark.parametrize(
    "job, kept, result, expected",
    [
        (
            customer_value.track_customer_value,
            customer_value.LEDGER,
            lambda warehouse: values(customer_value.current_customer_value(warehouse)),
            [("C2", 1, 1, 7, 20, "One-Time Customer")],
        ),
        (
            layers.versions_to_silver,
            layers.APPLIED_VERSIONS,
            lambda warehouse: values(
                layers.read_streamed_silver(warehouse), "row_id", "bronze_id"
            ),
            [(1, 9)],
        ),
    ],
)
def test_old_epochs_are_compacted_without_leaking_rdd_checkpoints(
    spark, warehouse, tmp_path, job, kept, result, expected
):
    micro_batches = [
        [make_line_version(2, 1), make_line_version(3, 2)],
        [make_line_version(5, 1, sales=5)],
        [make_line_version(6, 2, quantity=0)],
        [make_line_version(1, 1, sales=1), make_line_version(4, 2)],
        [make_line_version(9, 1, sales=7, customer_id="C2")],
    ]
    for rows in micro_batches:
        make_df(spark, LINE_VERSION, rows).coalesce(1).write.parquet(
            str(tmp_path), mode="append"
        )
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    checkpoints_before = set(shared_dir.rglob("rdd-*"))

    stream_df = watch_parquet(spark, str(tmp_path), LINE_VERSION, files_per_batch=1)
    job(warehouse, stream_df, fold_every=2).awaitTermination()
    assert list(warehouse.table(kept).partitions()) == [2, 4]
    assert set(shared_dir.rglob("rdd-*")) <= checkpoints_before
    assert result(warehouse) == expected


def test_each_line_produces_one_fact_row_with_max_surrogate_keys(
    spark, warehouse, awkward_data, feed
):
    dim_tables = {
        dim: dataset.read(spark, awkward_data)
        for dim, dataset in STORED_DIMENSIONS.items()
    }
    lines_df = feed(partial(layers.lines_to_fact, dimensions=dim_tables), ORDER_LINES)
    fact_df = warehouse.table(layers.STREAMED_FACT).read()
    for dimension, dim_df in dim_tables.items():
        max_surrogate_keys = {
            row[1:]: row[0]
            for row in values(dim_df, dimension.key, *dimension.natural_key)
        }
        line_natural_keys = values(lines_df, "row_id", *dimension.natural_key)
        expected = [
            (row[0], max_surrogate_keys.get(row[1:])) for row in line_natural_keys
        ]
        assert values(fact_df, "sales_key", dimension.key) == expected


def test_daily_sales_count_each_line_once(warehouse, feed):
    lines_df = feed(totals.daily_sales, ORDER_LINES)
    measures = ("count(*)", "sum(sales)", "sum(profit)", "count_if(profit < 0)")
    expected_df = lines_df.groupBy("order_date", "region", "category").agg(
        *map(F.expr, measures), F.expr("sum(IF(profit < 0, profit, 0))")
    )
    assert values(warehouse.table(totals.DAILY_SALES).read()) == values(expected_df)


def test_rule_monitor_totals_match_batch_constraint_check(warehouse, feed):
    history_df = feed(totals.rule_monitor, ORDER_HISTORY)
    check_results_df = check_constraints(
        history_df, build_silver_rules(), ["row_id"]
    ).drop("passed")
    violations_by_rule = (
        warehouse.table(totals.RULE_VIOLATIONS).read().groupBy("rule_name")
    )
    assert values(violations_by_rule.sum("violations", "versions")) == values(
        check_results_df.filter("rule_name <> 'primary_key'")
    )
