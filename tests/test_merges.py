"""Tests for shuffle volume and action labels when merging into silver."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_df,
    make_order_line,
    make_order_lines_df,
    generate_versions_df,
    read_table_values,
    values,
    make_line_version,
)
from tillhouse.execution import snapshot
from tillhouse.plans.silver import import_silver, merge_latest
from tillhouse.plans.warehouse import SILVER
from tillhouse.schema import LINE_VERSION
from tillhouse.sources.merge import with_actions


def test_inserted_lines_are_shuffled_only_on_write(spark, warehouse, shuffled_lines):
    import_silver(
        warehouse,
        make_order_lines_df(
            spark, [make_order_line(1), make_order_line(2), make_order_line(3)]
        ),
    )
    matched_versions = [
        make_line_version(1, 1),
        make_line_version(2, 2, sales=5),
        make_line_version(3, 3, quantity=0),
    ]
    changes_df = make_df(spark, LINE_VERSION, matched_versions).union(
        generate_versions_df(spark, 10, 1000)
    )

    actions_df = merge_latest(warehouse, changes_df)
    new_ids = range(10, 1010)
    assert values(actions_df) == [
        (2, "updated"),
        (3, "deleted"),
        *((n, "inserted") for n in new_ids),
    ]
    sales = read_table_values(warehouse, SILVER, "row_id", "sales")
    assert sales == [(1, 100), (2, 5), *((n, 100) for n in new_ids)]
    assert 1000 < sum(shuffled_lines) < 1020


@pytest.mark.parametrize(
    ("written", "shuffled"), [("row_id > 0", 0), ("row_id > 500", 1000)]
)
def test_with_actions_avoids_shuffle_when_written_rows_are_known(
    spark, shuffled_lines, written, shuffled
):
    versions_df = snapshot(generate_versions_df(spark, 0, 1000))
    expected = list(enumerate(["unchanged", "updated", *["inserted"] * 998]))
    actions_df = make_df(spark, {"row_id": "bigint", "action": "string"}, expected[1:])
    labelled_df = snapshot(
        with_actions(versions_df, actions_df, ["row_id"], F.expr(written))
    )
    assert values(labelled_df, "row_id", "action") == expected
    assert sum(shuffled_lines) == shuffled
