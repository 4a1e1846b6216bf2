"""Tests for rebuilding silver from the bronze history."""

from tests.support import (
    make_df,
    generate_versions_df,
    read_table_values,
    values,
    make_line_version,
)
from tillhouse.operators.versions import latest_by_version_id, latest_per_key
from tillhouse.plans.audit import LoadResult
from tillhouse.plans.bronze import import_history
from tillhouse.plans.silver import load_silver
from tillhouse.plans.warehouse import SILVER
from tillhouse.schema import LINE_VERSION


def test_rebuild_shuffles_each_line_once(spark, warehouse, shuffled_lines):
    updates_df = make_df(
        spark,
        LINE_VERSION,
        [make_line_version(2000, 0, sales=5), make_line_version(2001, 1, quantity=0)],
    )
    import_history(warehouse, generate_versions_df(spark, 0, 1000).union(updates_df))
    assert load_silver(warehouse) == LoadResult(None, 1002, 999, 1, through_load=1)
    sales = read_table_values(warehouse, SILVER, "row_id", "sales")
    assert sales == [(0, 5), *((row_id, 100) for row_id in range(2, 1000))]
    assert sum(shuffled_lines) == 999


def test_latest_by_version_id_handles_sparse_and_negative_ids(spark, as_if_large):
    version_ids = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 10**12, 2**63 - 1]
    rows = [(i // 2, version_id) for i, version_id in enumerate(version_ids)]
    versions_df = make_df(spark, {"key": "int", "id": "bigint"}, rows)
    latest_df, count = latest_by_version_id(versions_df, ["key"], "id")
    assert (values(latest_df), count) == (
        values(latest_per_key(versions_df, ["key"], "id")),
        6,
    )
