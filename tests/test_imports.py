"""Tests for importing only the rows that are not already in the target table."""

import pytest

from tests.support import generate_versions_df, read_table_values
from tillhouse.execution import snapshot
from tillhouse.plans.imports import ImportResult, try_import, filter_new_rows
from tillhouse.plans.silver import import_silver
from tillhouse.plans.warehouse import SILVER


@pytest.mark.parametrize(("taken", "shuffled"), [(3, 1000), (500, 2000)])
def test_excluding_existing_keys_requires_at_most_one_shuffle(
    spark, warehouse, shuffled_lines, taken, shuffled
):
    import_silver(warehouse, generate_versions_df(spark, 0, taken, sales=5))
    incoming_df = snapshot(generate_versions_df(spark, 0, 1000))
    shuffled_lines.clear()

    result = try_import(
        warehouse, "silver", filter_new_rows(warehouse, "silver", incoming_df)
    )
    assert result == ImportResult("imported", 1000 - taken, 0, 0, 0)
    sales = read_table_values(warehouse, SILVER, "row_id", "sales")
    assert sales == [(row_id, 5 if row_id < taken else 100) for row_id in range(1000)]
    assert sum(shuffled_lines) == shuffled
