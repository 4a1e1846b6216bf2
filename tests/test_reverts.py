"""Tests for detecting versions that revert an order line to an earlier state."""

import pytest
from pyspark.sql import functions as F

from tests.support import make_df, generate_versions_df, values, make_line_version
from tillhouse.execution import snapshot
from tillhouse.operators.equality import RowEquality
from tillhouse.plans.bronze import mark_reverts
from tillhouse.schema import LINE_VERSION


@pytest.mark.parametrize("colliding", [False, True])
def test_mark_reverts_is_exact_and_does_not_shuffle_unrelated_lines(
    spark, shuffled_lines, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(RowEquality, "hashed", lambda _: F.lit(0))
    later_versions = [
        make_line_version(1000, 1, sales=5),
        make_line_version(1001, 1, city="Austin "),
        make_line_version(1002, 2, sales=5),
    ]
    history_df = snapshot(
        generate_versions_df(spark, 0, 1000).union(
            make_df(spark, LINE_VERSION, later_versions)
        )
    )

    marked_df = snapshot(mark_reverts(history_df.filter("bronze_id > 1"), history_df))
    assert values(marked_df, "bronze_id", "is_revert") == [
        (n, n == 1001) for n in range(2, 1003)
    ]
    assert sum(shuffled_lines) == 0
