"""Tests that results are unchanged when stages are recomputed, such as after executor loss."""

from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pytest

from tests.support import assert_matches_sql
from tillhouse.datasets import ORDER_HISTORY
from tillhouse.named_queries import discover_queries
from tillhouse.plans.audit import LoadResult
from tillhouse.plans.silver import rebuild_silver
from tillhouse.plans.warehouse import SILVER


@pytest.fixture
def losing_shuffles(spark):
    """Simulate shuffle data loss by unregistering all map outputs at increasing intervals."""
    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    stop_event = Event()

    def drop_shuffle_outputs():
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnHost(host)
            interval_seconds *= 1.2

    with ThreadPoolExecutor() as pool:
        future = pool.submit(drop_shuffle_outputs)
        yield
        stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "name", ["load_bronze", "fact_sales", "customer_value_quartiles"]
)
def test_row_numbering_and_salted_joins_tolerate_shuffle_loss(
    spark, small_data, as_if_large, losing_shuffles, name
):
    assert_matches_sql(discover_queries()[name], spark, small_data)


@pytest.mark.parametrize(
    ("versions", "lossy"),
    [("true", False), ("true", True), ("sales <= 0", False), ("false", False)],
)
def test_rebuild_counts_each_line_once(
    spark, small_data, warehouse, request, versions, lossy
):
    history_df = ORDER_HISTORY.read(spark, small_data).filter(versions)
    row_ids = [row.row_id for row in history_df.select("row_id").collect()]
    if lossy:
        request.getfixturevalue("losing_shuffles")
    result = rebuild_silver(warehouse, history_df)
    silver_count = warehouse.table(SILVER).read().count()
    assert result == LoadResult(
        None, len(row_ids), silver_count, len(set(row_ids)) - silver_count
    )
