import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests import awkward
from tillhouse.plans.warehouse import scratch_warehouse
from tillhouse.session import build_session, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Jobs on tiny inputs finish before the JVM's optimizing JIT compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_datasets(data_dir)
    return str(data_dir)


@pytest.fixture
def warehouse(spark):
    with scratch_warehouse(spark) as temp_warehouse:
        yield temp_warehouse


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins and partition coalescing to exercise large-scale plans."""
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame checkpointed or collected to Arrow in a test."""
    captured_plans = []

    def with_plan_capture(action):
        def wrapper(df):
            captured_plans.append(df._jdf.queryExecution().sparkPlan().toString())
            return action(df)

        return wrapper

    dataframe_cls = type(spark.range(0))
    for name in ("checkpoint", "toArrow"):
        monkeypatch.setattr(
            dataframe_cls, name, with_plan_capture(getattr(dataframe_cls, name))
        )
    return captured_plans


@pytest.fixture
def shuffled_lines(spark, monkeypatch):
    """Count full order lines shuffled per write. The broadcast threshold fits only a few keys."""
    counts = []
    original_write = DataFrameWriter.parquet

    def count_shuffled_lines(node):
        is_full_row_shuffle = (
            node.nodeName() == "Exchange"
            and "product_name" in node.schema().catalogString()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if is_full_row_shuffle
            else 0
        )
        children = node.children()
        return records_written + sum(
            count_shuffled_lines(children.apply(i)) for i in range(children.size())
        )

    def write_with_metrics(writer, *args, **kwargs):
        with overridden(
            writer._df.sparkSession, {"spark.sql.adaptive.enabled": "false"}
        ):
            plan = writer._df.select("*")._jdf.queryExecution().executedPlan()
            plan.execute().count()
        counts.append(count_shuffled_lines(plan))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "200"}):
        yield counts
