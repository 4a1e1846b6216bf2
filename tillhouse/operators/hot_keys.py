"""Skew detection: find hot keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import materialize

SALT_COUNT_COLUMN = "_parts"

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLES_PER_SALT = 3
_BUCKETS_PER_TASK = 4


def shuffle_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets needed to hash work evenly across shuffle partitions."""
    return _BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions"))


class HotKeys:
    """The hot keys of a DataFrame, each with the number of salts to split it across.

    A key's salt count is based on its share of the rows times ``shuffle_bucket_count``. There are
    always fewer hot keys than buckets, so the list is safe to broadcast for any input. Shares are
    estimated from a sample, which affects data distribution but never a job's results.
    """

    def __init__(self, rows: DataFrame, key: Sequence[str]) -> None:
        self._names = {name: f"_hot_{name}" for name in key}
        counts = (
            rows.select(*key)
            .withColumnsRenamed(self._names)
            .sample(fraction=_SAMPLE_FRACTION, seed=0)
            .groupBy(*self._names.values())
            .count()
        )
        share = F.col("count") / counts.agg(F.sum("count")).scalar()
        salt_count = F.least(
            F.ceil(share * shuffle_bucket_count(rows.sparkSession)),
            F.floor(F.col("count") / _MIN_SAMPLES_PER_SALT),
        )
        self._parts = materialize(
            counts.withColumn(SALT_COUNT_COLUMN, salt_count)
            .filter(F.col(SALT_COUNT_COLUMN) > 1)
            .drop("count")
        )

    def total_parts(self) -> int:
        """Return the total salt count across all hot keys, or 0 if there are none."""
        return self._parts.agg(F.zeroifnull(F.sum(SALT_COUNT_COLUMN))).first()[0]

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``SALT_COUNT_COLUMN`` by joining on the key columns. It is 1 for non-hot keys."""
        join_condition = " AND ".join(
            f"{name} <=> {alias}" for name, alias in self._names.items()
        )
        return (
            rows.join(F.broadcast(self._parts), F.expr(join_condition), "left")
            .withColumn(SALT_COUNT_COLUMN, F.coalesce(SALT_COUNT_COLUMN, F.lit(1)))
            .drop(*self._names.values())
        )
