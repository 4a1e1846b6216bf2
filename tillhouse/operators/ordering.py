"""Global row numbers, tiers and running totals without a single-partition window.

Rows are range-partitioned and sorted. Each partition is then processed independently and offset
by the total of the preceding partitions. ``order_by`` must define a total order, with no ties.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.functions.arithmetic import integer_divide
from tillhouse.operators.joins import Lookup, look_up

Ordering = Sequence[Column | str]

RANGE_ID_COLUMN = "_range"
_POSITION_COLUMN = "_place"

# monotonically_increasing_id() stores the row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1


def range_partition_and_sort(
    df: DataFrame, order_by: Ordering, num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort rows, adding ``RANGE_ID_COLUMN`` and the position in the partition.

    Unless ``num_partitions`` is given, the partition count adapts to the data. The result is
    materialized because Spark samples the range boundaries, which would change on each evaluation.
    """
    partition_args = [num_partitions, *order_by] if num_partitions else order_by
    partitioned = df.repartitionByRange(*partition_args).sortWithinPartitions(*order_by)
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    return materialize(
        partitioned.withColumns(
            {RANGE_ID_COLUMN: F.spark_partition_id(), _POSITION_COLUMN: position}
        )
    )


def number_rows(
    df: DataFrame, order_by: Ordering, output_column: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive ``bigint`` row numbers, beginning at ``start``."""
    partitioned = range_partition_and_sort(df, order_by)
    return partitioned.select(
        (_global_row_number(partitioned) + start).alias(output_column), *df.columns
    )


def rank_with_running_total(
    df: DataFrame, order_by: Ordering, measure: str, rank: str, running_total: str
) -> DataFrame:
    """Add each row's 1-based rank and the running total of ``measure``, including that row."""
    partitioned = range_partition_and_sort(df, order_by)
    running_window = (
        Window.partitionBy(RANGE_ID_COLUMN)
        .orderBy(_POSITION_COLUMN)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns,
        (_global_row_number(partitioned) + 1).alias(rank),
        (
            _range_offset(partitioned, F.sum(measure))
            + F.sum(measure).over(running_window)
        ).alias(running_total),
    )


def number_rows_by_group(
    df: DataFrame, group_by: Sequence[str], order_by: Ordering, output_column: str
) -> DataFrame:
    """Number each group's rows from 1 and add its ``group_size``. Groups may span partitions."""
    numbered = number_rows(df, [*group_by, *order_by], output_column)
    if not group_by:
        return numbered.withColumn("group_size", F.lit(numbered.count()))
    group_stats = numbered.groupBy(*group_by).agg(
        F.min(output_column).alias("_first"), F.count("*").alias("group_size")
    )
    joined = look_up(
        numbered,
        Lookup(group_stats, group_by, null_safe=group_by),
        spread_by=output_column,
    )
    return joined.withColumn(
        output_column, F.col(output_column) - F.col("_first") + 1
    ).drop("_first")


def assign_tiers(
    df: DataFrame,
    order_by: Ordering,
    output_column: str,
    tiers: int = 4,
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign ordered rows to tiers like ``ntile``, separately for each ``within`` group.

    Tiers are numbered from 1 and differ in size by at most one row, with the larger tiers first.
    """
    numbered = number_rows_by_group(df, within, order_by, "_number")
    position = F.col("_number") - 1
    group_size = F.col("group_size")
    base_size = integer_divide(group_size, F.lit(tiers))
    num_large_tiers = group_size % tiers
    tier = F.when(
        position < num_large_tiers * (base_size + 1),
        integer_divide(position, base_size + 1),
    ).otherwise(integer_divide(position - num_large_tiers, base_size))
    return numbered.select(*df.columns, (tier + 1).alias(output_column))


def _global_row_number(partitioned: DataFrame) -> Column:
    return _range_offset(partitioned, F.count("*")) + F.col(_POSITION_COLUMN)


def _range_offset(partitioned: DataFrame, aggregate: Column) -> Column:
    """Sum ``aggregate`` over all preceding partitions. Collects one value per partition."""
    totals = dict(partitioned.groupBy(RANGE_ID_COLUMN).agg(aggregate).collect())
    preceding_totals = (
        totals.get(range_id) or 0 for range_id in range(max(totals, default=0))
    )
    return F.lit(list(accumulate(preceding_totals, initial=0)))[F.col(RANGE_ID_COLUMN)]
