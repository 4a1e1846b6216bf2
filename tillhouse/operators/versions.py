"""Operators on an append-only history, in which one key can have any number of versions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.hot_keys import SALT_COUNT_COLUMN, HotKeys
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.operators.ordering import RANGE_ID_COLUMN, range_partition_and_sort


def latest_per_key(
    versions: DataFrame, key: Sequence[str], version: Column | str, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``version`` for each key, plus any extra aggregates.

    Partial aggregation leaves one row per key and task before the shuffle, so keys with many
    versions cause no skew. Rows with a null ``version`` are never selected.
    """
    value_columns = [name for name in versions.columns if name not in key]
    latest = F.max_by(F.struct(*value_columns), version).alias("_latest")
    grouped = versions.groupBy(*key).agg(latest, *aggregates)
    aggregate_columns = grouped.columns[len(key) + 1 :]
    original_columns = (
        name if name in key else f"_latest.{name}" for name in versions.columns
    )
    return grouped.select(*original_columns, *aggregate_columns)


def latest_by_version_id(
    versions: DataFrame, key: Sequence[str], version: str
) -> tuple[DataFrame, int]:
    """Return the ``latest_per_key`` rows and their count, given a unique integer ``version``.

    Only keys and ids are aggregated, into a bitmap of the latest ids that filters the stored rows
    without shuffling them. They are shuffled once if the ids are too many or sparse to broadcast.
    """
    word_index = F.shiftright(version, 6)
    bit_mask = F.expr(f"shiftleft(1L, int({version} & 63))")
    latest_ids = versions.groupBy(*key).agg(F.max(version).alias(version))
    bitmap = Lookup(
        latest_ids.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bit_mask).alias("_bits")
        ),
        ["_word"],
    )
    joined = look_up(
        versions.withColumn("_word", word_index), bitmap, spread_by=version, how="inner"
    )
    latest = joined.filter(bit_mask.bitwiseAND(F.col("_bits")) != 0).drop(
        "_word", "_bits"
    )
    return (
        latest,
        bitmap.table.agg(F.zeroifnull(F.sum(F.bit_count("_bits")))).first()[0],
    )


def chain_versions(
    versions: DataFrame,
    key: str,
    version: str,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
) -> DataFrame:
    """Link each row to the previous and next versions of its key.

    Adds a 1-based ``version_no`` and the structs ``previous`` and ``following``, which hold the
    adjacent row's ``version`` and the requested columns, or null if there is no such row.

    Each non-hot key is a single window partition. Hot keys are range-partitioned first; each range
    is windowed separately, and the results are then linked across range boundaries.
    """
    previous_struct = F.struct(version, *previous)
    following_struct = F.struct(version, *following)

    def add_version_links(df: DataFrame, *partition_by: str) -> DataFrame:
        version_window = Window.partitionBy(*partition_by).orderBy(version)
        return df.select(
            "*",
            F.row_number().over(version_window).cast("bigint").alias("version_no"),
            F.lag(previous_struct).over(version_window).alias("previous"),
            F.lead(following_struct).over(version_window).alias("following"),
        )

    hot_keys = HotKeys(versions, [key])
    num_partitions = hot_keys.total_parts()
    if not num_partitions:
        return add_version_links(versions, key)

    with_salt_counts = hot_keys.mark(versions)
    non_hot_rows = with_salt_counts.filter(F.col(SALT_COUNT_COLUMN) == 1).drop(
        SALT_COUNT_COLUMN
    )
    hot_rows = range_partition_and_sort(
        with_salt_counts.filter(F.col(SALT_COUNT_COLUMN) > 1),
        [key, version],
        num_partitions,
    )

    # There is one boundary row per hot key and range, so the broadcast scales with the task count.
    range_window = Window.partitionBy(key).orderBy(RANGE_ID_COLUMN)
    boundaries = hot_rows.groupBy(key, RANGE_ID_COLUMN).agg(
        (F.sum(F.count("*")).over(range_window) - F.count("*")).alias(
            "_versions_before"
        ),
        F.lag(F.max_by(previous_struct, version)).over(range_window).alias("_before"),
        F.lead(F.min_by(following_struct, version)).over(range_window).alias("_after"),
    )
    linked_hot_rows = (
        add_version_links(hot_rows, key, RANGE_ID_COLUMN)
        .join(F.broadcast(boundaries), [key, RANGE_ID_COLUMN])
        .selectExpr(
            *versions.columns,
            "version_no + _versions_before AS version_no",
            "coalesce(previous, _before) AS previous",
            "coalesce(following, _after) AS following",
        )
    )
    return add_version_links(non_hot_rows, key).unionByName(linked_hot_rows)
