"""Compaction of small partitions in append-only tables.

Consecutive partitions are merged under their highest partition value, which preserves both the
partition order and the value assigned to the next append.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently
from tillhouse.sources.tables import Table

TARGET_FILE_BYTES = 128 * 2**20
COMPACTION_INTERVAL = 16

_MIN_FILE_SIZE_RATIO = 0.75


def compact(
    table: Table, order_by: Sequence[str], target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Atomically compact small files into files of about ``target_bytes``, sorted by ``order_by``.

    Partitions whose files are already large enough are skipped. The new files are published only
    if their row count and checksum match the originals.
    """
    sizes = {
        value: directory.file_sizes() for value, directory in table.partitions().items()
    }

    def has_small_files(value: int) -> bool:
        return sum(sizes[value]) < _MIN_FILE_SIZE_RATIO * target_bytes * len(
            sizes[value]
        )

    to_replace, compacted_dfs = [], []
    for run in (
        list(run) for is_small, run in groupby(sizes, has_small_files) if is_small
    ):
        file_sizes = [size for value in run for size in sizes[value]]
        if (num_files := -(-sum(file_sizes) // target_bytes)) < len(file_sizes):
            to_replace += run
            compacted_dfs.append(
                _as_one(table, run, _read_partitions(table, run), num_files, order_by)
            )
    if compacted_dfs:
        write = table.draft(reduce(DataFrame.union, compacted_dfs), set(to_replace))
        versions = (
            _read_partitions(table, to_replace),
            write.read().drop(table.partition_by),
        )
        expected, actual = run_concurrently(
            table.spark, [partial(_count_and_checksum, df) for df in versions]
        )
        if expected != actual:
            raise RuntimeError(f"Compacting would change the rows of {table.name}")
        write.publish()


def compact_old_partitions(
    table: Table,
    order_by: Sequence[str],
    every: int = COMPACTION_INTERVAL,
    reduce_rows: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> None:
    """Run tiered compaction to keep the partition count logarithmic in the number of appends.

    Call after each append. Partitions are merged after ``every`` appends, the results are merged
    after ``every`` such compactions, and so on, which limits write amplification. The latest
    partition is excluded so that its write can be retried. ``reduce_rows`` may reduce the merged
    rows to a smaller, equivalent set.
    """
    partitions = table.partitions()
    latest, span = max(partitions, default=0), 1
    while latest and latest % (span * every) == 0:
        span *= every
    run = [value for value in partitions if latest - span <= value < latest]
    if len(run) > 1:
        num_files = (
            sum(sum(partitions[value].file_sizes()) for value in run)
            // TARGET_FILE_BYTES
            + 1
        )
        table.replace(
            _as_one(
                table,
                run,
                reduce_rows(_read_partitions(table, run)),
                num_files,
                order_by,
            ),
            run,
        )


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum of ``columns`` that counts duplicates but ignores row order."""
    null_flags = ", ".join(f"isnull({name})" for name in columns)
    return F.expr(
        f"sum(CAST(xxhash64({', '.join(columns)}, {null_flags}) AS decimal(28, 0)))"
    )


def _read_partitions(table: Table, partitions: Sequence[int]) -> DataFrame:
    return (
        table.read()
        .filter(F.col(table.partition_by).isin(partitions))
        .drop(table.partition_by)
    )


def _as_one(
    table: Table,
    run: Sequence[int],
    rows: DataFrame,
    num_files: int,
    order_by: Sequence[str],
) -> DataFrame:
    sorted_df = rows.repartitionByRange(num_files, *order_by).sortWithinPartitions(
        *order_by
    )
    return sorted_df.withColumn(table.partition_by, F.lit(run[-1]))


def _count_and_checksum(rows: DataFrame) -> tuple:
    return tuple(rows.agg(F.count("*"), checksum(rows.columns)).first())
