"""Profile staged batches before loading them. Nothing here writes to a warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import snapshot
from tillhouse.functions.conversion import safe_cast_sql, cast_failed_sql
from tillhouse.operators.equality import RowEquality
from tillhouse.plans.bronze import (
    CONVERTIBLE_CONDITION,
    REQUIRED_COLUMNS,
    count_batch_rows,
    cast_to_bronze_types,
    filter_history_by_lines,
)
from tillhouse.schema import ORDER_COLUMNS, ORDER_LINE, TEXT_LIMITS

# Sentinel batch number for existing history rows. Sorts before any 32-bit batch number.
_HISTORY_BATCH_NO = -(2**32)


def profile_batches(staged: DataFrame) -> DataFrame:
    """Profile missing, padded, distinct and unconvertible values and max length by batch column.

    Rows are pre-aggregated by value, so each distinct value is checked only once.
    """
    value_counts = (
        staged.unpivot("batch_no", ORDER_COLUMNS, "column_name", "value")
        .groupBy("batch_no", "column_name", "value")
        .agg(F.count("*").alias("copies"))
    )

    def build_failure_sql(name: str) -> str:
        cast_expr = safe_cast_sql("value", ORDER_LINE[name], TEXT_LIMITS.get(name))
        return cast_failed_sql(
            "value", cast_expr, ORDER_LINE[name], name in REQUIRED_COLUMNS
        )

    branches = " ".join(
        f"WHEN '{name}' THEN {build_failure_sql(name)}" for name in ORDER_COLUMNS
    )
    agg_exprs = (
        "sum(copies) AS row_count",
        "sum(IF(value IS NULL, copies, 0)) AS null_count",
        "sum(IF(trim(value) = '', copies, 0)) AS blank_count",
        "sum(IF(trim(value) NOT IN ('', value), copies, 0)) AS padded_count",
        "count(value) AS distinct_count",
        "max(length(value)) AS max_length",
        f"sum(IF(CASE column_name {branches} END, copies, 0)) AS unconvertible_count",
    )
    return value_counts.groupBy("batch_no", "column_name").agg(*map(F.expr, agg_exprs))


def diff_batches(staged: DataFrame, history: DataFrame) -> DataFrame:
    """Dry-run the bronze load and return row counts by outcome for each batch.

    Each row is unconvertible, repeated (a duplicate within its batch), known (a duplicate from the
    history or an earlier batch), changed (an update to an existing order line) or new. Only changed
    and new rows would be appended.
    """
    typed = snapshot(cast_to_bronze_types(staged).drop("raw"))
    incoming = typed.filter(CONVERTIBLE_CONDITION)
    existing = filter_history_by_lines(history, incoming).withColumn(
        "batch_no", F.lit(_HISTORY_BATCH_NO)
    )
    combined = incoming.unionByName(existing, allowMissingColumns=True)

    # Collected sets and row_id windows (after the second grouping) hold at most one item per batch.
    first_batch = F.min("batch_no").over(Window.partitionBy("row_id"))
    outcome_counts = (
        RowEquality(ORDER_LINE)
        .group(combined)
        .agg(F.collect_set("batch_no").alias("sent_in"))
        .selectExpr(
            "row_id", "posexplode(sort_array(sent_in)) AS (times_before, batch_no)"
        )
        .groupBy("batch_no", "row_id")
        .agg(
            F.expr("count_if(times_before > 0) AS known"),
            F.expr("count_if(times_before = 0) AS unseen"),
        )
        .withColumn("is_old_line", first_batch < F.col("batch_no"))
        .groupBy("batch_no")
        .agg(
            F.expr("sum(known) AS known_rows"),
            F.expr("sum(IF(is_old_line, unseen, 0)) AS changed_rows"),
            F.expr("sum(IF(is_old_line, 0, unseen)) AS new_rows"),
        )
    )
    return (
        count_batch_rows(typed)
        .join(outcome_counts, "batch_no", "left")
        .fillna(0)
        .selectExpr(
            "batch_no",
            "read AS staged_rows",
            "rejected AS unconvertible_rows",
            "read - rejected - known_rows - changed_rows - new_rows AS repeated_rows",
            "known_rows",
            "changed_rows",
            "new_rows",
        )
    )


def find_heavy_hitters(
    staged: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find values occurring in at least ``share`` of rows, in one pass with fixed-size sketches.

    Values are trimmed and blanks are ignored. The count error is below ``0.1 * share`` of the row
    count, so a cutoff of ``0.75 * share`` has no false negatives and returns no value with a
    frequency below ``0.5 * share``.
    """
    cutoff = 0.75 * share
    # A frequent-items sketch tracking n values has a count error below 3.5 / n of the row count.
    top_k = int(1 / cutoff) + 2
    max_tracked = int(35 / share)
    sketches = (
        F.expr(
            f"approx_top_k(coalesce(trim({name}), ''), {top_k}, {max_tracked})"
        ).alias(name)
        for name in columns
    )
    return (
        staged.agg(F.count("*").alias("total_rows"), *sketches)
        .unpivot("total_rows", list(columns), "column_name", "frequent")
        .select(
            "column_name",
            F.inline("frequent").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(
            (F.col("key_value") != "")
            & (F.col("approx_rows") >= F.col("total_rows") * cutoff)
        )
    )
