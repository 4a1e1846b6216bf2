"""Insert, update and delete by key for Parquet tables, which do not support ``MERGE``."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, materialize, snapshot
from tillhouse.operators.joins import Lookup, look_up, intersect_keys, within_bounds
from tillhouse.sources.tables import Draft, Table

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"


def merge_into(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    compared: Sequence[str] | None = None,
    delete_when: Column | None = None,
) -> DataFrame:
    """Atomically merge changes into the table and return each affected key with its ``action``.

    A change that matches ``delete_when`` deletes its target row. Any other change is inserted, or
    updates its target row if a ``compared`` column differs (by default, any column). No-op changes
    are not returned, and only the affected partitions are rewritten.

    Keys in ``changes`` must be unique and non-null. The search for matches is limited to the range
    between the minimum and maximum key. If the matched keys are small enough to broadcast, new rows
    are shuffled only for the write.
    """
    actions, pending_writes = prepare_merge(table, changes, key, compared, delete_when)
    for pending in pending_writes:
        pending.publish()
    return actions


def prepare_merge(
    table: Table,
    changes: DataFrame,
    key: Sequence[str],
    compared: Sequence[str] | None = None,
    delete_when: Column | None = None,
) -> tuple[DataFrame, list[Draft]]:
    """Stage a ``merge_into`` and return its actions and pending writes (empty for a no-op)."""
    key = list(key)
    target = table.read()
    changes = snapshot(changes)
    compared_values = F.struct(*(compared or table.schema))
    partition_col = F.col(table.partition_by) if table.partition_by else F.lit(0)
    is_delete = F.lit(False) if delete_when is None else delete_when.eqNullSafe(True)

    def semi_join(df: DataFrame, keys: Lookup) -> DataFrame:
        return look_up(df, keys, spread_by=key[0], how="left_semi")

    def anti_join(df: DataFrame, keys: Lookup) -> DataFrame:
        return look_up(df, keys, spread_by=key[0], how="left_anti")

    matched_keys = intersect_keys(target, changes, key)
    matched_rows = semi_join(
        within_bounds(target, matched_keys.table, key), matched_keys
    ).select(
        *key,
        compared_values.alias("_old_values"),
        partition_col.alias("_old_partition"),
    )
    if matched_keys.fits_broadcast:
        joined = semi_join(changes, matched_keys).join(matched_rows, key)
        joined = joined.unionByName(
            anti_join(changes, matched_keys), allowMissingColumns=True
        )
    else:
        joined = changes.join(matched_rows, key, "left")
    is_matched = F.col("_old_values").isNotNull()
    action = (
        F.when(is_delete, F.when(is_matched, DELETED))
        .when(~is_matched, INSERTED)
        .when(compared_values != F.col("_old_values"), UPDATED)
    )
    actions = snapshot(
        joined.select(
            *key,
            action.alias("action"),
            F.array("_old_partition", F.when(action != DELETED, partition_col)).alias(
                "_partitions"
            ),
        ).filter(F.col("action").isNotNull())
    )

    partitions = actions.select(F.explode("_partitions")).dropna().distinct()
    stale_keys = actions.filter(F.col("action") != INSERTED).select(key)
    affected_partitions, stale_lookup, unchanged_lookup = run_concurrently(
        table.spark,
        [
            lambda: [row[0] for row in partitions.collect()],
            lambda: Lookup(stale_keys, key),
            lambda: Lookup(
                matched_keys.table.join(stale_keys.hint("merge"), key, "left_anti"), key
            ),
        ],
    )
    pending_writes = []
    if affected_partitions:
        retained = anti_join(
            target.filter(partition_col.isin(affected_partitions)), stale_lookup
        )
        upserts = anti_join(
            changes.filter(~is_delete).dropna(subset=key), unchanged_lookup
        )
        pending_writes.append(
            table.draft(
                retained.unionByName(upserts.select(*table.schema)), affected_partitions
            )
        )
    return actions.select(*key, "action"), pending_writes


def upsert(table: Table, df: DataFrame, key: Sequence[str]) -> None:
    """Insert or replace rows by key. Rewrites the whole table, so best suited to summary tables."""
    df = materialize(df.select(*table.schema))
    table.replace(table.read().join(df, list(key), "left_anti").unionByName(df))


def with_actions(
    df: DataFrame,
    actions: DataFrame,
    key: Sequence[str],
    is_written: Column | None = None,
) -> DataFrame:
    """Add an ``action`` column with the merge action for every row of a merged table.

    ``is_written`` is a predicate that no row satisfied before the merge, such as having a later
    timestamp. If it matches every inserted and updated row, only the keys of the less frequent
    action need to be joined, which often avoids shuffling the table.
    """
    counts = Counter(dict(actions.groupBy("action").count().collect()))
    if (
        is_written is None
        or df.filter(is_written).count() != counts[INSERTED] + counts[UPDATED]
    ):
        return df.join(actions, list(key), "left").fillna({"action": UNCHANGED})
    rare_action, common_action = sorted(
        (INSERTED, UPDATED), key=lambda action: counts[action]
    )
    rare_keys = actions.filter(F.col("action") == rare_action).selectExpr(
        *key, "true AS _is_rare"
    )
    action = (
        F.when(F.col("_is_rare"), rare_action)
        .when(is_written, common_action)
        .otherwise(UNCHANGED)
    )
    flagged = look_up(df, Lookup(rare_keys, key), spread_by=key[0])
    return flagged.select(*df.columns, action.alias("action"))
