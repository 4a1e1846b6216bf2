"""Skew-resistant lookup joins.

The lookup table is measured first. If it fits the session's broadcast threshold, the input rows
are not shuffled. Otherwise a salted join shuffles both sides, spreading each hot key's rows over
several tasks and replicating its few lookup rows to each of them.
"""

import math
import re
from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tillhouse.execution import run_concurrently, materialize_and_sum
from tillhouse.operators.hot_keys import SALT_COUNT_COLUMN, HotKeys

_SALT_COLUMN = "_salt"
_BYTES_PER_FIELD = 16

# Spark's broadcast threshold is meant for compressed files. Scale it up for in-memory rows.
_EXPANSION_FACTOR = 10
_MAX_BROADCAST_BYTES = 2**30


class Lookup:
    """A lookup table, materialized and measured for joins on the ``on`` columns.

    Null join keys match only in the ``null_safe`` columns. For a table derived from materialized
    data of known size, ``most_bytes`` can give an upper bound. If that bound fits the broadcast
    threshold, the table is used as is.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        null_safe: Collection[str] = (),
        most_bytes: float = math.inf,
    ) -> None:
        threshold = broadcast_threshold(table.sparkSession)
        self.table, size_bytes = (
            (table, most_bytes) if most_bytes <= threshold else pin_and_measure(table)
        )
        self.on = tuple(on)
        self.null_safe = frozenset(null_safe)
        self.fits_broadcast = size_bytes <= threshold


def pin_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and compute an upper bound on its in-memory size in bytes."""
    return materialize_and_sum(df, " + ".join(map(_field_bytes, df.schema)))


def look_up(
    rows: DataFrame, *lookups: Lookup, spread_by: Column | str, how: str = "left"
) -> DataFrame:
    """Join ``rows`` to the lookups in no fixed order, adding their non-key columns for each match.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``spread_by`` is a column
    that varies within a hot key. Its hash gives a deterministic salt, so a retried task sends
    rows to the same partitions. Hot key detection takes an extra pass over the key columns of
    ``rows``, which should therefore be stored or materialized.
    """
    joined = rows
    # Run broadcast joins first, so columns that only they need can be pruned before a shuffle.
    for lookup in sorted(lookups, key=lambda x: not x.fits_broadcast):
        if lookup.fits_broadcast:
            joined = _join(
                joined, F.broadcast(lookup.table), lookup.on, lookup.null_safe, how
            )
        else:
            joined = _salted_join(
                joined, lookup, HotKeys(rows, lookup.on), spread_by, how
            )
    return joined


def filter_by_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str], spread_by: str
) -> DataFrame:
    """Return the rows of a large table whose key appears in ``incoming``.

    The scan skips files outside the incoming key range. Most incoming keys are usually new, so if
    there are too many to broadcast, a key-only join first narrows them to those already stored.
    This often avoids shuffling the table itself.
    """
    keys, stored = run_concurrently(
        stored.sparkSession,
        [
            partial(Lookup, incoming.select(*key).distinct(), key),
            partial(within_bounds, stored, incoming, key),
        ],
    )
    if not keys.fits_broadcast:
        keys = Lookup(keys.table.join(stored.select(*key).distinct(), list(key)), key)
    return look_up(stored, keys, spread_by=spread_by, how="left_semi")


def intersect_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> Lookup:
    """Return the distinct keys in both ``stored`` and ``incoming``. Only keys are shuffled."""
    matched_keys = filter_by_keys(stored.select(*key), incoming, key, spread_by=key[0])
    return Lookup(matched_keys.distinct(), key)


def within_bounds(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Filter ``stored`` to the min/max range of the incoming keys, allowing predicate pushdown."""
    bounds = incoming.agg(*(F.array(F.min(name), F.max(name)) for name in key)).first()
    for name, (low, high) in zip(key, bounds):
        stored = stored.filter(F.col(name).between(low, high))
    return stored


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the in-memory broadcast limit in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    threshold = int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
    return min(_EXPANSION_FACTOR * threshold, _MAX_BROADCAST_BYTES)


def _salted_join(
    rows: DataFrame,
    lookup: Lookup,
    hot_keys: HotKeys,
    spread_by: Column | str,
    how: str,
) -> DataFrame:
    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return hot_keys.mark(df).withColumn(_SALT_COLUMN, salt).drop(SALT_COUNT_COLUMN)

    salted = add_salt(rows, F.pmod(F.xxhash64(spread_by), SALT_COUNT_COLUMN) + 1)
    replicated = add_salt(
        lookup.table, F.explode(F.sequence(F.lit(1), SALT_COUNT_COLUMN))
    )
    join_keys = (*lookup.on, _SALT_COLUMN)
    # Force a sort-merge join: the table is too large to broadcast, whatever the optimizer estimates.
    return _join(
        salted, replicated.hint("merge"), join_keys, lookup.null_safe, how
    ).drop(_SALT_COLUMN)


def _join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    null_safe: Collection[str],
    how: str,
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in on}
    condition = " AND ".join(
        f"{name} {'<=>' if name in null_safe else '='} {alias}"
        for name, alias in key_aliases.items()
    )
    joined = rows.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())


def _field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        value_expr = field.name
    elif isinstance(field.dataType, AtomicType):
        return str(_BYTES_PER_FIELD)
    else:
        value_expr = f"to_json({field.name})"
    return f"{_BYTES_PER_FIELD} + coalesce(octet_length({value_expr}), 0)"
