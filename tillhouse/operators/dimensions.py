"""Dimension tables: member extraction, surrogate key assignment and key lookups."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import Lookup, pin_and_measure
from tillhouse.operators.ordering import number_rows


@dataclass(frozen=True)
class Dimension:
    """Column definitions for a dimension table.

    A member is a distinct combination of natural key and descriptive attributes, so a natural key
    with two descriptions has two members.
    """

    name: str
    natural_key: tuple[str, ...]
    description: tuple[str, ...]
    nullable: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.name}_key"

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.natural_key + self.description


def extract_members(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct dimension members in ``rows``, without surrogate keys."""
    return rows.select(*dimension.attributes).distinct()


def extract_all_members(
    rows: DataFrame, dimensions: Sequence[Dimension]
) -> tuple[dict[Dimension, DataFrame], int]:
    """Return the ``extract_members`` result for each dimension, and their total size in bytes.

    The members are materialized in a single scan. The dimensions must not share any columns.
    """
    grouping_sets = [dimension.attributes for dimension in dimensions]
    grouping_flags = [
        F.grouping(dim.attributes[0]).alias(f"not_{dim.name}") for dim in dimensions
    ]
    grouped, size_bytes = pin_and_measure(
        rows.groupingSets(grouping_sets, *chain.from_iterable(grouping_sets)).agg(
            *grouping_flags
        )
    )
    members = {
        dim: grouped.filter(f"not_{dim.name} = 0").select(*dim.attributes)
        for dim in dimensions
    }
    return members, size_bytes


def build_dimension(rows: DataFrame, dimension: Dimension) -> DataFrame:
    """Build a dimension with surrogate keys from 1, in ascending attribute order, nulls first."""
    return number_rows(
        extract_members(rows, dimension), dimension.attributes, dimension.key
    )


def find_new_members(
    rows: DataFrame, existing: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return members missing from ``existing``, with surrogate keys following its highest key."""
    new_members = extract_members(rows, dimension).subtract(
        extract_members(existing, dimension)
    )
    start_key = next_surrogate_key(existing, dimension.key)
    return number_rows(new_members, dimension.attributes, dimension.key, start_key)


def next_surrogate_key(existing: DataFrame, key_col: str) -> int:
    """Return the table's highest key plus one, or 1 if the table is empty."""
    return existing.agg(F.zeroifnull(F.max(key_col))).first()[0] + 1


def key_lookup(
    members: DataFrame, dimension: Dimension, by_description: bool = False
) -> Lookup:
    """Build a surrogate key lookup on the natural key, or on all attributes if ``by_description``.

    A natural key may match multiple members.
    """
    join_keys = dimension.attributes if by_description else dimension.natural_key
    return Lookup(
        members.select(dimension.key, *join_keys), join_keys, dimension.nullable
    )
