"""A persisted star schema at order line grain, with surrogate keys that are stable across reloads.

Dimensions are append-only: a new combination of attributes adds a member, and members are never
updated or deleted, so external systems can safely store the keys. Duplicate members resolve to
their lowest key. All five tables are published in one atomic commit.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import run_concurrently, snapshot
from tillhouse.operators.dimensions import Dimension, find_new_members
from tillhouse.operators.rules import Constraints, ConstraintViolation
from tillhouse.plans.cleansing import enrich_sales, is_valid, latest_versions, trim_text
from tillhouse.plans.warehouse import TableSpec, Warehouse
from tillhouse.schema import ORDER_COLUMNS
from tillhouse.sources.merge import prepare_merge
from tillhouse.sources.tables import Draft, publish_atomically, read_consistent_snapshot
from tillhouse.star.build import (
    Members,
    StarSchema,
    dim_date,
    build_key_lookups,
    add_surrogate_keys,
)
from tillhouse.star.model import (
    DIM_DATE,
    DIMENSIONS,
    FACT_SALES,
    dimension_schema,
    fact_columns_sql,
)

_FACT_TABLE = TableSpec(
    "gold",
    "stable_fact_sales",
    {**FACT_SALES, "month_key": "int"},
    partition_by="month_key",
    sort_by="sales_key",
    constraints=Constraints("sales_key"),
)
_DATE_TABLE = TableSpec("gold", "stable_dim_date", DIM_DATE)
_DIMENSION_TABLES = {
    dim: TableSpec(
        "gold",
        f"stable_dim_{dim.name}",
        {**dimension_schema(dim), "load_no": "int"},
        "load_no",
    )
    for dim in DIMENSIONS
}


def import_members(warehouse: Warehouse, members: Members) -> None:
    """Import members with externally assigned keys. Any duplicate key fails the whole import."""

    def stage_members(dimension: Dimension) -> Draft:
        table = warehouse.table(_DIMENSION_TABLES[dimension]).under(
            Constraints(dimension.key)
        )
        return table.draft_next(members[dimension])

    publish_atomically(
        run_concurrently(
            warehouse.spark, [partial(stage_members, dim) for dim in members]
        )
    )


def load_stable_star(warehouse: Warehouse, silver: DataFrame) -> None:
    """Add new dimension members and order dates from silver, and overwrite the fact table."""
    date_write, dimension_writes = _extend_dimensions(warehouse, silver)
    _publish(
        [
            warehouse.table(_FACT_TABLE).draft(
                _build_fact_rows(silver, dimension_writes)
            )
        ],
        date_write,
        dimension_writes,
    )


def refresh_stable_star(warehouse: Warehouse, versions: DataFrame) -> DataFrame:
    """Merge bronze versions newer than the star schema and return each changed key's ``action``.

    A line's fact row is upserted if its latest version is valid, and deleted otherwise. Only the
    affected order month partitions are rewritten, and the refresh is idempotent.
    """
    latest = latest_versions(versions.select("bronze_id", *ORDER_COLUMNS))
    flagged = snapshot(latest.withColumn("valid", is_valid()))
    lines = enrich_sales(trim_text(flagged.filter("valid")))
    date_write, dimension_writes = _extend_dimensions(warehouse, lines)

    deletes = flagged.filter("NOT valid").selectExpr(
        "row_id AS sales_key", "true AS removed"
    )
    changes = _build_fact_rows(lines, dimension_writes).unionByName(
        deletes, allowMissingColumns=True
    )
    fact_table = warehouse.table(_FACT_TABLE)
    actions, fact_writes = prepare_merge(
        fact_table, changes, ["sales_key"], delete_when=F.col("removed")
    )
    _publish(fact_writes, date_write, dimension_writes)
    return actions


def read_stable_star(warehouse: Warehouse) -> StarSchema:
    """Read the star schema as of its latest load or refresh."""
    tables = [
        warehouse.table(spec)
        for spec in (_FACT_TABLE, _DATE_TABLE, *_DIMENSION_TABLES.values())
    ]
    fact, dates, *members = (
        df.drop("month_key", "load_no") for df in read_consistent_snapshot(tables)
    )
    return StarSchema(fact, dict(zip(_DIMENSION_TABLES, members)), dates)


def enforce_foreign_keys(fact: DataFrame, members: Members) -> None:
    """Raise ``ConstraintViolation`` if any foreign key is null or missing from its dimension."""

    def count_orphans(dimension: Dimension) -> int:
        key_counts = fact.groupBy(dimension.key).count()
        unmatched = key_counts.join(members[dimension], dimension.key, "left_anti")
        return unmatched.agg(F.sum("count")).first()[0]

    orphan_counts = run_concurrently(
        fact.sparkSession, [partial(count_orphans, dim) for dim in members]
    )
    violations = {
        dimension.key: count
        for dimension, count in zip(members, orphan_counts)
        if count
    }
    if violations:
        raise ConstraintViolation(violations)


def _extend_dimensions(
    warehouse: Warehouse, lines: DataFrame
) -> tuple[Draft, dict[Dimension, Draft]]:
    def stage_new_dates() -> Draft:
        table = warehouse.table(_DATE_TABLE)
        return table.draft(table.read().union(dim_date(lines)).distinct())

    def stage_new_members(dimension: Dimension) -> Draft:
        table = warehouse.table(_DIMENSION_TABLES[dimension])
        return table.draft_next(find_new_members(lines, table.read(), dimension))

    jobs = [stage_new_dates, *(partial(stage_new_members, dim) for dim in DIMENSIONS)]
    date_write, *dimension_writes = run_concurrently(warehouse.spark, jobs)
    return date_write, dict(zip(DIMENSIONS, dimension_writes))


def _build_fact_rows(
    lines: DataFrame, dimension_writes: Mapping[Dimension, Draft]
) -> DataFrame:
    deduplicated_members = {
        dim: pending.whole_table()
        .groupBy(*dim.attributes)
        .agg(F.min(dim.key).alias(dim.key))
        for dim, pending in dimension_writes.items()
    }
    keyed_lines = add_surrogate_keys(
        lines, build_key_lookups(deduplicated_members, by_description=True)
    )
    fact = keyed_lines.selectExpr(*fact_columns_sql())
    return fact.withColumn("month_key", F.expr("int(order_date_key DIV 100)"))


def _publish(
    fact_writes: list[Draft],
    date_write: Draft,
    dimension_writes: Mapping[Dimension, Draft],
) -> None:
    for fact_write in fact_writes:
        enforce_foreign_keys(
            fact_write.read(),
            {dim: pending.whole_table() for dim, pending in dimension_writes.items()},
        )
    publish_atomically([*fact_writes, date_write, *dimension_writes.values()])
