"""The star schema materialized as physical tables, so reports do not each have to rebuild it."""

from functools import partial

from tillhouse.execution import run_concurrently
from tillhouse.plans.warehouse import TableSpec, Warehouse
from tillhouse.sources.tables import publish_atomically, read_consistent_snapshot
from tillhouse.star.build import StarSchema
from tillhouse.star.model import DIM_DATE, DIMENSIONS, FACT_SALES, dimension_schema

_FACT_TABLE = TableSpec("gold", "stored_fact_sales", FACT_SALES)
_DATE_TABLE = TableSpec("gold", "stored_dim_date", DIM_DATE)
_DIMENSION_TABLES = {
    dimension: TableSpec(
        "gold", f"stored_dim_{dimension.name}", dimension_schema(dimension)
    )
    for dimension in DIMENSIONS
}


def store_star(warehouse: Warehouse, star: StarSchema) -> None:
    """Overwrite all five tables in one atomic commit, so their keys stay consistent."""
    outputs = [(_FACT_TABLE, star.fact), (_DATE_TABLE, star.dates)]
    outputs += [
        (_DIMENSION_TABLES[dimension], members)
        for dimension, members in star.members.items()
    ]
    jobs = [partial(warehouse.table(spec).draft, df) for spec, df in outputs]
    publish_atomically(run_concurrently(warehouse.spark, jobs))


def read_stored_star(warehouse: Warehouse) -> StarSchema:
    """Read the star schema last written by ``store_star``."""
    tables = [
        warehouse.table(spec)
        for spec in (_FACT_TABLE, _DATE_TABLE, *_DIMENSION_TABLES.values())
    ]
    fact, dates, *members = read_consistent_snapshot(tables)
    return StarSchema(fact, dict(zip(_DIMENSION_TABLES, members)), dates)
