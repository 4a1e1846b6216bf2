"""The star schema as non-materialized catalog views that always reflect the current silver table."""

from pyspark.sql import DataFrame

from tillhouse.functions.calendar import date_attributes_sql
from tillhouse.operators.dimensions import Dimension
from tillhouse.plans.warehouse import SILVER, Warehouse
from tillhouse.star.model import DIMENSIONS, fact_columns_sql

VIEW_KEYS = {
    **{f"dim_{dimension.name}": dimension.key for dimension in DIMENSIONS},
    "dim_date": "date_key",
    "fact_sales": "sales_key",
}
"""Maps each gold view to its key column."""

_SEARCH_STEPS = 12

# A view cannot materialize an intermediate result, so it cannot number rows as number_rows does.
# Instead, one member from each of a fixed number of hash buckets becomes a range boundary, giving a
# uniform, deterministic sample. Each member is assigned to a range by binary search, numbered
# within that range, and offset by the row counts of the preceding ranges. Only the boundaries and
# one count per range are ever collected into a single partition.
#
# The single-element explode stops the boundaries from becoming a column of the distinct rows, so
# the optimizer inlines them into the search. HAVING stops it from planning a separate scan for the
# sample, and the range counts come from the numbered members, so both reuse an existing shuffle.
_DIMENSION_VIEW_TEMPLATE = """
WITH members AS (
    SELECT DISTINCT {attributes} FROM {silver}
),
sampled AS (
    SELECT min(struct(hash, member)).member AS border
    FROM (SELECT xxhash64({attributes}) AS hash, struct({attributes}) AS member FROM members)
    GROUP BY pmod(hash, {borders})
    HAVING count(*) > 0
),
bordered AS (
    SELECT member, (SELECT sort_array(collect_list(border)) FROM sampled) AS borders
    FROM (SELECT explode(array(struct({attributes}))) AS member FROM members)
),
ranged AS (
    SELECT member,
           zeroifnull(aggregate(
               array({steps}),
               0,
               (passed, step) -> passed + IF(get(borders, passed + step - 1) <= member, step, 0)
           )) AS range_no
    FROM bordered
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY range_no ORDER BY member) AS place FROM ranged
),
shifts AS (
    SELECT range_no, sum(max(place)) OVER (ORDER BY range_no) - max(place) AS shift
    FROM placed
    GROUP BY range_no
)
SELECT /*+ BROADCAST(shifts) */ shift + place AS {key}, member.*
FROM placed LEFT JOIN shifts USING (range_no)
"""


def publish_gold(warehouse: Warehouse) -> None:
    """Create or replace the five gold views, which return the same rows as ``build_star``."""
    gold_namespace = warehouse.namespace("gold")
    silver_table = warehouse.table(SILVER).name
    definitions = {
        **{
            f"dim_{dim.name}": _dimension_view_sql(silver_table, dim)
            for dim in DIMENSIONS
        },
        "dim_date": _date_view_sql(silver_table),
        "fact_sales": _fact_view_sql(silver_table, gold_namespace),
    }
    for view, definition in definitions.items():
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {gold_namespace}.{view} AS {definition}"
        )


def read_view(warehouse: Warehouse, view: str) -> DataFrame:
    """Read a published gold view."""
    return warehouse.spark.table(f"{warehouse.namespace('gold')}.{view}")


def _dimension_view_sql(silver_table: str, dimension: Dimension) -> str:
    return _DIMENSION_VIEW_TEMPLATE.format(
        silver=silver_table,
        key=dimension.key,
        attributes=", ".join(dimension.attributes),
        borders=2**_SEARCH_STEPS - 1,
        steps=", ".join(str(2**step) for step in reversed(range(_SEARCH_STEPS))),
    )


def _date_view_sql(silver_table: str) -> str:
    attributes = ", ".join(date_attributes_sql("order_date"))
    return f"SELECT {attributes} FROM {silver_table} GROUP BY order_date"


def _fact_view_sql(silver_table: str, gold_namespace: str) -> str:
    """Build the fact view SQL without join hints, as table sizes are unknown at definition time.

    Adaptive query execution broadcasts small dimensions and splits skewed partitions otherwise.
    """
    surrogate_keys, joins = [], []
    for dimension in DIMENSIONS:
        view = f"dim_{dimension.name}"
        join_condition = " AND ".join(
            f"line.{name} {'<=>' if name in dimension.nullable else '='} {view}.{name}"
            for name in dimension.natural_key
        )
        surrogate_keys.append(dimension.key)
        joins.append(f"LEFT JOIN {gold_namespace}.{view} ON {join_condition}")
    joined_sql = f"SELECT line.*, {', '.join(surrogate_keys)} FROM {silver_table} AS line {' '.join(joins)}"
    return f"SELECT {', '.join(fact_columns_sql())} FROM ({joined_sql})"
