"""Helpers for building small test inputs and comparing results."""

import csv
import math
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa

from tillhouse.schema import LINE_VERSION, ORDER_COLUMNS, ORDER_LINE, RAW_LINE
from tillhouse.verification import expected_sql

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(5,2)": pa.decimal128(5, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(28,4)": pa.decimal128(28, 4),
}

# Defaults for a valid synthetic order line. Tests override individual fields.
_DEFAULT_ORDER_LINE = {
    "order_id": "O1",
    "order_date": "2023-01-07",
    "ship_mode": "Standard Class",
    "customer_id": "C1",
    "customer_name": "Ada",
    "segment": "Consumer",
    "country": "US",
    "city": "Austin",
    "state": "Texas",
    "postal_code": 73301,
    "region": "Central",
    "product_id": "P1",
    "category": "Furniture",
    "sub_category": "Chairs",
    "product_name": "Chair, oak",
    "sales": 100,
    "quantity": 2,
    "discount": 0,
    "profit": 20,
}


def make_order_line(row_id, **overrides):
    """Build an order line as a dict. ``ship_date`` defaults to ``order_date``."""
    record = {"row_id": row_id, **_DEFAULT_ORDER_LINE, **overrides}
    return {"ship_date": record["order_date"], **record}


def make_line_version(bronze_id, row_id, loaded_on="2024-01-01", **overrides):
    return make_order_line(
        row_id, bronze_id=bronze_id, bronze_load_date=loaded_on, **overrides
    )


def make_arrow_table(schema, rows):
    """Build a typed Arrow table from dicts or tuples. Dates and decimals may be strings."""
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.table(
        {
            name: pa.array(
                [_cast_value(row[name], sql_type) for row in records],
                _ARROW_TYPES[sql_type],
            )
            for name, sql_type in schema.items()
        }
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_order_lines_df(spark, rows):
    return make_df(spark, ORDER_LINE, rows)


def generate_versions_df(spark, start_id, count, **overrides):
    """Generate one version per order line, with consecutive IDs and ``bronze_id == row_id``."""
    ids_df = spark.range(start_id, start_id + count).selectExpr(
        "id AS bronze_id", "id AS row_id"
    )
    template_df = make_df(
        spark, LINE_VERSION, [make_line_version(0, 0, **overrides)]
    ).drop(*ids_df.columns)
    return (
        ids_df.crossJoin(template_df.hint("broadcast"))
        .select(*LINE_VERSION)
        .coalesce(1)
    )


def values(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def make_staged_df(spark, *batches):
    rows = [
        {**row, "batch_no": batch_no}
        for batch_no, batch in enumerate(batches, 1)
        for row in batch
    ]
    return make_df(spark, {"batch_no": "int", **RAW_LINE}, rows)


def read_table_values(warehouse, spec, *columns):
    return values(warehouse.table(spec).read(), *columns)


def write_csv(path: Path, rows):
    """Write order lines to a source CSV file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as csv_file:
        writer = csv.DictWriter(csv_file, ORDER_COLUMNS, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def assert_matches_sql(query, spark, data_dir):
    """Assert that a named query matches its reference SQL run in DuckDB.

    Row order is checked only if the SQL has a top-level ``ORDER BY``.
    """
    sql = expected_sql(query)
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        relation = conn.sql(sql)
        column_names = list(relation.columns)
        column_types = list(relation.types)
        expected = relation.fetchall()
    result = query(spark, data_dir).toArrow()
    actual = list(zip(*(column.to_pylist() for column in result.columns)))

    assert result.column_names == column_names
    assert list(map(_get_type_family, result.schema.types)) == list(
        map(_get_type_family, column_types)
    )
    assert len(actual) == len(expected), data_dir
    if "\nORDER BY" not in sql:
        actual.sort(key=_sort_key)
        expected.sort(key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row} in {data_dir}"


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _cast_value(value, sql_type):
    if value is None:
        return None
    if sql_type == "string":
        return str(value)
    if sql_type == "date":
        return date.fromisoformat(str(value))
    if sql_type == "timestamp_ntz":
        return datetime.fromisoformat(str(value))
    return Decimal(str(value)) if sql_type.startswith("decimal") else value


def _get_type_family(column_type):
    """Return the family of an Arrow or DuckDB type.

    Exact types are covered by the tests with hand-computed expected results.
    """
    name = str(column_type).lower().replace("varchar", "string")
    return re.search("int|decimal|double|string|date|timestamp|bool", name)[0]


def _sort_key(row):
    return [(value is not None, 0 if value is None else value) for value in row]


def _values_match(actual, wanted):
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return actual == wanted
