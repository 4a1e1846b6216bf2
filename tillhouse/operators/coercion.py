"""Safe type coercion for string columns that reports invalid values instead of raising."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame

from tillhouse.functions.conversion import safe_cast_sql, cast_failed_sql
from tillhouse.schema import Schema


def coerce_types(
    df: DataFrame,
    schema: Schema,
    max_lengths: Mapping[str, int],
    required: Collection[str] = (),
) -> DataFrame:
    """Cast the string columns named in ``schema``. Other columns pass through and come first.

    Values that cannot be cast become null. Blank numbers and dates also become null, but count as
    failures only in ``required`` columns. Two columns are added: ``bad_columns`` lists the failed
    columns, comma-separated, and ``raw`` holds the original strings for rows with any failure.
    """
    cast_exprs = {
        name: safe_cast_sql(name, sql_type, max_lengths.get(name))
        for name, sql_type in schema.items()
    }
    failure_exprs = (
        f"IF({cast_failed_sql(name, cast_exprs[name], sql_type, name in required)}, '{name}', NULL)"
        for name, sql_type in schema.items()
    )
    # Spark's subexpression elimination evaluates repeats in a projection only once per row.
    bad_columns = f"concat_ws(',', {', '.join(failure_exprs)})"
    return df.selectExpr(
        *(name for name in df.columns if name not in schema),
        *(f"{expr} AS {name}" for name, expr in cast_exprs.items()),
        f"{bad_columns} AS bad_columns",
        f"IF({bad_columns} = '', NULL, struct({', '.join(schema)})) AS raw",
    )
