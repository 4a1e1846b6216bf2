"""Date keys and calendar attributes, independent of locale and time zone.

The ``_sql`` variants return SQL strings so that view definitions can also use them.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# English names, ordered to match Spark's month() and dayofweek(). Using date formatting instead
# would depend on the session time zone.
_MONTHS = "January February March April May June July August September October November December"
_WEEKDAYS = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday"


def date_key_sql(date_expr: str) -> str:
    """Return SQL that converts a date to a yyyyMMdd integer key."""
    return f"year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr})"


def date_attributes_sql(date_expr: str) -> list[str]:
    """Return the select list for a date dimension. In Spark, Sunday is 1 and Saturday is 7."""
    return [
        f"{date_key_sql(date_expr)} AS date_key",
        f"{date_expr} AS full_date",
        f"year({date_expr}) AS year",
        f"quarter({date_expr}) AS quarter",
        f"month({date_expr}) AS month",
        f"{_name_lookup_sql(f'month({date_expr})', _MONTHS)} AS month_name",
        f"day({date_expr}) AS day",
        f"{_name_lookup_sql(f'dayofweek({date_expr})', _WEEKDAYS)} AS day_name",
        f"int(dayofweek({date_expr}) IN (1, 7)) AS is_weekend",
    ]


def year_from_date_key(date_key: str) -> Column:
    """Extract ``year`` from a date key without joining the date dimension."""
    return F.expr(f"int({date_key} DIV 10000) AS year")


def month_from_date_key(date_key: str) -> Column:
    """Extract ``month`` from a date key without joining the date dimension."""
    return F.expr(f"int({date_key} DIV 100 % 100) AS month")


def month_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMM integer key."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_index(date_col: Column | str) -> Column:
    """Return the months since January of year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return F.make_date(F.floor(index / 12), index % 12 + 1, F.lit(1))


def month_name(month_expr: str) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return F.expr(_name_lookup_sql(month_expr, _MONTHS))


def _name_lookup_sql(index_expr: str, names: str) -> str:
    return f"element_at(split('{names}', ' '), {index_expr})"
