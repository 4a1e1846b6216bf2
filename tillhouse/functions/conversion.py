"""Strict casting of strings to numbers and dates.

A plain cast is too permissive: it parses ``2016`` as a date and ``1.2E+3`` as an amount. Values
must therefore match one of the patterns below first, ignoring leading and trailing spaces.
"""

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MONTH_FIRST_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})"


def safe_cast_sql(column: str, sql_type: str, max_length: int | None = None) -> str:
    """Return SQL that casts a string to ``sql_type``, or null if blank, malformed or too large."""
    if sql_type == "string":
        if max_length is None:
            return column
        return f"IF(length({column}) <= {max_length}, {column}, NULL)"
    if sql_type == "date":
        validated_sql = f"""CASE
            WHEN {_matches_pattern_sql(column, _ISO_DATE_PATTERN)} THEN {column}
            WHEN {_matches_pattern_sql(column, _MONTH_FIRST_DATE_PATTERN)}
                THEN regexp_replace({column}, r'{_MONTH_FIRST_DATE_PATTERN}', '$3-$1-$2')
        END"""
    elif sql_type.startswith("decimal"):
        validated_sql = (
            f"IF({_matches_pattern_sql(column, _DECIMAL_PATTERN)}, {column}, NULL)"
        )
    elif sql_type in ("tinyint", "smallint", "int", "bigint"):
        validated_sql = (
            f"IF({_matches_pattern_sql(column, _INTEGER_PATTERN)}, {column}, NULL)"
        )
    else:
        raise ValueError(
            f"No text form is defined for {sql_type}, the type of {column}"
        )
    return f"try_cast({validated_sql} AS {sql_type})"


def cast_failed_sql(
    raw_col: str, cast_col: str, sql_type: str, required: bool = False
) -> str:
    """Return a SQL predicate for a failed cast. Blank optional numbers and dates do not count."""
    if required:
        return f"{cast_col} IS NULL"
    has_value = (
        f"{raw_col} IS NOT NULL" if sql_type == "string" else f"trim({raw_col}) <> ''"
    )
    return f"{has_value} AND {cast_col} IS NULL"


def _matches_pattern_sql(column: str, pattern: str) -> str:
    return rf"{column} RLIKE r'\A *+{pattern} *+\z'"
