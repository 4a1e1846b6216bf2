"""Strict CSV line parsing.

A field that starts with a double quote extends to its closing quote, and a doubled quote inside it
is an escaped quote. Quotes elsewhere are literal, and backslashes always are. Spark's CSV reader
silently repairs malformed quoting, which would let truncated lines through as valid data.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers ensure linear time and constant stack depth on lines of any length.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


def split_fields(line: Column) -> Column:
    """Split a CSV line into field values, or return null if its quoting is malformed."""
    delimited = F.concat(F.lit(","), line)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        delimited.rlike(rf"\A(?:,(?:{_FIELD_PATTERN}))*+\z"),
        F.transform(
            F.regexp_extract_all(delimited, F.lit(f",({_FIELD_PATTERN})")),
            _unquote_field,
        ),
    )


def _unquote_field(field: Column) -> Column:
    unquoted = F.substr(field, F.lit(2), F.length(field) - 2)
    unescaped = F.replace(unquoted, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)
