"""String helpers. "Space" means U+0020 only; tabs and other whitespace are treated as text."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def trim_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that trims leading and trailing spaces."""
    return {name: F.trim(name) for name in columns}


def sql_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def fold_case(text: Column | str) -> Column:
    """Lowercase Unicode text and normalize the Greek final sigma to the standard sigma."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def fold_ascii_case(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, _ASCII_UPPER, _ASCII_UPPER.lower())
