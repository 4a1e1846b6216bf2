"""Corpus datasets and helpers for joining results back to documents.

A corpus has at least ``doc_id`` and ``text`` columns. Documents are keyed by ID and text hash, so
that rows with a null or duplicate ID still match their own results.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import Dataset
from tillhouse.operators.joins import Lookup

DOCUMENTS = Dataset(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = Dataset("labels", {"doc_id": "bigint", "toxic": "int"})
BENCHMARK = Dataset("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Dataset("pages", {"page_id": "bigint", "url": "string", "html": "string"})

DOC_KEY = ("doc_id", "text_hash")

_NUM_FOLDS = 5


def select_keyed_texts(docs_df: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and ``text``, replacing null text with an empty string."""
    return docs_df.select(*_key_columns(), _text_or_empty().alias("text"))


def join_results(
    docs_df: DataFrame, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join results on ``DOC_KEY``, nesting input columns in ``row`` to avoid name collisions."""
    return join_null_safe(
        _nest_with_key(docs_df), results_df.hint("merge"), DOC_KEY, how
    )


def exclude_by_key(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Anti-join ``docs_df`` with ``excluded_df`` on ``DOC_KEY``, leaving other rows unchanged.

    The documents are shuffled only if the excluded keys' measured size is too large to broadcast.
    """
    lookup = Lookup(excluded_df.select(*DOC_KEY), DOC_KEY)
    keys_df = (
        F.broadcast(lookup.table)
        if lookup.fits_broadcast
        else lookup.table.hint("merge")
    )
    return join_null_safe(
        _nest_with_key(docs_df), keys_df, DOC_KEY, "left_anti"
    ).select("row.*")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join on shared columns using null-safe equality."""
    right_keys = {name: f"their_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_keys.items())
    )
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def replace_text(joined_df: DataFrame, text: Column) -> DataFrame:
    """Flatten ``row``, updating its text and ``n_chars`` wherever ``text`` is not null."""
    row_schema = joined_df.schema["row"].dataType
    row = F.col("row").withField("text", F.coalesce("new_text", "row.text"))
    if "n_chars" in row_schema.names:
        length = F.char_length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField("n_chars", F.coalesce(length, "row.n_chars"))
    return (
        joined_df.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS).eqNullSafe(fold)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _nest_with_key(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(F.struct("*").alias("row"), *_key_columns())


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("bigint"),
        F.xxhash64(_text_or_empty()).alias("text_hash"),
    ]
