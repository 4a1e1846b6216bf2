"""Helpers for building synthetic test corpora."""

import random

import pyarrow.parquet as pq

# Edge cases: null, empty, blank, a single word, non-Latin scripts and unusual whitespace.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "One",
    "ÉCOLE Straße İstanbul ΟΔΟΣ 東京 🙂 é",
    "a b   c\n\nd\x0be\r\nf\x00g  h's I'LL <|endoftext|> 3.14,x.",
]

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "text_hash",
    "fingerprint",
    "spans",
    "score",
    "words",
    "new_text",
    "a.b",
]


def prose(seed, words=80, vocab_size=5000):
    """Generate synthetic text with roughly Zipfian word frequencies."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(words))


def make_corpus_df(spark, rows, num_partitions=3):
    """Build a corpus DataFrame from (doc_id, text) tuples, or from texts with their index as ID."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(
        num_partitions
    )


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def read_rows(data_dir, table, *columns):
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]
