"""Detect and remove benchmark contamination in a corpus using only DataFrame functions.

Only ASCII letters are lowercased, and a word is a run of ASCII letters, digits and non-ASCII
characters. An n-gram (the ``window`` column) is ``ngram_size`` consecutive words of a benchmark
item, or all words of a shorter item. A document word is a hit if it lies within a matching n-gram.

The n-grams are broadcast as two hash sets. The first holds the hashes of their leading words and
cheaply filters out nearly every position. The second holds the full n-grams to verify each match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize, snapshot
from tillhouse.llm.corpus import (
    DOC_KEY,
    lower_ascii,
    select_keyed_texts,
    replace_text,
    join_results,
    exclude_by_key,
)

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_LEADING_WORDS = 4
_WORDS_PER_CHUNK = 256
_BYTES_PER_WINDOW = 96


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    max_words_per_hit: int = 20,
    broadcast_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Measure each document's n-gram overlap with a benchmark of ``item_id`` and ``text``.

    Returns one row per document with its key, ``n_words``, ``hit_words`` (1-based positions), the
    matching ``items`` (as sorted strings), and ``contaminated``, which is true if at least one word
    in ``max_words_per_hit`` is a hit. If the estimated size of the n-grams exceeds
    ``broadcast_bytes``, they are split into shards of that size and the corpus is scanned once per
    shard.

    Null or empty text in either input has no words and never matches. An item with a null id
    produces hits but is not listed in ``items``. Duplicate items count once, and rows with the same
    ``doc_id`` and text are reported once. Other columns are ignored. If the benchmark is empty, no
    document is contaminated.
    """
    ngrams_df = materialize(_build_benchmark_ngrams(benchmark_df, ngram_size))
    payload_bytes = F.octet_length("window") + F.octet_length(F.to_json("items"))
    min_size, total_bytes = ngrams_df.agg(
        F.min("size"), F.sum(payload_bytes + _BYTES_PER_WINDOW)
    ).first()
    prefix_len = min(min_size or ngram_size, _LEADING_WORDS)
    num_shards = -(-(total_bytes or 1) // broadcast_bytes)

    chunks_df = _stretches(docs_df, ngram_size)
    shard_id = F.pmod(F.xxhash64("window"), F.lit(num_shards))
    scans = [
        _find_ngram_matches(chunks_df, ngrams_df.filter(shard_id == i), prefix_len)
        for i in range(num_shards)
    ]
    # Run all but one scan eagerly, so that only one shard is broadcast at a time.
    hits_df = reduce(DataFrame.union, map(snapshot, scans[1:]), scans[0])
    overlap_df = hits_df.groupBy(*DOC_KEY).agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        _collect_array_union("hit_words").alias("hit_words"),
        _collect_array_union("items").alias("items"),
    )
    num_hits = F.size("hit_words").cast("bigint")
    return overlap_df.withColumn(
        "contaminated",
        (num_hits > 0) & (max_words_per_hit * num_hits >= F.col("n_words")),
    )


def drop_contaminated(docs_df: DataFrame, contamination_df: DataFrame) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, leaving other rows unchanged."""
    return exclude_by_key(docs_df, contamination_df.filter("contaminated"))


def remove_contaminated_spans(
    docs_df: DataFrame, contamination_df: DataFrame
) -> DataFrame:
    """Remove hit words and their trailing separators from each document, keeping all rows."""
    hits_df = contamination_df.filter(F.size("hit_words") > 0).select(
        *DOC_KEY, "hit_words"
    )
    words = F.regexp_extract_all(
        "row.text", F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    tokenized_df = join_results(docs_df, hits_df).withColumn(
        "words", F.when(F.isnotnull("hit_words"), words)
    )
    clean_positions = F.array_except(
        F.sequence(F.lit(1), F.array_size("words")), "hit_words"
    )
    clean_text = F.concat(
        F.regexp_extract("row.text", f"^[{_SEPARATORS}]*", 0),
        F.array_join(
            F.transform(
                clean_positions, lambda position: F.element_at("words", position)
            ),
            "",
        ),
    )
    return replace_text(tokenized_df, clean_text)


def _build_benchmark_ngrams(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return each distinct n-gram (``window``), its ``size`` in words and its source ``items``."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), _extract_words().alias("words")
    )
    length = F.least(F.size("words"), F.lit(ngram_size))
    return (
        items_df.filter(F.size("words") > 0)
        .withColumn(
            "position", F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
        )
        .withColumn("size", length)
        .groupBy(_ngram_at_position().alias("window"), "size")
        .agg(F.collect_set("item_id").alias("items"))
    )


def _stretches(docs_df: DataFrame, ngram_size: int) -> DataFrame:
    """Split each document into overlapping word chunks, so rows exploded by position stay small."""
    starts = F.sequence(F.lit(0), F.size("all_words"), F.lit(_WORDS_PER_CHUNK))
    chunks = F.transform(
        starts,
        lambda start: F.slice(
            "all_words", start + 1, _WORDS_PER_CHUNK + ngram_size - 1
        ),
    )
    return (
        select_keyed_texts(docs_df)
        .select(*DOC_KEY, _extract_words().alias("all_words"))
        .select(*DOC_KEY, F.size("all_words").alias("n_words"), F.posexplode(chunks))
        .selectExpr(
            *DOC_KEY, "n_words", f"pos * {_WORDS_PER_CHUNK} AS before", "col AS words"
        )
    )


def _find_ngram_matches(
    chunks_df: DataFrame, ngrams_df: DataFrame, prefix_len: int
) -> DataFrame:
    """Return a row per n-gram match, plus sentinel rows at position 0 that carry ``n_words``."""
    position = F.col("position")
    prefix_hash = _hash_leading_words(F.split("window", " "), F.lit(1), prefix_len)
    prefixes_df = ngrams_df.select(prefix_hash.alias("lead"), "size").distinct()
    hashed_ngrams_df = ngrams_df.select(
        F.xxhash64("window").alias("window_hash"), "window", "items"
    )
    last_position = F.least(F.size("words"), F.lit(_WORDS_PER_CHUNK))
    candidates_df = (
        chunks_df.withColumn("position", F.explode(F.sequence(F.lit(0), last_position)))
        .withColumn(
            "lead",
            F.when(
                position > 0, _hash_leading_words(F.col("words"), position, prefix_len)
            ),
        )
        .join(F.broadcast(prefixes_df), "lead", "left")
        .filter((position == 0) | (position + F.col("size") - 1 <= F.size("words")))
        .select(
            *DOC_KEY,
            "n_words",
            "before",
            "position",
            "size",
            _ngram_at_position().alias("seen"),
        )
    )
    is_exact_match = (F.xxhash64("seen") == F.col("window_hash")) & (
        F.col("seen") == F.col("window")
    )
    return (
        candidates_df.join(F.broadcast(hashed_ngrams_df), is_exact_match, "left")
        .filter((position == 0) | F.col("window").isNotNull())
        .withColumn("first", F.col("before") + position)
        .selectExpr(
            *DOC_KEY,
            "n_words",
            "sequence(first, first + size - 1) AS hit_words",
            "items",
        )
    )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        lower_ascii(F.col("text")), F.lit(f"[^{_SEPARATORS}]+"), 0
    )


def _ngram_at_position() -> Column:
    return F.array_join(F.slice("words", F.col("position"), F.col("size")), " ")


def _hash_leading_words(words: Column, position: Column, prefix_len: int) -> Column:
    return F.xxhash64(
        *(F.get(words, position + (offset - 1)) for offset in range(prefix_len))
    )


def _collect_array_union(column_name: str) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column_name))))
