"""Exact top-k BM25 search over a sharded inverted index.

The index is a table with one row per shard, built within each partition without a shuffle. Term
weights and the mean document length are computed over the whole corpus, so scores are comparable
across shards and merging the per-shard top ``k`` gives the global top ``k``. Shards are searched in
rounds of increasing size, each using the current k-th score as its initial pruning threshold. Tasks
stream queries from the shared folder in blocks, so neither the queries nor the documents need to
fit on one machine.

A term is a run of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.execution import scratch_folder
from tillhouse.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    Batches,
    Words,
    sizes_to_offsets,
    sizes_to_segment_ids,
    lookup_indices,
    rebatch_by_size,
)
from tillhouse.llm.cluster import (
    map_batches,
    checkpoint_to_shared_dir,
    resolve_filesystem,
)
from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.llm.external_memory import stable_argsort
from tillhouse.llm.wand import ShardSearcher
from tillhouse.operators.joins import Lookup, look_up
from tillhouse.sources.folders import Folder

_INDEX_SCHEMA = (
    "part long, doc_ids array<long>, lengths array<long>, terms array<string>, sizes array<long>, "
    "postings binary, frequencies binary"
)
_QUERIES_SCHEMA = "query_id long, terms array<string>, counts array<long>"
_HITS_SCHEMA = "query long, query_id long, doc_id long, score double"
_SCORE_UNIT = 2.0**-32
_QUERIES_PER_BLOCK = 1024
_ROUND_GROWTH = 16


@dataclass(frozen=True)
class _RankingParams:
    k: int
    k1: float
    b: float
    mean_length: float


def build_index(docs: DataFrame, shard_bytes: int = 24 * 2**20) -> DataFrame:
    """Build an inverted index in shards of about ``shard_bytes`` of text. Save it for reuse.

    A null or empty text counts as a document with no terms and never matches. Rows with null or
    duplicate ids are indexed normally, and other columns are ignored.
    """
    index_fn = partial(_index_partition, shard_bytes=shard_bytes)
    return checkpoint_to_shared_dir(
        map_batches(
            select_keyed_texts(docs).select("doc_id", "text"), index_fn, _INDEX_SCHEMA
        )
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, k1: float = 1.2, b: float = 0.75
) -> DataFrame:
    """Return the ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents for each query.

    ``queries`` must have ``query_id`` and ``text`` columns. Each occurrence of a term in a query
    has weight ``ln(1 + (N - df + 0.5) / (df + 0.5))``. Ties are broken by ascending ``doc_id``,
    nulls last. Only documents that share a term with the query match, so a null or empty query, or
    an empty index, returns no rows. Duplicate queries each get their own results.
    """
    spark = index.sparkSession
    num_docs, num_words, num_partitions = index.selectExpr(
        "sum(size(lengths))",
        "sum(aggregate(lengths, 0L, (a, b) -> a + b))",
        "max(part) + 1",
    ).first()
    ranking = _RankingParams(k, k1, b, num_words / num_docs if num_words else 1.0)
    weighted_queries = _weight_query_terms(index, queries, num_docs or 0)
    num_blocks = weighted_queries.count() // _QUERIES_PER_BLOCK + 1
    rank_window = Window.partitionBy("query").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )

    top_hits = spark.createDataFrame([], f"{_HITS_SCHEMA}, rank int").limit(0)
    start = 0
    end = spark.sparkContext.defaultParallelism
    while start < (num_partitions or 0):
        thresholds = top_hits.filter(F.col("rank") == k).select(
            "query", F.col("score").alias("floor")
        )
        folder = (
            Folder(spark, scratch_folder(spark, "queries")).qualified() / "blocks"
        ).path
        weighted_queries.join(thresholds, "query", "left").repartition(
            num_blocks
        ).write.parquet(folder)
        shards = index.filter(F.col("part").between(start, end - 1))
        hits = map_batches(
            shards,
            partial(_search_shards, folder=folder, ranking=ranking),
            _HITS_SCHEMA,
        )
        ranked = hits.union(top_hits.drop("rank")).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        top_hits = checkpoint_to_shared_dir(ranked.filter(F.col("rank") <= k))
        start, end = end, _ROUND_GROWTH * end
    return top_hits.select(
        "query_id", "rank", "doc_id", (F.col("score") * _SCORE_UNIT).alias("score")
    )


def _weight_query_terms(
    index: DataFrame, queries: DataFrame, num_docs: int
) -> DataFrame:
    """Return each query's surrogate key, in-vocabulary ``terms`` and TF-IDF ``weights``."""
    texts = queries.select(
        F.col("query_id").cast("bigint"), F.col("text").cast("string")
    )
    analysed = map_batches(texts, _analyse_queries, _QUERIES_SCHEMA)
    query_terms = checkpoint_to_shared_dir(
        analysed.withColumn("query", F.monotonically_increasing_id())
    ).selectExpr(
        "query", "query_id", "inline(arrays_zip(terms, counts)) AS (term, count)"
    )
    doc_frequencies = (
        index.selectExpr(
            "inline(arrays_zip(terms, sizes)) AS (term, df)", "false AS asked"
        )
        .union(query_terms.selectExpr("term", "0L", "true"))
        .groupBy("term")
        .agg(F.sum("df").alias("df"), F.some("asked").alias("asked"))
        .filter("asked AND df > 0")
    )
    idf = F.log1p((num_docs - F.col("df") + 0.5) / (F.col("df") + 0.5))
    idf_lookup = Lookup(doc_frequencies.select("term", idf.alias("idf")), ["term"])
    weight = (F.col("count") * F.col("idf") / _SCORE_UNIT).alias("weight")
    return checkpoint_to_shared_dir(
        look_up(query_terms, idf_lookup, spread_by="query", how="inner")
        .groupBy("query", "query_id")
        .agg(F.collect_list(F.struct("term", weight)).alias("uses"))
        .selectExpr("query", "query_id", "uses.term AS terms", "uses.weight AS weights")
    )


def _analyse_queries(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        words = Words.of(batch["text"], ASCII_NON_ALPHANUMERIC)
        word_idx, query_idx, counts = words.frequencies()
        order = stable_argsort(query_idx)
        offsets = sizes_to_offsets(np.bincount(query_idx, minlength=len(batch)))
        yield pa.record_batch(
            {
                "query_id": batch["query_id"],
                "terms": pa.ListArray.from_arrays(
                    offsets, words.distinct.take(word_idx[order])
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts[order]),
            }
        )


def _index_partition(batches: Batches, shard_bytes: int) -> Batches:
    for shard in rebatch_by_size(batches, "text", shard_bytes):
        batch_vocabs, lengths, postings = [], [], []
        for batch in rebatch_by_size([shard], "text"):
            words = Words.of(batch["text"], ASCII_NON_ALPHANUMERIC)
            word_idx, doc_idx, counts = words.frequencies()
            batch_postings = (
                word_idx + sum(map(len, batch_vocabs)),
                doc_idx + sum(map(len, lengths)),
                counts,
            )
            postings.append(np.array(batch_postings, "<u4"))
            batch_vocabs.append(words.distinct)
            lengths.append(words.per_text)
        vocabulary = pa.concat_arrays(batch_vocabs).dictionary_encode()
        word_idx, doc_idx, counts = np.concatenate(postings, axis=1)
        term_idx = vocabulary.indices.to_numpy().astype(np.int64)[word_idx]
        order = stable_argsort(term_idx)
        list_columns = {
            "doc_ids": shard["doc_id"],
            "lengths": np.concatenate(lengths),
            "terms": vocabulary.dictionary,
            "sizes": np.bincount(term_idx),
        }
        yield pa.record_batch(
            {
                "part": [TaskContext.get().partitionId()],
                **{
                    name: pa.ListArray.from_arrays([0, len(v)], v)
                    for name, v in list_columns.items()
                },
                "postings": [doc_idx[order].tobytes()],
                "frequencies": [counts[order].tobytes()],
            }
        )


def _search_shards(batches: Batches, folder: str, ranking: _RankingParams) -> Batches:
    for batch in batches:
        for shard in batch.to_struct_array():
            searcher = _open_shard(shard, ranking)
            for queries in _read_query_blocks(folder):
                yield _search_block(shard, searcher, queries, ranking.k)


def _open_shard(shard: pa.StructScalar, ranking: _RankingParams) -> ShardSearcher:
    doc_idx, counts = (
        np.frombuffer(shard[n].as_buffer(), "<u4") for n in ("postings", "frequencies")
    )
    relative_lengths = shard["lengths"].values.to_numpy() / ranking.mean_length
    saturation = ranking.k1 * (1 - ranking.b + ranking.b * relative_lengths)
    impacts = (ranking.k1 + 1) * counts / (saturation[doc_idx] + counts)
    tie_ranks = pc.rank(shard["doc_ids"].values).to_numpy()
    return ShardSearcher(shard["sizes"].values.to_numpy(), doc_idx, impacts, tie_ranks)


def _read_query_blocks(folder: str) -> Batches:
    fs, path = resolve_filesystem(folder)
    for entry in fs.get_file_info(FileSelector(path)):
        if entry.extension == "parquet":
            with pq.ParquetFile(entry.path, filesystem=fs) as file:
                yield from file.iter_batches(_QUERIES_PER_BLOCK, use_threads=False)


def _search_block(
    shard: pa.StructScalar, searcher: ShardSearcher, queries: pa.RecordBatch, k: int
) -> pa.RecordBatch:
    query_terms = queries["terms"].flatten().dictionary_encode()
    term_idx = lookup_indices(query_terms.dictionary, shard["terms"].values)[
        query_terms.indices.to_numpy()
    ]
    ends = np.cumsum(queries["terms"].value_lengths().to_numpy())
    weights = queries["weights"].flatten().to_numpy()
    thresholds = queries["floor"].fill_null(0).to_numpy()
    shard_queries = (
        (indices[indices >= 0], query_weights[indices >= 0], threshold)
        for indices, query_weights, threshold in zip(
            np.split(term_idx, ends), np.split(weights, ends), thresholds
        )
    )
    results = list(searcher.search_each(shard_queries, k))
    query_idx = sizes_to_segment_ids(np.array([len(doc_idx) for doc_idx, _ in results]))
    doc_idx, scores = map(np.concatenate, zip(*results))
    hit_columns = {"doc_id": shard["doc_ids"].values.take(doc_idx), "score": scores}
    query_columns = {
        name: queries[name].take(query_idx) for name in ("query", "query_id")
    }
    return pa.record_batch(query_columns | hit_columns)
