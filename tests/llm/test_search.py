import math
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, values
from tillhouse.llm import wand
from tillhouse.llm.queries import similar_documents
from tillhouse.llm.search import build_index, search
from tillhouse.llm.wand import ShardSearcher


def terms(text):
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force_search(rows, query, k):
    docs = [(doc_id, terms(text)) for doc_id, text in rows]
    avg_doc_length = sum(tf.total() for _, tf in docs) / len(docs)
    doc_freq = Counter(term for _, tf in docs for term in tf)
    idf = {
        term: math.log((len(docs) + 1) / (doc_freq[term] + 0.5))
        for term in terms(query)
    }
    scored = []
    for doc_id, tf in docs:
        norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        score = math.fsum(
            query_tf * idf[term] * 2.2 * tf[term] / (tf[term] + norm)
            for term, query_tf in terms(query).items()
        )
        scored += [(-score, doc_id is None, doc_id)] * (score > 0)
    return [(doc_id, pytest.approx(-score)) for score, _, doc_id in sorted(scored)[:k]]


def make_queries_df(spark, texts):
    return with_conflicting_columns(
        make_corpus_df(spark, texts).withColumnRenamed("doc_id", "query_id")
    )


@pytest.mark.parametrize("pivot_share", [0.4, 1.0])
def test_pruning_skips_most_postings_without_changing_results(monkeypatch, pivot_share):
    monkeypatch.setattr(wand, "_PIVOT_SHARE", pivot_share)
    rng = np.random.default_rng(0)
    has_term = rng.random((300, 5000)) < 0.9 / np.arange(1, 301)[:, None]
    impacts = has_term * rng.integers(1, 5, has_term.shape) / 2
    searcher = ShardSearcher(
        has_term.sum(axis=1),
        has_term.nonzero()[1],
        impacts[has_term],
        np.arange(5000)[::-1],
    )
    read_counts = []
    total_postings = 0
    original_read = searcher._read
    monkeypatch.setattr(
        searcher,
        "_read",
        lambda *args: read_counts.append(args[2].sum()) or original_read(*args),
    )
    for size in [1, 2, 3, 5, 8, 40] * 8:
        term_ids = np.unique((300 ** rng.random(size)).astype(int) - 1)
        weights = 2 * np.rint(1000 * -np.log(has_term[term_ids].mean(axis=1)))
        scores = weights @ impacts[term_ids]
        top_k = np.lexsort((-np.arange(5000), -scores))[:10]
        for min_score in (0, scores[top_k[-1]]):
            hits, hit_scores = searcher.search(term_ids, weights, 10, min_score)
            assert (hits.tolist(), hit_scores.tolist()) == (
                top_k.tolist(),
                scores[top_k].tolist(),
            )
            total_postings += has_term[term_ids].sum()
    assert sum(read_counts) < total_postings / 2


def test_pruning_skips_most_postings_for_document_length_queries(monkeypatch):
    rng = np.random.default_rng(0)
    has_term = rng.random((1000, 2001)) < 20 / np.arange(21, 1021)[:, None]
    impacts = has_term * rng.uniform(0.5, 2, has_term.shape)
    searcher = ShardSearcher(
        has_term.sum(axis=1), has_term.nonzero()[1], impacts[has_term], np.arange(2001)
    )
    read_counts, original_read = [], searcher._read
    monkeypatch.setattr(
        searcher,
        "_read",
        lambda *args: read_counts.append(args[2].sum()) or original_read(*args),
    )
    idf = 2.0**32 * -np.log(has_term.mean(axis=1))
    queries = [
        (term_ids, idf[term_ids], 0)
        for term_ids in map(np.flatnonzero, has_term.T[:300])
    ]

    unbatched_results = [
        searcher.search(term_ids, weights, 10) for term_ids, weights, _ in queries
    ]
    assert (
        sum(read_counts)
        < sum(has_term[term_ids].sum() for term_ids, _, _ in queries) / 15
    )
    for (term_ids, weights, _), *results in zip(
        queries, unbatched_results, searcher.search_each(queries, 10)
    ):
        scores = np.rint(weights[:, None] * impacts[term_ids]).sum(axis=0)
        top_k = np.argsort(-scores, kind="stable")[:10]
        for hits, hit_scores in results:
            assert (hits.tolist(), hit_scores.tolist()) == (
                top_k.tolist(),
                scores[top_k].tolist(),
            )


def test_multi_shard_multi_round_search_matches_brute_force(spark):
    regular_texts = (prose(seed, 5 + seed, 300) for seed in range(120))
    texts = [*EDGE_CASE_TEXTS, *[prose(1)] * 9, *regular_texts, prose(0, 60_000)]
    rows = [(None, prose(1)), (3, "One"), *enumerate(texts)]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    index = build_index(
        docs_df.repartition(2 * spark.sparkContext.defaultParallelism), 2000
    )
    queries = [
        *EDGE_CASE_TEXTS,
        "unknown",
        "w1",
        "w7 w7 w250",
        prose(1),
        prose(500, 400),
    ]
    assert values(search(index, make_queries_df(spark, queries), k=5)) == [
        (query_id, rank, *hit)
        for query_id, query in enumerate(queries)
        for rank, hit in enumerate(brute_force_search(rows, query, 5), 1)
    ]


@pytest.mark.parametrize(
    "texts, asked", [([], ["a"]), (["a"], []), ([None, ""], ["a"])]
)
def test_empty_index_or_query_set_returns_no_hits(spark, texts, asked):
    assert (
        search(
            build_index(make_corpus_df(spark, texts)), make_queries_df(spark, asked)
        ).count()
        == 0
    )


def test_similar_documents_matches_reference_sql(spark, medium_data):
    assert_matches_sql(similar_documents, spark, medium_data)
