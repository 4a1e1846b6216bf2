import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_executed_plan, values
from tillhouse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tillhouse.llm.queries import benchmark_contamination

# Synthetic benchmark items: a long item, a duplicated short item, and items with no words or a null ID.
QUESTION = " ".join(f"q{i}" for i in range(15))
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, "Émile's  CAT"),
    (9, "Émile s cat"),
    (2, None),
    (3, "?!"),
    (None, "zz"),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [2**20, 250])
def test_find_contamination_returns_expected_matches(spark, benchmark, broadcast_bytes):
    twelve_words, thirteen_words = (
        " ".join(QUESTION.split()[:count]) for count in (12, 13)
    )
    rows = [
        (1, f"x {thirteen_words.upper().replace(' ', ', ')} y"),
        (2, twelve_words),
        (3, f"Émile-s cat; {QUESTION}"),
        (4, "émile s cat"),
        (5, f"{thirteen_words} {prose(5, 247)}"),
        (6, f"{thirteen_words} {prose(6, 248)}"),
        (7, None),
        (None, "zz top"),
        (None, "zz top"),
    ]
    contamination_df = find_contamination(
        make_corpus_df(spark, rows), benchmark, broadcast_bytes=broadcast_bytes
    )
    assert values(
        contamination_df, "doc_id", "n_words", "hit_words", "items", "contaminated"
    ) == [
        (None, 2, [1], [], True),
        (1, 15, [*range(2, 15)], ["10"], True),
        (2, 12, [], [], False),
        (3, 18, [*range(1, 19)], ["10", "9"], True),
        (4, 3, [], [], False),
        (5, 260, [*range(1, 14)], ["10"], True),
        (6, 261, [*range(1, 14)], ["10"], False),
        (7, 0, [], [], False),
    ]


def test_removes_contaminated_documents_or_spans_and_preserves_other_rows(
    spark, benchmark
):
    long_text = prose(1, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"(Keep THIS: {QUESTION}! And that.",
        f"{long_text} {QUESTION}",
    ]
    docs = with_conflicting_columns(
        make_corpus_df(spark, texts).selectExpr("*", "-1L AS n_chars")
    )
    contamination_df = find_contamination(docs, benchmark)

    clean_df = drop_contaminated(docs, contamination_df)
    assert clean_df.columns == docs.columns
    assert values(clean_df) == values(docs.where("doc_id <> 6"))
    assert values(
        remove_contaminated_spans(docs, contamination_df), "doc_id", "text", "n_chars"
    ) == [
        *((doc_id, text, -1) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (6, "(Keep THIS: And that.", 21),
        (7, f"{long_text} ", len(long_text) + 1),
    ]


def test_finds_contamination_at_any_offset(spark, benchmark):
    rows = [(offset, "x " * offset + QUESTION) for offset in range(530)]
    contamination_df = find_contamination(make_corpus_df(spark, rows), benchmark)
    assert values(contamination_df, "doc_id", "hit_words") == [
        (n, [*range(n + 1, n + 16)]) for n, _ in rows
    ]


def test_empty_tables(spark, benchmark):
    assert find_contamination(make_corpus_df(spark, []), benchmark).count() == 0
    contamination_df = find_contamination(
        make_corpus_df(spark, [QUESTION]), benchmark.limit(0)
    )
    assert values(contamination_df, "n_words", "contaminated") == [(15, False)]


def test_query_matches_reference_sql_without_python_udfs(spark, small_data):
    assert_matches_sql(benchmark_contamination, spark, small_data)
    plan = get_executed_plan(benchmark_contamination(spark, small_data))
    assert plan.count("BroadcastHashJoin") == 2 and not re.search(
        "Python|Arrow|Pandas", plan
    )
