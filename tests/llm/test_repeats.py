import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm import repeats
from tillhouse.llm.queries import repeated_passages
from tillhouse.llm.repeats import (
    remove_repeated_spans,
    remaining_bytes,
    find_repeated_spans,
    find_repeated_word_spans,
)


def brute_force_repeats(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        t[start : start + length]
        for _, t in texts
        for start in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        yield doc_id, len(text), len(re.findall(b"x+", repeat_mask)), retained_bytes


def find_repeated_word_offsets(encoded_texts, words):
    """Return the (row index, offset) of every byte in a repeated window of ``words`` words."""
    spans_by_window = defaultdict(set)
    for row_index, text in enumerate(encoded_texts):
        word_matches = list(re.finditer(rb"\S+", text))
        trimmed_word_pattern = re.compile(
            rb"[a-zA-Z0-9\x80-\xff](.*[a-zA-Z0-9\x80-\xff])?"
        )
        variants = [
            (word, trimmed_word_pattern.search(text, *word.span()) or word)
            for word in word_matches
        ]
        for first_variants, last_variants in zip(variants, variants[words - 1 :]):
            for first, last in product(first_variants, last_variants):
                spans_by_window[text[first.start() : last.end()]].add(
                    (row_index, first.start(), last.end())
                )
    duplicate_spans = (
        span for spans in spans_by_window.values() if len(spans) > 1 for span in spans
    )
    return {
        (row_index, offset)
        for row_index, start, end in duplicate_spans
        for offset in range(start, end)
    }


def assert_matches_brute_force(spark, rows, length, **options):
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    actual = values(remaining_bytes(docs, find_repeated_spans(docs, length, **options)))
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(rows, length), key=repr
    )


def test_edge_case_rows_and_passages_at_length_threshold(spark):
    passage = prose(1, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"<{passage[:400]}>",
            f"[{passage[:400]}]",
            f"({passage[500:899]})",
            passage[500:899],
        ),
        *(passage[:200], passage[200:400]),
        *(
            "a" * 400,
            "b" * 401,
            "é" * 90_000,
            prose(2, 12) * 40,
            prose(3, 40_000) + passage[:420],
        ),
    ]
    duplicate_or_null_id_rows = [
        *[(50, prose(4, 150))] * 2,
        (50, prose(5, 150)),
        (None, passage[:450]),
    ]
    rows = [*enumerate(texts), *duplicate_or_null_id_rows]
    assert_matches_brute_force(spark, rows, 400)


def test_skewed_anchors_are_resplit_and_shards_spill(spark, monkeypatch):
    ngram_sizes, original_triage = [], repeats._triage
    monkeypatch.setattr(
        repeats,
        "_triage",
        lambda *args: ngram_sizes.append(args[2]) or original_triage(*args),
    )
    rng, passage = random.Random(0), prose(1, 40)[:49]
    texts = [
        passage.join("".join(rng.choices("abcdefg", k=30)) for _ in "ab")
        for _ in range(60)
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts)], 50, shard_bytes=600, memory_budget=2000
    )
    assert ngram_sizes == [34, 48, 50]


def test_finds_repeats_in_random_text_with_skew_from_duplicates(spark, as_if_large):
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]
    assert_matches_brute_force(
        spark, [*enumerate(texts + ["the very same text"] * 2000)], 14
    )


@pytest.mark.parametrize("shard_bytes", [2**20, 600])
def test_word_spans_match_brute_force(spark, shard_bytes):
    rng = random.Random(2)
    words = ["a ", "é ", "(a ", "é. ", "- ", "a\n"]
    texts = [
        "".join(rng.choices(words, [9, 9, 1, 1, 1, 1], k=size)) for size in range(45)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, "x y " * 40_000]),
        *[(None, prose(4, 12))] * 2,
    ]
    encoded_texts = [(text or "").encode() for _, text in rows]
    repeated_offsets = find_repeated_word_offsets(encoded_texts, 9)
    expected = [
        (
            rows[i][0],
            bytes(
                byte
                for offset, byte in enumerate(text)
                if (i, offset) not in repeated_offsets
            ),
        )
        for i, text in enumerate(encoded_texts)
    ]
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    actual_df = remaining_bytes(docs, find_repeated_word_spans(docs, 9, shard_bytes))
    assert sorted(values(actual_df, "doc_id", "kept"), key=repr) == sorted(
        expected, key=repr
    )


def test_span_removal_respects_utf8_character_boundaries(spark):
    texts = ["keep é 0123456789 東 this", "and ĩ 0123456789 杰 that", None]
    docs = with_conflicting_columns(
        make_corpus_df(spark, texts).selectExpr("*", "-1L AS n_chars")
    )
    deduplicated_df = remove_repeated_spans(docs, find_repeated_spans(docs, 12))
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id", "text", "n_chars") == [
        (0, "keep  this", 10),
        (1, "and  that", 9),
        (2, None, -1),
    ]


def test_empty_corpus_has_no_spans(spark):
    assert find_repeated_spans(make_corpus_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_data):
    rows = sorted(read_rows(small_data, "documents", "doc_id", "text"))
    repeated_offsets = find_repeated_word_offsets(
        [(text or "").encode() for _, text in rows], 51
    )
    word_span_bytes = Counter(i for i, _ in repeated_offsets)
    word_span_counts = Counter(
        i for i, offset in repeated_offsets if (i, offset - 1) not in repeated_offsets
    )
    assert values(repeated_passages(spark, small_data)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            span_count,
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        + (word_span_bytes[i], word_span_counts[i])
        for i, (doc_id, size, span_count, retained_bytes) in enumerate(
            brute_force_repeats(rows, 400)
        )
    ]


def test_query_reports_51_word_repeats_below_byte_threshold(spark, tmp_path):
    passage_51 = prose(1, 51)
    passage_60 = prose(2, 60)
    passage_50 = prose(3, 50)
    long_word = "é" * 200
    assert len(passage_51) < len(passage_60) < 400
    cases = [
        (
            1,
            f"a {passage_51} b {passage_60} c",
            (0, len(passage_51) + len(passage_60), 2),
        ),
        (1, f"d {passage_50} e", (0, 0, 0)),
        (2, f"f {passage_50} g", (0, 0, 0)),
        (None, f"h {passage_51} i", (0, len(passage_51), 1)),
        *[(3, passage_60, (0, len(passage_60), 1))] * 2,
        *[(4, long_word, (400, 0, 0))] * 2,
        (5, None, (0, 0, 0)),
    ]
    make_corpus_df(spark, [case[:2] for case in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report_df = repeated_passages(spark, str(tmp_path))
    actual = values(
        report_df, "doc_id", "n_bytes", "n_removed", "n_word_span_bytes", "n_word_spans"
    )
    expected = [
        (doc_id, len((text or "").encode()), *counts) for doc_id, text, counts in cases
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
