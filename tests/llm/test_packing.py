import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm import packing
from tillhouse.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_documents,
)
from tillhouse.llm.queries import packed_pieces
from tillhouse.llm.tokenization import get_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("byte_bpe_50k.json")


def expected_pieces(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        for piece_index, end in enumerate(sorted(range(len(token_ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def validate_sequence_lengths(pieces):
    lengths_by_sequence = defaultdict(list)
    for sequence_id, offset, length in values(
        pieces, "sequence_id", "offset", "length"
    ):
        assert offset == sum(lengths_by_sequence[sequence_id])
        lengths_by_sequence[sequence_id].append(length)
    return sorted(map(sum, lengths_by_sequence.values()))


@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_decreasing_matches_linear_search(sizes):
    expected = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in expected if load + size <= 20), default=0)
        if best_load:
            expected.remove(best_load)
        expected.append(best_load + size)
    assert sorted(best_fit_decreasing(np.array(sizes, np.int64), 20)[2]) == sorted(
        expected
    )


def test_packs_and_assembles_edge_case_rows_without_losing_tokens(spark, vocabulary):
    texts = [*EDGE_CASE_TEXTS, prose(1, 20_000), " a" * 63, " a" * 64]
    rows = [*enumerate(texts), (None, "x"), (3, "One")]
    pieces = pack_documents(
        with_conflicting_columns(make_corpus_df(spark, rows)),
        vocabulary,
        0,
        capacity=64,
    )
    actual = values(pieces, "doc_id", "piece", "start", "length", "ids")
    assert sorted(actual, key=repr) == sorted(
        expected_pieces(rows, vocabulary, 64), key=repr
    )
    assert max(validate_sequence_lengths(pieces)) == 64

    ids_by_position = {
        row[:2]: row[2] for row in values(pieces, "sequence_id", "offset", "ids")
    }
    for sequence in assemble_sequences(pieces).collect():
        parts = [
            ids_by_position[sequence.sequence_id, offset] for offset in sequence.offsets
        ]
        assert sequence.ids == b"".join(parts)
        assert sequence.offsets == [
            *accumulate((len(part) // 4 for part in parts[:-1]), initial=0)
        ]


@pytest.mark.parametrize("bins_per_group", [500_000, 4])
def test_merges_partially_filled_bins_across_partitions(
    spark, vocabulary, monkeypatch, bins_per_group
):
    monkeypatch.setattr(packing, "_BINS_PER_GROUP", bins_per_group)
    docs = spark.range(16, numPartitions=16).selectExpr(
        "id AS doc_id", "repeat(' a', 7) AS text"
    )
    assert validate_sequence_lengths(
        pack_documents(docs, vocabulary, 0, capacity=128, fan_in=2)
    ) == [128]


def test_does_not_merge_bins_beyond_capacity(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "_BINS_PER_GROUP", 2)
    docs = make_corpus_df(spark, [" a" * 7] * 9 + [" a" * 3])
    assert (
        validate_sequence_lengths(pack_documents(docs, vocabulary, 0, capacity=10))
        == [4] + [8] * 9
    )


def test_empty_corpus_has_no_pieces(spark, vocabulary):
    assert pack_documents(make_corpus_df(spark, []), vocabulary, 0).count() == 0


def test_query_sequence_count_is_near_lower_bound(spark, medium_data, vocabulary):
    pieces = packed_pieces(spark, medium_data)
    rows = read_rows(medium_data, "documents", "doc_id", "text")
    expected = expected_pieces(rows, vocabulary, 2048)
    assert values(pieces, "doc_id", "piece", "start", "length", "ids_crc32") == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    lengths = validate_sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * sum(lengths) / 2048
