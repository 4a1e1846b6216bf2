import io
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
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
from tillhouse.llm.elias_fano import EliasFano
from tillhouse.llm.queries import token_file_contents
from tillhouse.llm.token_files import TokenShard, read_token_files, write_token_files
from tillhouse.llm.tokenization import get_tokenizer_path


@pytest.fixture(scope="module")
def vocabulary():
    return get_tokenizer_path("word_bpe_49k.json")


def expected_contents(ordered_rows, tokenizer_path, end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    offset = 0
    for doc_id, text in ordered_rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [
            end_id
        ]
        yield offset, doc_id, np.array(token_ids, "<u4").tobytes()
        offset += len(token_ids)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), max_size=30),
    st.integers(1, 40),
)
def test_elias_fano_round_trip_preserves_values(base_values, repeats):
    numbers = sorted(base_values * repeats)
    encoded = EliasFano.read(
        io.BytesIO(bytes(EliasFano.encode(np.array(numbers, np.uint64))))
    )
    assert encoded.values(0, len(numbers)).tolist() == numbers
    assert [encoded[index] for index in range(0, len(numbers), 17)] == numbers[::17]


def test_elias_fano_bits_per_value_is_close_to_log2_of_mean_gap():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2048, 100_000))
    encoded = EliasFano.encode(offsets)
    assert 8 * len(bytes(encoded)) / len(offsets) < np.log2(1024) + 2.2
    assert encoded.values(255, 770).tolist() == offsets[255:770].tolist()
    with pytest.raises(ValueError):
        EliasFano.encode(offsets[::-1])


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, as_if_large, tmp_path, vocabulary, end_id
):
    texts = [*EDGE_CASE_TEXTS, prose(0, 30_000), *map(prose, range(40))]
    rows = [
        (None, "no id"),
        (-(2**63), "low"),
        *enumerate(texts),
        *[(2**63 - 1, "twice")] * 2,
    ]
    output_dir = str(tmp_path / "token files")
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows[::-1]))
    write_token_files(docs_df, output_dir, vocabulary, end_id, shard_tokens=500)
    # Simulate an orphan file from a failed attempt, which is not listed in the manifest.
    (tmp_path / "token files" / "tokens-000000-0000-lost.bin").write_bytes(b"junk")
    actual = values(read_token_files(spark, output_dir), "start", "doc_id", "ids")
    assert actual == list(expected_contents(rows, vocabulary, end_id))


def test_shard_supports_random_access(spark, tmp_path, vocabulary):
    rows = [(3 * i, prose(i, i % 30)) for i in range(600)]
    write_token_files(make_corpus_df(spark, rows), str(tmp_path), vocabulary, 2)
    (index_path,) = tmp_path.glob("*.idx")
    shard = TokenShard(str(index_path.with_suffix("")))
    for _, doc_id, token_bytes in list(expected_contents(rows, vocabulary))[::37]:
        assert shard[shard.place_of(doc_id)].astype("<u4").tobytes() == token_bytes
    assert index_path.stat().st_size < 2 * len(rows)
    with pytest.raises(KeyError):
        shard.place_of(4)
    with pytest.raises(FileExistsError):
        write_token_files(make_corpus_df(spark, rows), str(tmp_path), vocabulary, 2)


def test_empty_corpus_round_trip(spark, tmp_path, vocabulary):
    write_token_files(make_corpus_df(spark, []), str(tmp_path), vocabulary, 2)
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_token_file_contents_matches_reference_tokenizer(spark, small_data, vocabulary):
    rows = sorted(read_rows(small_data, "documents", "doc_id", "text"))
    assert values(token_file_contents(spark, small_data)) == [
        (doc_id, offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for offset, doc_id, token_bytes in expected_contents(rows, vocabulary)
    ]
