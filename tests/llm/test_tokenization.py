import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import EDGE_CASE_TEXTS, prose
from tillhouse.llm import tokenization
from tillhouse.llm.batches import WHITE_SPACE, Words, rebatch_by_size
from tillhouse.llm.tokenization import Encoder, get_tokenizer_path

FRAGMENTS = [*" \n\t.,'sltA1é́ \u0085 Σ東🙂≮\x1c", "  ", "'ll", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=12
)


@cache
def encoders(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_bytes()
    return Encoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


def assert_same_ids(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), 7)
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert [
        sequence.tolist() for sequence in np.split(token_ids, offsets[1:])[:-1]
    ] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(texts=TEXTS)
def test_token_ids_match_full_text_tokenization(name, texts):
    assert_same_ids(*encoders(name), texts + EDGE_CASE_TEXTS)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_for_latin_characters(name):
    assert_same_ids(
        *encoders(name), [f"{c}a{c} {c}{c}s" for c in map(chr, range(0x250))]
    )


def test_token_ids_are_correct_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 2000)
    for seed in range(8):
        assert_same_ids(*encoders("byte_bpe_50k.json"), [prose(seed, 300)])


def test_encodes_full_texts_when_tokenizer_merges_across_words():
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    tokenizer_json = json.dumps(config).encode()
    assert_same_ids(
        Encoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json), EDGE_CASE_TEXTS
    )


@settings(deadline=None)
@given(texts=TEXTS)
def test_words_are_split_within_each_text(texts):
    texts = [*texts, None]
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:], WHITE_SPACE)
    expected = [(text or "").encode().lower().split() for text in texts]
    assert words.per_text.tolist() == list(map(len, expected))
    assert words.distinct.take(words.codes).to_pylist() == [
        w.decode() for t in expected for w in t
    ]


@given(st.lists(st.lists(st.integers(0, 900), max_size=8), max_size=6))
def test_rebatch_by_size_preserves_rows_and_order(lengths):
    texts = [["x" * length for length in batch_lengths] for batch_lengths in lengths]
    batches = [
        pa.record_batch({"text": pa.array(batch_texts, pa.string())})
        for batch_texts in texts
    ]
    rebatched = [
        batch["text"].to_pylist() for batch in rebatch_by_size(batches, "text", 500)
    ]
    assert sum(rebatched, []) == sum(texts, [])
    assert all(
        batch_texts and len("".join(batch_texts[:-1])) < 500
        for batch_texts in rebatched
    )
