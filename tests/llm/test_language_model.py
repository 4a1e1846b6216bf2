import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm.language_model import (
    PieceModel,
    adapt_scores,
    count_words,
    score_documents,
)
from tillhouse.llm.lattice import expected_piece_counts, word_log_probabilities
from tillhouse.llm.queries import document_likelihoods
from tillhouse.llm.tokenization import get_tokenizer_path

TOY_PIECE_PROBABILITIES = {b"a": 0.3, b"b": 0.2, b"ab": 0.25, b"bb": 0.1, b"abab": 0.15}


@pytest.fixture(scope="module")
def model():
    return PieceModel.from_sentencepiece(get_tokenizer_path("piece_bpe_32k.model"))


def enumerate_segmentations(word):
    if not word:
        return [[]]
    prefixes = (piece for piece in TOY_PIECE_PROBABILITIES if word.startswith(piece))
    return [
        [piece, *rest]
        for piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


def tokenize(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_baseline_scores(rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total()
    denominator = total + 0.5 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(math.log10((count + 0.5) / denominator) for count in token_counts)
        yield doc_id, len(token_counts), sum(
            map(bool, token_counts)
        ), total, pytest.approx(score, rel=1e-10)


def reference_forward_score(text, model):
    """Compute the log10 likelihood with one forward pass over the full text rather than per word."""
    normalized_text = b"".join(b" " + word for word in tokenize(text)[:-1])
    scores = dict(zip(model.pieces, model.scores))
    log_probs = [0.0]
    for end in range(1, len(normalized_text) + 1):
        path_scores = [
            log_probs[start] + scores.get(normalized_text[start:end], -np.inf)
            for start in range(end)
        ]
        log_probs.append(np.logaddexp.reduce(path_scores))
    return (log_probs[-1] + model.scores[-1]) / math.log(10)


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=9).map(str.encode), max_size=6))
def test_lattice_probabilities_and_expected_counts_match_brute_force(words):
    word_probs, piece_counts = [], Counter()
    for word in words:
        paths = [
            (path, math.prod(map(TOY_PIECE_PROBABILITIES.get, path)))
            for path in enumerate_segmentations(word)
        ]
        word_probs.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            piece_counts.update(
                {piece: 3 * path.count(piece) * prob / word_probs[-1] for piece in path}
            )
    word_array = pa.array(words, pa.binary())
    scores = np.log(list(TOY_PIECE_PROBABILITIES.values()))
    assert np.exp(
        word_log_probabilities(word_array, tuple(TOY_PIECE_PROBABILITIES), scores)
    ) == pytest.approx(word_probs)
    actual = expected_piece_counts(
        word_array, np.full(len(words), 3), tuple(TOY_PIECE_PROBABILITIES), scores
    )
    assert actual == pytest.approx(
        [piece_counts[piece] for piece in TOY_PIECE_PROBABILITIES]
    )


def test_scores_edge_case_rows_when_most_words_are_not_broadcast(
    spark, as_if_large, model
):
    training_texts = [*EDGE_CASE_TEXTS, *map(prose, range(20))]
    texts = [*EDGE_CASE_TEXTS, prose(30, 30), prose(31, 100_000), "z" * 20_000]
    rows = [(None, "w1 w2"), (0, None), *enumerate(texts)]
    docs = with_conflicting_columns(make_corpus_df(spark, rows))
    scored_rows = values(
        score_documents(
            docs, model, count_words(make_corpus_df(spark, training_texts)), 3
        )
    )
    assert [row[:5] for row in scored_rows] == list(
        reference_baseline_scores(rows, training_texts)
    )
    assert [row[5] for row in scored_rows[:-2]] == pytest.approx(
        [reference_forward_score(text, model) for _, text in rows[:-2]]
    )
    assert all(-math.inf < row[5] < -10_000 for row in scored_rows[-2:])


def test_adaptation_increases_held_out_likelihood(spark, model):
    adapted_model = adapt_scores(
        model, count_words(make_corpus_df(spark, list(map(prose, range(200)))))
    )
    assert np.exp(adapted_model.scores).sum() == pytest.approx(1)
    assert reference_forward_score(
        prose(999, 40), adapted_model
    ) > 0.5 * reference_forward_score(prose(999, 40), model)


def test_empty_tables(spark, model):
    counts_df = count_words(make_corpus_df(spark, []))
    assert adapt_scores(model, counts_df, rounds=1).scores == pytest.approx(
        model.scores
    )
    assert score_documents(make_corpus_df(spark, []), model, counts_df).count() == 0
    scored_df = score_documents(make_corpus_df(spark, ["new"]), model, counts_df)
    assert values(scored_df.drop("score")) == [(0, 2, 0, 0, 0.0)]


def test_query_excludes_held_out_fold_from_training(spark, small_data):
    rows = sorted(read_rows(small_data, "documents", "doc_id", "text"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows}
    scored_df = document_likelihoods(spark, small_data)
    training_texts = [text for doc_id, text in rows if not held_out[doc_id]]
    assert values(scored_df.drop("held_out", "score")) == list(
        reference_baseline_scores(rows, training_texts)
    )
    assert dict(values(scored_df.filter("score < 0"), "doc_id", "held_out")) == held_out
