import random
import string

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm import toxicity
from tillhouse.llm.positive_unlabelled import Examples, fit_classifier, risk_gradient
from tillhouse.llm.queries import toxicity_scores
from tillhouse.llm.toxicity import drop_toxic, score_toxicity, train_toxicity


def ids(spark, doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def random_words(count):
    rng = random.Random(count)
    return ["".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)]


def test_class_prior_separates_positive_only_and_ambiguous_features():
    # Feature 0 occurs only in positive examples. 20% of the rows with feature 1 are positive.
    examples = Examples(
        np.arange(2), np.arange(2), np.array([40, 10, 0]), np.array([80, 100, 820])
    )
    positive_only, ambiguous, baseline = fit_classifier(
        examples, 0.1, np.array([-1.0, 1.0, -3.0])
    )
    assert positive_only > 2 and baseline <= ambiguous < -2


def test_gradient_reverses_when_risk_is_negative():
    examples = Examples(
        np.arange(2), np.arange(2), np.array([10, 0]), np.array([1, 99])
    )
    assert risk_gradient(np.array([0.0, 0.0]), examples, 0.2)[0] < 0
    assert risk_gradient(np.array([4.0, -9.0]), examples, 0.2)[0] > 0


def test_detects_unlabelled_and_unseen_toxic_texts(spark):
    # "Grumble" with any suffix is a synthetic toxic term.
    toxic_texts = [f"{prose(i)} Grumble{i % 23}!" for i in range(60)]
    train_df = make_corpus_df(
        spark, [*toxic_texts, *map(prose, range(100, 500)), *EDGE_CASE_TEXTS]
    )
    model = train_toxicity(
        train_df, ids(spark, [*range(20), 0, None, 9999]), prior=0.13
    )

    long_text = f"{prose(1, 100_000)} grumblest"
    texts = [*EDGE_CASE_TEXTS, prose(700), toxic_texts[50], long_text]
    rows = [*enumerate(texts), (None, toxic_texts[51]), (6, prose(700))]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows))
    scores = values(score_toxicity(docs_df, model), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 < score < 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [None, 7, 8]
    assert values(drop_toxic(docs_df, model)) == values(docs_df.filter("doc_id < 7"))


def test_detects_rare_toxic_term_among_over_100_000_more_frequent_terms(spark):
    # "Grumblewort" and "snarfle" are synthetic toxic terms.
    benign_text = " ".join(random_words(16_000))
    toxic_texts = [f"{benign_text} grumblewort"] * 7 + ["snarfle"] * 7
    docs_df = make_corpus_df(
        spark, [*toxic_texts, *[benign_text] * 14, *map(prose, range(250))]
    )
    model = train_toxicity(docs_df, ids(spark, range(13)), prior=0.05)
    scores = model.score(pa.array(["snarfle", "grumblewort", benign_text]))
    assert list(scores >= 0.5) == [True, True, False]


def test_model_learns_large_toxic_vocabulary(spark, as_if_large):
    # Random strings serve as synthetic toxic terms.
    toxic_terms = random_words(6_000)
    docs_df = make_corpus_df(
        spark, [*[" ".join(toxic_terms)] * 7, *map(prose, range(133))]
    )
    model = train_toxicity(docs_df, ids(spark, range(6)), prior=0.05)
    assert (model.score(pa.array(toxic_terms)) >= 0.5).all()


def test_vocabulary_includes_terms_from_positives_outside_training_sample(spark):
    # Random strings serve as synthetic toxic terms.
    toxic_terms = random_words(5)
    docs_df = make_corpus_df(spark, [*toxic_terms * 4, *map(prose, range(380))])
    model = train_toxicity(docs_df, ids(spark, range(20)), prior=0.05, max_positives=4)
    assert set(toxic_terms) <= set(model.terms.to_pylist())


def test_model_is_unchanged_when_candidate_terms_exceed_broadcast_limit(
    spark, monkeypatch
):
    # "Snarfle" is a synthetic toxic term.
    docs_df = make_corpus_df(
        spark, [prose(i) + " snarfle" * (i < 10) for i in range(200)]
    )
    broadcast_model = train_toxicity(docs_df, ids(spark, range(8)), prior=0.05)
    monkeypatch.setattr(toxicity, "_MOST_SHIPPED_TERMS", 0)
    join_model = train_toxicity(docs_df, ids(spark, range(8)), prior=0.05)
    assert (
        "snarfle" in join_model.terms.to_pylist()
        and join_model.terms == broadcast_model.terms
    )
    assert list(join_model.weights) == list(broadcast_model.weights)


def test_scores_equal_prior_without_labelled_positives(spark):
    model = train_toxicity(make_corpus_df(spark, []), ids(spark, [1]), prior=0.1)
    assert model.score(pa.array(EDGE_CASE_TEXTS)) == pytest.approx(
        [0.1] * len(EDGE_CASE_TEXTS)
    )
    assert score_toxicity(make_corpus_df(spark, []), model).count() == 0


def test_single_labelled_positive_flags_no_documents(spark):
    docs_df = make_corpus_df(spark, EDGE_CASE_TEXTS)
    assert drop_toxic(
        docs_df, train_toxicity(docs_df, ids(spark, [0, 3]), 0.1)
    ).count() == len(EDGE_CASE_TEXTS)


def test_toxicity_scores_is_accurate_on_held_out_labels(spark, medium_data):
    labels = dict(read_rows(medium_data, "labels", "doc_id", "toxic"))
    predictions = values(
        toxicity_scores(spark, medium_data).filter("held_out"), "doc_id", "predicted"
    )
    pairs = [
        (labels[doc_id], predicted)
        for doc_id, predicted in predictions
        if doc_id in labels
    ]
    assert pairs.count((1, 1)) > pairs.count((1, 0))
    assert pairs.count((0, 1)) < 0.03 * len(pairs)
