"""Toxicity classifier trained on confirmed toxic documents and the unlabelled corpus.

The terms of a text are its lower-cased words and their prefix stems of several lengths. One pass
over the whole corpus selects the terms that appear to occur only in toxic documents. Their weights
are then fitted by positive-unlabelled learning. Scoring max-pools the term weights, so a toxic term
is not diluted in a long text.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    ASCII_NON_ALPHANUMERIC,
    Batches,
    Words,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_size,
)
from tillhouse.llm.cluster import map_batches, checkpoint_to_shared_dir
from tillhouse.llm.corpus import DOC_KEY, select_keyed_texts, exclude_by_key
from tillhouse.llm.optimization import sigmoid
from tillhouse.llm.positive_unlabelled import Examples, fit_classifier, max_pool_margins
from tillhouse.operators.joins import Lookup, look_up

THRESHOLD = 0.5

_STEM_SIZES = range(3, 10)
# Maximum number of candidate terms to send to the tasks, which then count only those terms. Above
# this limit, the tasks count all terms. The model is the same either way.
_MOST_SHIPPED_TERMS = 1_000_000

# Prior log odds that a term indicates toxicity, and the log odds cutoff for pruning a term.
_PRIOR_ODDS, _HOPELESS = -7.5, -3.0
# A term is also tested against the hypothesis that only this fraction of its documents is toxic.
_AMBIGUITY_THRESHOLD = 0.4


@dataclass(frozen=True)
class ToxicityModel:
    """Log odds per term, followed by a default for texts with no match. Stems end in ``*``."""

    terms: pa.StringArray
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        _, text_idx, term_idx = _find_term_occurrences(texts, self.terms)
        return sigmoid(max_pool_margins(text_idx, term_idx, self.weights, len(texts)))


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_positives: int = 50_000,
    max_unlabelled: int = 300_000,
    max_terms: int | None = None,
) -> ToxicityModel:
    """Train on ``confirmed`` ``doc_id`` values as positives and the corpus as unlabelled data.

    ``prior`` is the fraction of the corpus that is toxic. Each term in at least two confirmed
    documents is scored by its document frequency in the full confirmed set and in the corpus. The
    model keeps all terms that may indicate toxicity, or the top ``max_terms`` if given. Weights are
    fitted on samples of up to ``max_positives`` confirmed documents and about ``max_unlabelled``
    documents from the whole corpus.

    Confirmed ids that are null, duplicates or missing from the corpus have no effect. If there are
    no confirmed documents, every text gets the score ``prior``.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must be between 0 and 1")
    texts = select_keyed_texts(docs)
    confirmed_ids = confirmed.select(F.col("doc_id").cast("bigint")).distinct()
    confirmed_docs = look_up(
        texts, Lookup(confirmed_ids, ["doc_id"]), spread_by="text_hash", how="left_semi"
    )
    confirmed_docs = checkpoint_to_shared_dir(confirmed_docs.select("doc_id", "text"))
    num_confirmed = confirmed_docs.count()
    num_docs = docs.count()
    if not num_confirmed:
        return ToxicityModel(pa.array([], pa.string()), np.log([prior / (1 - prior)]))

    candidates = checkpoint_to_shared_dir(
        _document_frequencies(confirmed_docs)
        .toDF("term", "confirmed")
        .filter("confirmed > 1")
    )
    can_collect = candidates.count() <= _MOST_SHIPPED_TERMS
    candidate_terms = (
        candidates.select("term").toArrow()["term"].combine_chunks()
        if can_collect
        else None
    )
    counts = candidates.join(
        _document_frequencies(texts, candidate_terms).hint("merge"), "term"
    )
    label_frequency = min(num_confirmed / (prior * num_docs), 0.9)
    log_odds = _toxic_term_log_odds(
        F.col("confirmed"), F.col("documents"), prior, label_frequency
    )
    toxic_terms = counts.select("term", log_odds.alias("odds")).filter(
        F.col("odds") > _HOPELESS
    )
    if max_terms is not None:
        toxic_terms = toxic_terms.orderBy(F.desc("odds"), "term").limit(max_terms)
    ranked_terms = toxic_terms.toArrow().sort_by(
        [("odds", "descending"), ("term", "ascending")]
    )
    terms = ranked_terms["term"].combine_chunks()

    sampled_ids = (
        confirmed_docs.select("doc_id")
        .distinct()
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_positives)
    )
    positives = confirmed_docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    unlabelled = texts.filter(
        F.pmod(F.xxhash64(*DOC_KEY), F.lit(num_docs)) < max_unlabelled
    )
    examples = _build_training_examples(positives, unlabelled, terms)
    prior_weights = np.append(
        np.arcsinh(ranked_terms["odds"].to_numpy()), _HOPELESS - 1
    )
    return ToxicityModel(terms, fit_classifier(examples, prior, prior_weights))


def train_from_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a random sample of ``doc_id`` with ``toxic`` as 0 or 1. Null labels are ignored.

    Positive labels are the confirmed examples. Negative labels are only used to estimate the prior.
    """
    num_toxic, num_labelled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    return train_toxicity(
        docs, labels.filter("toxic = 1"), prior=(num_toxic + 1) / (num_labelled + 10)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's key and a ``score`` from 0 to 1, based only on its full text.

    A null or empty text has no terms and gets the lowest score. Rows with null or duplicate ids are
    scored normally, identical texts get identical scores, and an empty corpus returns no rows.
    """
    schema = "doc_id long, text_hash long, score double"
    return map_batches(
        select_keyed_texts(docs), partial(_score_batches, model=model), schema
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below the threshold, unchanged."""
    return exclude_by_key(
        docs, score_toxicity(docs, model).filter(F.col("score") >= threshold)
    )


def _toxic_term_log_odds(
    confirmed_count: Column, total_count: Column, prior: float, label_frequency: float
) -> Column:
    """Return the log odds that all documents with a term are toxic, given the confirmed count."""

    def log_likelihood(toxic_fraction: float) -> Column:
        rate = toxic_fraction * label_frequency
        return confirmed_count * math.log(rate) + (
            total_count - confirmed_count
        ) * math.log1p(-rate)

    return log_likelihood(1) - F.greatest(
        log_likelihood(prior) - _PRIOR_ODDS, log_likelihood(_AMBIGUITY_THRESHOLD) - 1
    )


def _document_frequencies(texts: DataFrame, terms: pa.Array | None = None) -> DataFrame:
    """Count the ``documents`` containing each ``term``, restricted to ``terms`` if given."""

    def count_given_terms(batches: Batches) -> Batches:
        counts = np.zeros(len(terms), np.int64)
        for batch in rebatch_by_size(batches, "text"):
            counts += np.bincount(
                _find_term_occurrences(batch["text"], terms)[2], minlength=len(terms)
            )
        yield pa.record_batch({"term": terms, "documents": counts}).filter(counts > 0)

    def count_all_terms(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            vocabulary, _, term_idx = _find_term_occurrences(batch["text"])
            counts = np.bincount(term_idx, minlength=len(vocabulary))
            yield pa.record_batch({"term": vocabulary, "documents": counts})

    count_fn = count_all_terms if terms is None else count_given_terms
    partial_counts = map_batches(
        texts.select("text"), count_fn, "term string, documents long"
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("documents"))


def _build_training_examples(
    positives: DataFrame, unlabelled: DataFrame, terms: pa.Array
) -> Examples:
    """Return the distinct term sets with their counts in the positive and unlabelled samples."""

    def extract_term_sets(batches: Batches) -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            _, text_idx, term_idx = _find_term_occurrences(batch["text"], terms)
            offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(batch)))
            term_sets = pa.ListArray.from_arrays(offsets, term_idx.astype(np.int32))
            yield pa.record_batch({"terms": term_sets, "known": batch["known"]})

    samples = positives.selectExpr("text", "true AS known")
    samples = samples.union(unlabelled.selectExpr("text", "false AS known"))
    term_set_counts = (
        map_batches(samples, extract_term_sets, "terms array<int>, known boolean")
        .groupBy("terms")
        .agg(
            F.expr("count_if(known) AS positive"),
            F.expr("count_if(NOT known) AS unlabelled"),
        )
        .withColumn("fixed_order", F.xxhash64("terms"))
        .toArrow()
        .sort_by("fixed_order")
    )
    return Examples(
        pc.list_parent_indices(term_set_counts["terms"]).to_numpy(),
        pc.list_flatten(term_set_counts["terms"]).to_numpy(),
        term_set_counts["positive"].to_numpy(),
        term_set_counts["unlabelled"].to_numpy(),
    )


def _score_batches(batches: Batches, model: ToxicityModel) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        yield batch.select(DOC_KEY).append_column(
            "score", pa.array(model.score(batch["text"]))
        )


def _find_term_occurrences(texts: pa.Array, terms: pa.Array | None = None) -> tuple:
    """Return ``terms`` (default: all found) and the text and term index of each distinct match."""
    words = Words.of(texts, ASCII_NON_ALPHANUMERIC)
    lowered = pc.utf8_lower(words.distinct)
    word_lengths = pc.utf8_length(lowered).to_numpy()
    forms = [lowered]
    form_word_idx = [np.arange(len(lowered))]
    for size in _STEM_SIZES:
        form_word_idx.append(np.flatnonzero(word_lengths >= size))
        forms.append(
            pc.utf8_replace_slice(lowered.take(form_word_idx[-1]), size, 2**31 - 1, "*")
        )
    forms = pa.concat_arrays(forms)
    form_word_idx = np.concatenate(form_word_idx)
    terms = forms.unique() if terms is None else terms
    term_idx = pc.index_in(forms, terms).fill_null(-1).to_numpy()

    word_term_pairs = np.sort((form_word_idx << 32 | term_idx)[term_idx >= 0])
    counts = np.bincount(word_term_pairs >> 32, minlength=len(lowered))
    word_idx, text_idx, _ = words.frequencies()
    matched_term_idx = (
        word_term_pairs[
            concat_ranges(sizes_to_offsets(counts)[word_idx], counts[word_idx])
        ]
        & 0xFFFFFFFF
    )
    occurrences = np.sort(text_idx.repeat(counts[word_idx]) << 32 | matched_term_idx)
    occurrences = occurrences[np.diff(occurrences, prepend=-1) > 0]
    return terms, occurrences >> 32, occurrences & 0xFFFFFFFF
