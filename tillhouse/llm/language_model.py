"""Document probabilities under a unigram subword model, marginalised over all segmentations.

Text is ASCII-lowercased and split on ASCII whitespace. Each word is prefixed with a space, and an
end token follows the last word. Pieces never cross word boundaries, so a document's probability
factorises over its words and each word's score can be reused across occurrences. A smoothed
word-level model provides a baseline for comparison.
"""

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tillhouse.llm.batches import (
    BATCH_BYTES,
    WHITE_SPACE,
    Batches,
    Words,
    sizes_to_offsets,
    sizes_to_segment_ids,
    lookup_indices,
    rebatch_by_size,
)
from tillhouse.llm.cluster import map_batches, checkpoint_to_shared_dir
from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.llm.lattice import expected_piece_counts, word_log_probabilities
from tillhouse.operators.joins import Lookup, look_up

END_TOKEN = ""
"""Sentinel word that marks the end of a document."""

_SMOOTHING = 0.5
_BANDS_PER_DOUBLING = 8
_PARTIAL_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, score double, rare array<string>"


@dataclass(frozen=True)
class PieceModel:
    """A fixed subword vocabulary with natural log probabilities. The end token's score is last."""

    pieces: tuple[bytes, ...]
    scores: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceModel":
        """Load pieces and scores from a SentencePiece model, adding byte fallback pieces.

        Unigram models store log probabilities. BPE models store negated merge ranks, which are
        converted to probabilities using Zipf's law. The end token and unscored pieces get the
        minimum probability.
        """
        processor = SentencePieceProcessor(model_file=path)
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        ids = [
            id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_checks)
        ]
        scores = np.array([processor.get_score(id_) for id_ in ids])
        is_rank_based = np.all(scores == np.rint(scores))
        weights = (
            1 / (1 + np.minimum(-scores, len(processor)))
            if is_rank_based
            else np.exp(scores)
        )

        piece_weights = defaultdict(
            float, {bytes([byte]): weights.min() for byte in range(256)}
        )
        for id_, weight in zip(ids, weights):
            piece = processor.id_to_piece(id_).replace("▁", " ").encode().lower()
            if b" " not in piece[1:]:
                piece_weights[piece] += weight
        weights = np.array([*piece_weights.values(), weights.min()])
        return cls(tuple(piece_weights), np.log(weights / weights.sum()))

    def log10_probabilities(self, words: pa.Array) -> np.ndarray:
        scores = word_log_probabilities(_prepend_space(words), self.pieces, self.scores)
        return np.where(pc.equal(words, END_TOKEN), self.scores[-1], scores) / np.log(
            10
        )


def count_words(docs: DataFrame) -> DataFrame:
    """Return a checkpointed table of each ``word`` and its ``count``, including ``END_TOKEN``."""
    counts = map_batches(
        select_keyed_texts(docs).select("text"),
        _count_batches,
        "word string, count long",
    )
    return checkpoint_to_shared_dir(
        counts.groupBy("word").agg(F.sum("count").alias("count"))
    )


def adapt_scores(
    model: PieceModel,
    counts: DataFrame,
    rounds: int = 2,
    prior_strength: float = 10_000,
) -> PieceModel:
    """Adapt piece scores to a corpus by expectation-maximisation, keeping the vocabulary fixed.

    The initial scores act as a prior worth ``prior_strength`` pseudo-counts, so an empty corpus
    leaves them unchanged.
    """
    prior_counts = prior_strength * np.exp(model.scores)
    end_count = (
        counts.filter(F.col("word") == END_TOKEN)
        .agg(F.zeroifnull(F.sum("count")))
        .first()[0]
    )
    words = counts.filter(F.col("word") != END_TOKEN)
    for _ in range(rounds):
        batch_fn = partial(_e_step_batches, model=model)
        expected = map_batches(words, batch_fn, "piece long, uses double")
        expected = expected.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        piece_counts = prior_counts.copy()
        piece_counts[expected["piece"].to_numpy()] += expected["uses"].to_numpy()
        piece_counts[-1] += end_count
        model = replace(model, scores=np.log(piece_counts / piece_counts.sum()))
    return model


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    counts: DataFrame,
    max_broadcast_words: int = 200_000,
) -> DataFrame:
    """Score each document under the subword model and a word-level baseline.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.
    Tokens are the words plus the end token. ``score`` is the text's log10 probability under the
    model; ``base_score`` uses the word ``counts`` with additive smoothing of 0.5. Up to
    ``max_broadcast_words`` short, frequent words are broadcast. The rest are joined, which keeps
    counts exact without shuffling frequent words.

    Null or blank text is scored as just the end token. Null and duplicate ids are scored normally,
    and other columns are ignored. An empty corpus returns no rows. If ``counts`` is empty, every
    token is out of vocabulary.
    """
    total_tokens, vocab_size = counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()
    frequent = _select_most_frequent_words(
        counts.filter(F.octet_length("word") <= 32), max_broadcast_words
    ).toArrow()
    words = frequent["word"].combine_chunks()
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (model, words, frequent["count"].to_numpy(), model.log10_probabilities(words))
    )
    batch_fn = partial(_score_batches, shared=broadcast)
    scored = map_batches(
        select_keyed_texts(docs).select("doc_id", "text"),
        batch_fn,
        _PARTIAL_SCORES_SCHEMA,
    )
    scored = checkpoint_to_shared_dir(
        scored.withColumn("row", F.monotonically_increasing_id())
    )

    rare_words = scored.select("row", F.explode("rare").alias("word"))
    log_correction = F.log10(F.col("count") / _SMOOTHING + 1)
    corrections = (
        look_up(rare_words, Lookup(counts, ["word"]), spread_by="row", how="inner")
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(log_correction).alias("gain"))
    )
    log_denominator = float(np.log10(total_tokens + _SMOOTHING * (vocab_size + 1)))
    base_score = (
        F.col("log_counts") + F.zeroifnull("gain") - F.col("n_tokens") * log_denominator
    )
    return scored.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        F.lit(total_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        "score",
    )


def _select_most_frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words, taking only whole log-frequency bands."""
    band = F.floor(_BANDS_PER_DOUBLING * F.log2("count"))
    for band_id, n_words in sorted(
        counts.groupBy(band).count().collect(), reverse=True
    ):
        if (limit := limit - n_words) < 0:
            return counts.filter(band > band_id)
    return counts


def _tokenize(texts: pa.Array) -> Words:
    words = Words.of(texts, WHITE_SPACE)
    codes = np.insert(words.codes, np.cumsum(words.per_text), len(words.distinct))
    return Words(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        codes,
        words.per_text + 1,
    )


def _prepend_space(words: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(words, 0, 0, " ")


def _count_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "text", 2 * BATCH_BYTES):
        tokens = _tokenize(batch["text"])
        yield pa.record_batch(
            {"word": tokens.distinct, "count": np.bincount(tokens.codes)}
        )


def _e_step_batches(batches: Batches, model: PieceModel) -> Batches:
    piece_counts = np.zeros(len(model.pieces))
    for batch in batches:
        words = _prepend_space(batch["word"])
        word_counts = batch["count"].to_numpy()
        piece_counts += expected_piece_counts(
            words, word_counts, model.pieces, model.scores
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts > 0]}
    )


def _score_batches(batches: Batches, shared: Broadcast) -> Batches:
    """Score texts, assuming a zero count for non-broadcast words and listing them in ``rare``."""
    model, frequent_words, frequent_counts, frequent_scores = shared.value
    for batch in rebatch_by_size(batches, "text", 2 * BATCH_BYTES):
        tokens = _tokenize(batch["text"])
        indices = lookup_indices(tokens.distinct, frequent_words)
        counts = np.append(frequent_counts, 0)[indices]
        scores = np.append(frequent_scores, 0)[indices]
        scores[indices < 0] = model.log10_probabilities(
            tokens.distinct.filter(indices < 0)
        )

        text_idx = sizes_to_segment_ids(tokens.per_text)
        is_rare = (indices < 0)[tokens.codes]
        n_rare = np.bincount(text_idx[is_rare], minlength=len(batch))
        rare_words = tokens.distinct.take(tokens.codes[is_rare])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": tokens.per_text,
                "n_known": tokens.per_text - n_rare,
                "log_counts": np.bincount(
                    text_idx, np.log10(counts + _SMOOTHING)[tokens.codes]
                ),
                "score": np.bincount(text_idx, scores[tokens.codes]),
                "rare": pa.ListArray.from_arrays(sizes_to_offsets(n_rare), rare_words),
            }
        )
