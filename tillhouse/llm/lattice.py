"""Subword segmentation lattices and the forward-backward algorithm in log space.

Nodes are byte offsets within a word and edges are pieces. Each pass is vectorised across all words
in a batch and advances one offset at a time.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillhouse.llm.batches import (
    flatten_to_bytes,
    sizes_to_segment_ids,
    rebatch_by_size,
)

_LATTICE_BATCH_BYTES = 2**20
_ROOT_STATE = 1


def word_log_probabilities(
    words: pa.Array, pieces: tuple[bytes, ...], scores: np.ndarray
) -> np.ndarray:
    """Return each word's natural log probability, marginalised over all segmentations."""
    log_probs = [
        lattice.forward(scores)[lattice.last]
        for _, lattice in _build_lattices(words, pieces)
    ]
    return np.concatenate([np.empty(0), *log_probs])


def expected_piece_counts(
    words: pa.Array,
    word_counts: np.ndarray,
    pieces: tuple[bytes, ...],
    scores: np.ndarray,
) -> np.ndarray:
    """Return each piece's expected count, weighting segmentations by posterior probability."""
    piece_counts = np.zeros(len(pieces))
    for batch_slice, lattice in _build_lattices(words, pieces):
        forward = lattice.forward(scores)
        backward = lattice.backward(scores)
        log_scale = (np.log(word_counts[batch_slice]) - forward[lattice.last])[
            lattice.word
        ]
        log_edge_counts = (
            (forward + log_scale)[lattice.start]
            + scores[lattice.piece]
            + backward[lattice.end]
        )
        piece_counts += np.bincount(lattice.piece, np.exp(log_edge_counts), len(pieces))
    return piece_counts


class _Lattice:
    """Edges (``start``, ``end``, ``piece``) for a batch of words, sorted by in-word end offset."""

    def __init__(self, words: pa.Array, pieces: tuple[bytes, ...]) -> None:
        transitions, state_to_piece = _build_trie(pieces)
        content, offsets = flatten_to_bytes(words)
        symbols = np.insert(content.astype(np.int64), offsets[1:], 256)
        self.word = sizes_to_segment_ids(np.diff(offsets) + 1)
        self.first, self.last = np.array([offsets[:-1], offsets[1:]]) + np.arange(
            len(words)
        )

        edges = []
        start = np.arange(len(symbols))
        state = np.full(len(symbols), _ROOT_STATE)
        while len(start):
            state = transitions[state, symbols[start + len(edges)]]
            start, state = start[state > 0], state[state > 0]
            matches = np.flatnonzero(state_to_piece[state] >= 0)
            edges.append(
                (
                    start[matches],
                    start[matches] + len(edges) + 1,
                    state_to_piece[state[matches]],
                )
            )

        start, end, piece = map(np.concatenate, zip(*edges))
        offset = end - self.first[self.word[end]]
        order = offset.astype(np.min_scalar_type(offset.max(initial=0))).argsort(
            kind="stable"
        )
        self.start = start[order]
        self.end = end[order]
        self.piece = piece[order]
        self._borders = np.cumsum(np.bincount(offset))

    def forward(self, scores: np.ndarray) -> np.ndarray:
        log_alpha = np.full(len(self.word), -np.inf)
        log_alpha[self.first] = 0
        for lo, hi in pairwise(self._borders):
            np.logaddexp.at(
                log_alpha,
                self.end[lo:hi],
                log_alpha[self.start[lo:hi]] + scores[self.piece[lo:hi]],
            )
        return log_alpha

    def backward(self, scores: np.ndarray) -> np.ndarray:
        log_beta = np.full(len(self.word), -np.inf)
        log_beta[self.last] = 0
        for hi, lo in pairwise(self._borders[::-1]):
            np.logaddexp.at(
                log_beta,
                self.start[lo:hi],
                log_beta[self.end[lo:hi]] + scores[self.piece[lo:hi]],
            )
        return log_beta


def _build_lattices(
    words: pa.Array, pieces: tuple[bytes, ...]
) -> Iterator[tuple[slice, _Lattice]]:
    offset = 0
    for batch in rebatch_by_size(
        [pa.record_batch({"word": words})], "word", _LATTICE_BATCH_BYTES
    ):
        yield slice(offset, offset := offset + len(batch)), _Lattice(
            batch["word"], pieces
        )


@lru_cache(maxsize=1)
def _build_trie(pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return transitions by state and byte (0 if none) and each state's piece id (-1 if none)."""
    states = {b"": _ROOT_STATE}
    for piece in pieces:
        for size in range(1, len(piece) + 1):
            states.setdefault(piece[:size], len(states) + 1)
    transitions = np.zeros((len(states) + 1, 257), np.min_scalar_type(len(states)))
    for prefix, state in list(states.items())[1:]:
        transitions[states[prefix[:-1]], prefix[-1]] = state
    state_to_piece = np.full(len(transitions), -1)
    state_to_piece[[states[piece] for piece in pieces]] = np.arange(len(pieces))
    return transitions, state_to_piece
