"""Exact top-k BM25 search within one shard of an inverted index, using block-max WAND.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). All
posting lists share the same document blocks, so one matrix product sums the block maxima for a
batch of queries. Blocks are very small because a document-length query matches nearly every term
somewhere in a large block, so no block could be skipped.

Documents whose upper bound is below the threshold are pruned. Those with the highest bounds are
scored first to raise the threshold. For the rest, the per-list maxima are accumulated, densest list
first, and the pivot is the list at which the sum approaches the threshold. Lists from the pivot
onwards are scored first; earlier lists are probed only for documents whose bound still reaches the
threshold.

Each term's score contribution is rounded to an integer, so sums are exact in any order and
identical documents tie exactly, even across shards.
"""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np

from tillhouse.llm.batches import sizes_to_offsets, sizes_to_segment_ids, concat_ranges

Query = tuple[np.ndarray, np.ndarray, float]
"""Distinct terms, their weights, and the minimum score for a hit."""

Hits = tuple[np.ndarray, np.ndarray]
"""Documents in descending score order, and their scores."""

_BLOCK = 2
_LONG_LIST_FRACTION = 1 / 16
_CELLS_PER_POSTING = 4
_STRIDE = 16
_QUERY_BATCH_SIZE = 256
_CANDIDATES_PER_HIT = 3

# A late pivot leaves the bound too loose to prune documents, so pivot once the cumulative maxima
# reach this fraction of the threshold. Any fraction up to 1 gives the same result.
_PIVOT_SHARE = 0.4


class ShardSearcher:
    """Searcher over concatenated posting lists of ascending ``docs`` and their ``impacts``.

    ``tie_ranks`` breaks ties between equal scores. Long lists are stored in a dense matrix with
    per-block maxima, using memory proportional to the number of postings. The other lists are
    scanned in full.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        docs: np.ndarray,
        impacts: np.ndarray,
        tie_ranks: np.ndarray,
    ) -> None:
        self._sizes = sizes
        self._starts = sizes_to_offsets(sizes)[:-1]
        self._docs = _sliding_windows(docs, np.intp)
        self._impacts = _sliding_windows(impacts, np.float64)
        self._tie_ranks = tie_ranks
        num_blocks = -(-len(tie_ranks) // _BLOCK)
        self._places = num_blocks * _BLOCK

        long_lists = np.flatnonzero(sizes >= _LONG_LIST_FRACTION * self._places)
        long_lists = long_lists[
            np.argsort(-sizes[long_lists])[
                : _CELLS_PER_POSTING * len(docs) // self._places
            ]
        ]
        self._column = np.full(len(sizes), -1)
        self._column[long_lists] = np.arange(len(long_lists))
        postings = concat_ranges(self._starts[long_lists], sizes[long_lists])
        self._cells = np.zeros((self._places, len(long_lists)))
        self._cells[docs[postings], sizes_to_segment_ids(sizes[long_lists])] = impacts[
            postings
        ]

        maxima = self._cells.reshape(_BLOCK, num_blocks, len(long_lists)).max(axis=0)
        self._list_maxima = maxima.max(axis=0)
        # Inflate by more than the float32 summation error so that no bound is underestimated.
        maxima *= 1 + (len(long_lists) + 4) * 2.0**-23
        self._block_maxima = maxima.astype(np.float32).T

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, min_score: float = 0
    ) -> Hits:
        """Return the top ``k`` hits with a positive score of at least ``min_score``."""
        return next(self.search_each([(terms, weights, min_score)], k))

    def search_each(self, queries: Iterable[Query], k: int) -> Iterator[Hits]:
        """Yield each query's hits. Batching is much faster than calling ``search`` per query."""
        for batch in batched(queries, _QUERY_BATCH_SIZE):
            # The extra last column absorbs the weights of lists that have no block maxima.
            weight_matrix = np.zeros(
                (len(batch), len(self._list_maxima) + 1), np.float32
            )
            for row, (terms, weights, _) in zip(weight_matrix, batch):
                row[self._column[terms]] = weights
            for query, bounds in zip(batch, weight_matrix[:, :-1] @ self._block_maxima):
                yield self._best(query, bounds, k)

    def _best(self, query: Query, block_bounds: np.ndarray, k: int) -> Hits:
        terms, weights, min_score = query
        is_short = self._column[terms] < 0
        scores = np.zeros(self._places)
        self._read(
            scores,
            self._starts[terms[is_short]],
            self._sizes[terms[is_short]],
            weights[is_short],
        )

        bounds = (scores.reshape(_BLOCK, -1) + block_bounds.astype(np.float64)).ravel()
        threshold = max(min_score, 1)
        rounding_margin = len(terms)
        docs = np.flatnonzero(bounds > max(threshold - rounding_margin, 0))
        if not len(docs):
            return docs, scores[docs]
        terms = terms[~is_short]
        weights = weights[~is_short]
        order = np.argsort(weights / self._sizes[terms])
        columns = self._column[terms[order]]
        weights = weights[order]

        if len(docs) > 2 * (num_candidates := _CANDIDATES_PER_HIT * k):
            candidates = docs[
                np.argpartition(bounds[docs], -num_candidates)[-num_candidates:]
            ]
            candidate_scores = scores[candidates] + self._probe(
                candidates, columns, weights
            )
            threshold = max(threshold, np.sort(candidate_scores)[-k])
            docs = docs[bounds[docs] > threshold - rounding_margin]

        prefix_bounds = np.append(
            0, np.cumsum(np.rint(weights * self._list_maxima[columns]))
        )
        pivot = np.searchsorted(prefix_bounds[1:], _PIVOT_SHARE * threshold)
        for lists, remaining_bound in (
            (slice(pivot, None), prefix_bounds[pivot]),
            (slice(pivot), 0),
        ):
            scores[docs] += self._probe(docs, columns[lists], weights[lists])
            docs = docs[scores[docs] + remaining_bound >= threshold]
        top_docs = docs[np.lexsort((self._tie_ranks[docs], -scores[docs]))[:k]]
        return top_docs, scores[top_docs]

    def _read(
        self,
        scores: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add full posting lists to ``scores``. Padding in a list's last stride has weight 0."""
        strides = -(-sizes // _STRIDE)
        offsets = _STRIDE * sizes_to_offsets(strides)
        stride_starts = (starts - offsets[:-1]).repeat(strides) + np.arange(
            0, offsets[-1], _STRIDE
        )
        factors = np.zeros((len(sizes), 2))
        lengths = np.empty((len(sizes), 2), np.intp)
        factors[:, 0], lengths[:, 0], lengths[:, 1] = (
            weights,
            sizes,
            _STRIDE * strides - sizes,
        )
        term_scores = self._impacts[stride_starts].view(np.float64)
        term_scores *= factors.repeat(lengths.ravel())
        np.add.at(
            scores,
            self._docs[stride_starts].view(np.intp),
            np.rint(term_scores, out=term_scores),
        )

    def _probe(
        self, docs: np.ndarray, columns: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each document's partial score from the long lists in ``columns``."""
        term_scores = self._cells.take(docs[:, None] * self._cells.shape[1] + columns)
        term_scores *= weights
        return np.rint(term_scores, out=term_scores).sum(axis=1)


def _sliding_windows(values: np.ndarray, kind: type) -> np.ndarray:
    """Return the ``_STRIDE`` values starting at each index, packed as one item for fast copying."""
    padded = np.concatenate((values, np.zeros(_STRIDE, values.dtype)), dtype=kind)
    return np.ndarray(
        len(values), f"V{_STRIDE * padded.itemsize}", padded, strides=padded.strides
    )
