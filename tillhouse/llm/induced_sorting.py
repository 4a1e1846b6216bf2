"""Build suffix and longest common prefix (LCP) arrays by induced sorting in external memory.

The method follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(2013). A suffix is L-type if it is larger than the next one and S-type otherwise. An S-type suffix
that follows an L-type suffix is leftmost S-type (LMS, or S* in the paper). Given the sorted LMS
suffixes, a priority queue yields all L-type suffixes in one ascending pass, each pushed when its
successor is dequeued, and a descending pass then yields the S-type suffixes. The LMS suffixes are
sorted by naming each LMS substring with its rank and recursing on the sequence of ranks.

A queue entry packs a position together with its LCP with the previous entry. Its key encodes the
first symbol, the suffix type and that symbol's run length. Entries are dequeued in batches so that
NumPy can vectorize the work. The queues spill as sequential runs; tables indexed by position are
memory-mapped and paged by the operating system.
"""

from collections.abc import Iterable, Iterator

import numpy as np

from tillhouse.llm.external_memory import ExternalQueue, Workspace, stable_argsort

MAX_RUN_LENGTH = 2**15 - 1

_PREFIX_BITS = 24
_PREFIX_MASK = 2**_PREFIX_BITS - 1
_RUN_BITS = 16
_INT64_MAX = np.iinfo(np.int64).max
_BATCH_SIZE = 2**15

Entries = Iterator[np.ndarray]


def build_suffix_array(
    symbols: np.ndarray, alphabet_size: int, cap: int, workspace: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array in chunks, along with each suffix's LCP with the previous suffix.

    Symbols must be less than ``alphabet_size``, end with a unique 0 sentinel, and repeat at most
    ``MAX_RUN_LENGTH`` times in a row, singly or as a pattern. LCP values are capped at ``cap``.
    """
    if not 0 < cap < _PREFIX_MASK or len(symbols) >= 2**31:
        raise ValueError("Expected fewer than 2**31 symbols and a cap below 2**24")
    for entries in _RecursionLevel(symbols, alphabet_size, workspace).sort(cap):
        yield entries >> _PREFIX_BITS, entries & _PREFIX_MASK


class _RecursionLevel:
    """One level of the recursion, which stores its text as one queue key per position."""

    def __init__(
        self, symbols: np.ndarray, alphabet_size: int, workspace: Workspace
    ) -> None:
        self.space = workspace
        self.alphabet = alphabet_size
        self.keys = _compute_run_keys(symbols, workspace)

    def sort(self, cap: int) -> Entries:
        if len(self.keys) == 1:
            return iter([np.zeros(1, np.int64)])
        position_batches = (
            np.arange(chunk.start, chunk.stop)
            for chunk in self.space.chunks(len(self.keys))
        )
        lms_positions = self.space.concatenate(
            batch[self._is_star(batch)] for batch in position_batches
        )
        ranks, num_ranks = self._name_substrings(lms_positions)
        if num_ranks < len(lms_positions):
            # Each rank represents at least two symbols, so the LCP cap can be halved.
            order = self.space.concatenate(
                _RecursionLevel(ranks, num_ranks, self.space).sort(cap // 2 + 1)
            )
        else:
            order = self.space.zeros(len(lms_positions))
            for chunk in self.space.chunks(len(lms_positions)):
                order[ranks[chunk]] = np.arange(chunk.start, chunk.stop) << _PREFIX_BITS
        return self._induce_all(
            self._star_entries(lms_positions, order, cap), step=1, cap=cap
        )

    def _is_star(self, positions: np.ndarray) -> np.ndarray:
        return ~_is_l_type(self.keys[positions]) & _is_l_type(self.keys[positions - 1])

    def _name_substrings(self, lms_positions: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the rank of each LMS substring and the number of distinct ranks.

        An LMS substring spans from one LMS position to the next, and inducing from unsorted LMS
        positions sorts these substrings. With ``step=0``, the LCP field only indicates whether an
        entry's substring equals the previous one.
        """
        seeds = (batch << _PREFIX_BITS | 1 for batch in self.space.scan(lms_positions))
        ranks = self.space.zeros(len(self.keys) // 2 + 1, np.int32)
        last_group = 0
        last_ranked_group = -1
        num_ranks = 0
        for entries in self._induce_all(seeds, step=0, cap=1):
            groups = last_group + np.cumsum(entries & _PREFIX_MASK == 0)
            last_group = groups[-1]
            lms_idx = np.flatnonzero(self._is_star(entries >> _PREFIX_BITS))
            if len(lms_idx):
                counts = num_ranks + np.cumsum(
                    np.diff(groups[lms_idx], prepend=last_ranked_group) > 0
                )
                ranks[entries[lms_idx] >> (_PREFIX_BITS + 1)] = counts - 1
                last_ranked_group = groups[lms_idx[-1]]
                num_ranks = int(counts[-1])
        ranks_in_text_order = (
            ranks[batch >> 1] for batch in self.space.scan(lms_positions)
        )
        return self.space.concatenate(ranks_in_text_order, np.int32), num_ranks

    def _star_entries(
        self, lms_positions: np.ndarray, order: np.ndarray, cap: int
    ) -> Entries:
        """Map the reduced string's sorted suffixes to LMS entries, with LCPs counted in symbols."""
        yield lms_positions[-1:] << _PREFIX_BITS
        for chunk in self.space.chunks(len(order) - 1):
            entries = order[chunk.start : chunk.stop + 1]
            lms_idx = entries >> _PREFIX_BITS
            previous, current = lms_positions[lms_idx[:-1]], lms_positions[lms_idx[1:]]
            lcps = lms_positions[lms_idx[1:] + (entries[1:] & _PREFIX_MASK)] - current
            # Extend each match into the first differing substrings, one run at a time.
            active = np.flatnonzero(lcps < cap)
            while len(active):
                keys, prev_keys = (
                    self.keys[starts[active] + lcps[active]]
                    for starts in (current, previous)
                )
                lcps[active] += _common_run_length(keys, prev_keys)
                active = active[(keys == prev_keys) & (lcps[active] < cap)]
            yield current << _PREFIX_BITS | np.minimum(lcps, cap)

    def _induce_all(self, lms_entries: Entries, step: int, cap: int) -> Entries:
        ascending = self._induce(lms_entries, 1, step, cap)
        l_type_entries = self.space.concatenate(
            entries[_is_l_type(keys)] for keys, entries in ascending
        )
        descending = self._induce(self._reversed(l_type_entries), -1, step, cap)
        return self._reversed(
            self.space.concatenate(entries for _, entries in descending)
        )

    def _reversed(self, entries: np.ndarray) -> Entries:
        carryover = np.zeros(1, np.int64)
        for chunk in reversed(self.space.chunks(len(entries))):
            batch = entries[chunk][::-1]
            yield batch & ~_PREFIX_MASK | np.concatenate(
                (carryover, batch[:-1])
            ) & _PREFIX_MASK
            carryover = batch[-1:]

    def _induce(
        self, seeds: Iterable[np.ndarray], sign: int, step: int, cap: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the seeds and all induced entries in one pass, ascending if ``sign`` is 1."""
        queue = ExternalQueue(self.space)
        for entries in seeds:
            keys = sign * self.keys[entries >> _PREFIX_BITS]
            order = stable_argsort(keys)
            queue.push(keys[order], entries[order])

        last_push_by_symbol = self.space.zeros(self.alphabet)
        lcp_rmq = _PrefixMinima()
        last_key = np.zeros(1, np.int64)
        while queue:
            keys, entries, predecessor_keys, induced_idx = self._take_bulk(queue, sign)
            prev_keys = np.concatenate((last_key, keys[:-1]))
            last_key = keys[-1:]
            lcps = entries & _PREFIX_MASK
            key_starts = np.flatnonzero(keys != prev_keys)
            lcps[key_starts] = step and _common_run_length(
                sign * keys[key_starts], sign * prev_keys[key_starts]
            )
            np.minimum(lcps, cap, out=lcps)

            sources = np.flatnonzero(predecessor_keys > keys)
            sources = sources[stable_argsort(predecessor_keys[sources])]
            induced_keys = predecessor_keys[sources]
            range_ends = lcp_rmq.size + sources
            symbols = sign * induced_keys >> _RUN_BITS
            range_starts = last_push_by_symbol[symbols]
            np.copyto(
                range_starts[1:],
                range_ends[:-1],
                where=induced_keys[1:] == induced_keys[:-1],
            )
            np.maximum.at(last_push_by_symbol, symbols, range_ends)

            # The LCP of adjacent entries with equal keys is one more than that of the suffixes that
            # induced them. LCPs induced within this batch depend on each other, so iterate from an
            # upper bound until they converge.
            tied = np.flatnonzero(keys[induced_idx] == prev_keys[induced_idx])
            while True:
                lcp_rmq.propose(lcps)
                induced_lcps = np.minimum(
                    step + lcp_rmq.minima(range_starts[tied], range_ends[tied]), cap
                )
                if np.array_equal(induced_lcps, lcps[induced_idx[tied]]):
                    break
                lcps[induced_idx[tied]] = induced_lcps
            yield keys, entries & ~_PREFIX_MASK | lcps

            deferred = slice(len(induced_idx), None)
            induced_lcps = step + lcp_rmq.minima(
                range_starts[deferred], range_ends[deferred]
            )
            queue.push(
                induced_keys[deferred],
                self._step_back(entries[sources[deferred]]) | induced_lcps,
            )
            lcp_rmq.accept()

    def _take_bulk(self, queue: ExternalQueue, sign: int) -> tuple[np.ndarray, ...]:
        """Dequeue a batch, adding the entries it induces that sort before the rest of the queue.

        Returns the keys, the entries and the keys of the preceding text positions, all in final
        order, and the indices of the induced entries, whose LCPs are not yet computed.
        """
        batch_size = min(_BATCH_SIZE, self.space.budget // 4 + 1)
        keys, entries = queue.peek(batch_size)
        cutoff_key = keys[-1] if len(keys) < len(queue) else _INT64_MAX
        generations = []
        parents = [np.empty(0, np.int64)]
        offset = 0
        while len(keys):
            predecessor_keys = sign * self.keys[(entries >> _PREFIX_BITS) - 1]
            generations.append((keys, entries, predecessor_keys))
            sources = np.flatnonzero(
                (keys < predecessor_keys) & (predecessor_keys < cutoff_key)
            )
            if offset > 2 * batch_size:
                cutoff_key = predecessor_keys[sources].min(initial=cutoff_key)
                break
            parents.append(offset + sources)
            offset += len(keys)
            keys = predecessor_keys[sources]
            entries = self._step_back(entries[sources]) | _PREFIX_MASK

        queued_keys = generations[0][0]
        num_dequeued = queued_keys.searchsorted(cutoff_key, "right")
        queue.drop(num_dequeued)
        if len(generations) == 1:
            return *generations[0], parents[0]
        keys, entries, predecessor_keys = map(np.concatenate, zip(*generations))
        order = _induced_order(keys, len(queued_keys), np.concatenate(parents))
        order = order[
            : num_dequeued + np.count_nonzero(keys[len(queued_keys) :] < cutoff_key)
        ]
        return (
            keys[order],
            entries[order],
            predecessor_keys[order],
            np.flatnonzero(order >= len(queued_keys)),
        )

    def _step_back(self, entries: np.ndarray) -> np.ndarray:
        """Return entries for the preceding positions with LCPs cleared, wrapping around at 0."""
        predecessors = (entries & ~_PREFIX_MASK) - (1 << _PREFIX_BITS)
        predecessors[predecessors < 0] += len(self.keys) << _PREFIX_BITS
        return predecessors


class _PrefixMinima:
    """Range minimum queries (RMQ) over a growing sequence, retaining only its suffix minima."""

    def __init__(self) -> None:
        self.size = 0
        self._places = np.empty(0, np.int64)
        self._values = np.empty(0, np.int32)
        self._table = np.empty((0, 0), np.int32)

    def propose(self, values: np.ndarray) -> None:
        """Stage values to append. They can be replaced until ``accept`` commits them."""
        width = len(self._values) + len(values)
        self._table = np.empty((width.bit_length(), width), np.int32)
        np.concatenate((self._values, values), out=self._table[0], casting="unsafe")
        for level in range(1, len(self._table)):
            half = 1 << (level - 1)
            prev_row = self._table[level - 1]
            np.minimum(
                prev_row[:-half], prev_row[half:], out=self._table[level, :-half]
            )

    def minima(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each range ``(start, end]``, which must end at a staged value."""
        offset = len(self._places) - self.size + 1
        left = starts + offset
        right = ends + offset
        committed_idx = np.flatnonzero(starts < self.size)
        left[committed_idx] = self._places.searchsorted(starts[committed_idx], "right")
        np.minimum(left, right - 1, out=left)
        level = np.frexp(right - left)[1] - 1
        row_offset = level * self._table.shape[1]
        flat_table = self._table.ravel()
        return np.minimum(
            flat_table[row_offset + left], flat_table[row_offset - (1 << level) + right]
        )

    def accept(self) -> None:
        values = self._table[0]
        start, self.size = self.size, self.size + len(values) - len(self._places)
        suffix_minima = np.minimum.accumulate(values[::-1])[::-1]
        minima_idx = np.append(
            np.flatnonzero(suffix_minima[:-1] < suffix_minima[1:]), len(values) - 1
        )
        self._places = np.concatenate((self._places, np.arange(start, self.size)))[
            minima_idx
        ]
        self._values = values[minima_idx]


def _induced_order(
    keys: np.ndarray, num_queued: int, parents: np.ndarray
) -> np.ndarray:
    """Argsort a batch by key. Ties put queued entries first, then induced ones in parent order."""
    order = stable_argsort(keys)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    slots = np.flatnonzero(order >= num_queued)
    is_group_start = np.append(np.diff(keys[order[slots]], prepend=0) != 0, True)
    tied = ~(is_group_start[:-1] & is_group_start[1:])
    slots = slots[tied]
    group_offsets = np.cumsum(is_group_start[:-1][tied]) * len(order)
    while True:
        sort_keys = group_offsets + rank[parents[order[slots] - num_queued]]
        if np.all(sort_keys[:-1] < sort_keys[1:]):
            return order
        order[slots] = order[slots][stable_argsort(sort_keys)]
        rank[order[slots]] = slots


def _compute_run_keys(symbols: np.ndarray, workspace: Workspace) -> np.ndarray:
    """Compute the queue key of each position.

    The high bits hold the symbol, and the low 16 bits hold the remaining run length, negated for
    S-type suffixes. Suffixes with different keys sort in key order.
    """
    keys = workspace.zeros(len(symbols))
    keys[-1] = 2**_RUN_BITS - 1
    for chunk in reversed(workspace.chunks(len(symbols) - 1)):
        batch = symbols[chunk.start : chunk.stop + 1].astype(np.int64)
        run_ends = np.flatnonzero(batch[:-1] != batch[1:])
        low_bits = np.where(batch[run_ends] > batch[run_ends + 1], 1, 2**_RUN_BITS - 1)
        end_keys = batch[run_ends] << _RUN_BITS | low_bits
        run_ends = np.append(run_ends, len(batch) - 1)
        end_keys = np.append(end_keys, keys[chunk.stop])
        run_lengths = np.diff(run_ends, prepend=-1)
        if np.any(run_lengths - 1 + np.abs(end_keys.astype(np.int16)) > MAX_RUN_LENGTH):
            raise ValueError(
                f"A symbol or pattern repeats more than {MAX_RUN_LENGTH} times in a row"
            )
        end_keys = end_keys.repeat(run_lengths)
        remaining = run_ends.repeat(run_lengths) - np.arange(len(batch))
        keys[chunk.start : chunk.stop + 1] = end_keys + np.where(
            _is_l_type(end_keys), remaining, -remaining
        )
    return keys


def _is_l_type(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.int16) > 0


def _common_run_length(left_keys: np.ndarray, right_keys: np.ndarray) -> np.ndarray:
    """Return the LCP of each pair of suffixes within their first runs, using only their keys."""
    min_length = np.minimum(
        np.abs(left_keys.astype(np.int16)), np.abs(right_keys.astype(np.int16))
    )
    return min_length * (left_keys >> _RUN_BITS == right_keys >> _RUN_BITS)
