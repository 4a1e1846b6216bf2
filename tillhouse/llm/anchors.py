"""Text segmentation that places identical windows in segments with identical anchors.

A window's anchor is its n-gram with the minimum hash, taking the leftmost on ties. It depends only
on the window's bytes (winnowing; Schleimer et al., 2003). A segment is a run of consecutive windows
that share an anchor position, so every window belongs to exactly one segment and no segment
contains duplicate windows. Word windows are segmented the same way, using word hashes instead of
bytes.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import ASCII_NON_ALPHANUMERIC, WHITE_SPACE, to_binary_array

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_CHUNK = 2**16


class Segments(NamedTuple):
    """Per-segment arrays: text index, start byte, size, anchor hash and relative anchor offset."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    anchor_at: np.ndarray


def cut_segments(
    content: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> Iterator[Segments]:
    """Segment the texts delimited by ``offsets`` using ``length``-byte windows, chunk by chunk."""
    for chunk_start in range(0, len(content) - length + 1, _WINDOWS_PER_CHUNK):
        chunk = content[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1]
        hashes = _compute_ngram_hashes(chunk, gram, _WINDOWS_PER_CHUNK + length)
        position_mask = 2 ** (_WINDOWS_PER_CHUNK + length).bit_length() - 1
        sort_keys = hashes & ~position_mask | np.arange(len(hashes))
        minima = _sliding_minimum(sort_keys, length - gram + 1)

        is_start = np.concatenate(([True], minima[1:] != minima[:-1]))
        is_start[
            offsets[(chunk_start <= offsets) & (offsets < chunk_start + len(minima))]
            - chunk_start
        ] = True
        starts = np.flatnonzero(is_start)
        text_ids = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(minima)) + length - 1,
            offsets[text_ids + 1] - chunk_start,
        )
        anchor_pos = minima[starts] & position_mask
        columns = (
            text_ids,
            chunk_start + starts,
            ends - starts,
            hashes[anchor_pos],
            anchor_pos - starts,
        )
        yield Segments(*(column[ends - starts >= length] for column in columns))


def cut_word_segments(
    content: np.ndarray, offsets: np.ndarray, length: int, gram: int
) -> Iterator[Segments]:
    """Segment texts using ``length``-word windows. Anchors ignore punctuation around words."""
    word_bounds, stripped_bounds = find_word_bounds(content, offsets)
    if len(word_bounds) < length:
        return
    words = to_binary_array(content, stripped_bounds.ravel())[::2].dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )
    starts, ends = word_bounds.T
    word_offsets = np.searchsorted(starts, offsets)
    for segments in cut_segments(
        hashes[words.indices.to_numpy()], word_offsets, length, gram
    ):
        start = starts[segments.start]
        end = ends[segments.start + segments.size - 1]
        anchor_offset = starts[segments.start + segments.anchor_at] - start
        yield Segments(
            segments.text, start, end - start, segments.anchor, anchor_offset
        )


def find_word_bounds(
    content: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bounds of whitespace-delimited words, with and without surrounding punctuation.

    Only ASCII whitespace and punctuation are recognized. Punctuation-only words are not stripped.
    """
    word_bounds = _find_runs(~WHITE_SPACE[content], offsets)
    alnum_runs = _find_runs(~ASCII_NON_ALPHANUMERIC[content], offsets)
    lo, hi = np.searchsorted(alnum_runs[:, 0], word_bounds).T
    stripped, has_alnum = word_bounds.copy(), lo < hi
    stripped[has_alnum, 0], stripped[has_alnum, 1] = (
        alnum_runs[lo[has_alnum], 0],
        alnum_runs[hi[has_alnum] - 1, 1],
    )
    return word_bounds, stripped


def _find_runs(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start and end of each run of True values, splitting runs at text boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    inclusive_ends = np.flatnonzero(mask & ~continues_run[1:])
    return np.column_stack((starts, inclusive_ends + 1))


def _compute_ngram_hashes(
    content: np.ndarray, gram: int, max_length: int
) -> np.ndarray:
    powers, inverses = _compute_hash_powers(max_length)
    prefix_sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum(content * powers[: len(content)], out=prefix_sums[1:])
    return (
        (prefix_sums[gram:] - prefix_sums[:-gram]) * inverses[: len(prefix_sums) - gram]
    ).view(np.int64)


@lru_cache(maxsize=1)
def _compute_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(count + 1, _HASH_BASE, np.uint64))[1:]
    return powers, np.cumprod(np.full(count, pow(_HASH_BASE, -1, 2**64), np.uint64))


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while step := min(span, window_size - span):
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
