"""NumPy and Arrow helpers for the work that tasks do on batches of rows."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 2 * 2**20


def make_byte_mask(members: bytes) -> np.ndarray:
    """A table that tells for each byte value whether it is one of the members."""
    return np.isin(np.arange(256), list(members))


WHITE_SPACE = make_byte_mask(b" \t\n\v\f\r")
ASCII_NON_ALPHANUMERIC = make_byte_mask(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by the end of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The concatenation of ``arange(start, start + size)`` for all starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """For each element of some consecutive stretches, the number of its stretch."""
    return np.repeat(np.arange(len(sizes)), sizes)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offsets of the texts. Null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = texts.buffers()
    if not len(texts) or not content:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of ``content``, cut at the given element offsets."""
    byte_offsets = pa.array(offsets * content.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(content))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, size: int = BATCH_BYTES
) -> Batches:
    """Regroup rows into batches that hold about ``size`` bytes of a column. No row is cut.

    Each row counts for some bytes more than it has, so that short rows are bounded too.
    """
    waiting, filled = [], 0
    for batch in filter(len, batches):
        ends = filled + np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 64
        )
        cuts = [0, *(np.flatnonzero(np.diff(ends // size, prepend=0)) + 1)]
        for start, end in pairwise(cuts):
            full = pa.concat_batches([*waiting, batch[start:end]])
            waiting = []
            yield full
        if cuts[-1] < len(batch):
            waiting.append(batch.take(np.arange(cuts[-1], len(batch))))
        filled = ends[-1] % size
    if waiting:
        yield pa.concat_batches(waiting)


def lookup_indices(values: pa.Array, known: pa.Array) -> np.ndarray:
    """The index of each of some distinct values among the distinct ``known`` ones, or -1."""
    if len(known) <= len(values):
        return pc.index_in(values, known).fill_null(-1).to_numpy().astype(np.int64)
    # Arrow builds its hash table anew on every call, so the shorter side is the one to hash.
    found = pc.index_in(known, values)
    positions = np.full(len(values), -1)
    positions[found.drop_null().to_numpy()] = pc.indices_nonzero(
        found.is_valid()
    ).to_numpy()
    return positions


@dataclass(frozen=True)
class Words:
    """The words of some texts: the distinct ones, a code for each use, and the uses per text."""

    distinct: pa.StringArray
    codes: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: np.ndarray) -> "Words":
        """Lower-case A to Z and split at the ASCII bytes in ``separators``."""
        content, offsets = flatten_to_bytes(texts)
        inside = ~separators[content]
        opens = np.concatenate(([True], ~inside))
        opens[offsets] = True
        opens = opens[:-1] & inside
        letters = np.frombuffer(content[inside].tobytes().lower(), np.uint8)
        words = to_binary_array(
            letters, np.append(np.flatnonzero(opens[inside]), len(letters))
        )
        encoded = words.view(pa.string()).dictionary_encode()
        per_text = np.diff(np.searchsorted(np.flatnonzero(opens), offsets))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), per_text)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Code, text and count of each word that a text uses, ordered by code and then text."""
        pairs = self.codes.astype(np.int64) << 32 | sizes_to_segment_ids(self.per_text)
        pairs, counts = np.unique(pairs, return_counts=True)
        return pairs >> 32, pairs & 0xFFFFFFFF, counts
