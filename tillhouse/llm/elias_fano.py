"""Elias-Fano coding of a non-decreasing sequence, with sampled select for random access.

Each value is split in two. Its low bits are stored verbatim, and its high bits in unary: value
``i`` sets bit ``high + i``. So ``n`` values up to ``u`` take under ``3 + log2(u / n)`` bits each.
See Vigna, "Quasi-Succinct Indices" (2013).
"""

import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

_HEADER = struct.Struct("<IIB")
_ONES_PER_SAMPLE = 256


@dataclass(frozen=True)
class EliasFano:
    """An encoded sequence of up to 2**30 unsigned 64-bit values.

    ``samples`` stores the position of every 256th set bit in ``high``.
    """

    count: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        values = np.asarray(values, "<u8")
        count = len(values)
        if count > 2**30 or np.any(values[1:] < values[:-1]):
            raise ValueError("Expected at most 2**30 values in non-decreasing order")
        width = max((int(values[-1]) // count).bit_length() - 1, 0) if count else 0
        low = np.unpackbits(
            values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
        )
        set_positions = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high = np.zeros(set_positions.max(initial=-1) + 1, bool)
        high[set_positions] = True
        samples = set_positions[::_ONES_PER_SAMPLE].astype("<u4")
        return cls(count, width, _pack_bits(low[:, :width]), _pack_bits(high), samples)

    @classmethod
    def read(cls, source: BinaryIO) -> "EliasFano":
        count, high_bytes, width = _HEADER.unpack(source.read(_HEADER.size))
        low = np.frombuffer(source.read(-(-count * width // 8)), np.uint8)
        high = np.frombuffer(source.read(high_bytes), np.uint8)
        samples = np.frombuffer(source.read(4 * -(-count // _ONES_PER_SAMPLE)), "<u4")
        return cls(count, width, low, high, samples)

    def __bytes__(self) -> bytes:
        header = _HEADER.pack(self.count, len(self.high), self.width)
        return b"".join(
            (header, self.low.tobytes(), self.high.tobytes(), self.samples.tobytes())
        )

    def __len__(self) -> int:
        return self.count

    def __getitem__(self, index: int) -> int:
        return int(self.values(index, index + 1)[0])

    def values(self, start: int, stop: int) -> np.ndarray:
        """Return the values at ``start:stop`` without decoding earlier values."""
        if not 0 <= start <= stop <= self.count:
            raise IndexError(f"{start}:{stop} is not within 0:{self.count}")
        if start == stop:
            return np.empty(0, np.uint64)
        high = (self._select(start, stop) - np.arange(start, stop)).astype(np.uint64)
        bits = np.zeros((stop - start, 64), np.uint8)
        low = _unpack_bits(self.low, start * self.width, stop * self.width)
        bits[:, : self.width] = low.reshape(stop - start, self.width)
        return high << np.uint64(self.width) | _pack_bits(bits).view("<u8")

    def _select(self, start: int, stop: int) -> np.ndarray:
        """Locate set bits ``start:stop`` in ``high`` by scanning between the enclosing samples."""
        start_sample, offset = divmod(start, _ONES_PER_SAMPLE)
        end_sample = -(-stop // _ONES_PER_SAMPLE)
        start_bit = int(self.samples[start_sample])
        end_bit = (
            int(self.samples[end_sample])
            if end_sample < len(self.samples)
            else 8 * len(self.high)
        )
        return (
            start_bit
            + np.flatnonzero(_unpack_bits(self.high, start_bit, end_bit))[offset:][
                : stop - start
            ]
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=None, bitorder="little")


def _unpack_bits(packed: np.ndarray, start: int, stop: int) -> np.ndarray:
    aligned_bits = np.unpackbits(packed[start // 8 : -(-stop // 8)], bitorder="little")
    return aligned_bits[start % 8 :][: stop - start]
