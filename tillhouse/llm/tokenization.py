"""Tokenize text with a ``tokenizers`` file, caching the token ids of each distinct text chunk.

A BPE tokenizer first splits text into words and never merges across them. Texts are therefore split
into chunks at guaranteed word boundaries, and only chunks missing from the worker's cache are
passed to the library. The token ids are the same as when encoding the whole text.
"""

import json
import os
import re
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    to_binary_array,
    flatten_to_bytes,
    sizes_to_offsets,
    lookup_indices,
)

_REMEMBERED_BYTES = 16 * 2**20
_CHUNKS_PER_CALL = 4096
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

# Patterns, besides the byte-level default, that split wherever ``_find_word_boundaries`` does.
_WORD_PATTERNS = [r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"]

# Normalizers that treat the two sides of a word boundary independently.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file to the executors, so it only needs to exist on the driver."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


@lru_cache(maxsize=1)
def encoder_for(tokenizer_json: bytes) -> "Encoder":
    """Return this worker's encoder for the contents of a tokenizer file, cached across tasks."""
    return Encoder(tokenizer_json)


class Encoder:
    """Encodes whole texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.highest_id = max(self._tokenizer.get_vocab().values())
        self._may_cut = _supports_word_splitting(json.loads(tokenizer_json))
        self._spelling = self._letter_spellings() if self._may_cut else None
        self._stretches = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.empty(0, np.float32)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text offsets."""
        content, offsets = flatten_to_bytes(texts)
        is_boundary = (
            _find_word_boundaries(content)
            if self._may_cut
            else np.zeros(len(content) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(content, boundaries).dictionary_encode()
        encoded = self._ids_of(chunks.dictionary).take(chunks.indices)
        starts = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        ids = np.insert(encoded.values.to_numpy(), starts[1:], end_id)
        return ids, starts + np.arange(len(starts))

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        if self._stretches.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget_rare()
        cache_idx = lookup_indices(chunks, self._stretches)
        misses = chunks.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._stretches) + np.arange(len(misses))
        batch_starts = range(0, len(misses), _CHUNKS_PER_CALL)
        new_ids = [
            self._tokenize(misses.slice(start, _CHUNKS_PER_CALL))
            for start in batch_starts
        ]
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._stretches = pa.concat_arrays([self._stretches, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_idx] += 1
        return self._ids.take(cache_idx)

    def _tokenize(self, chunks: pa.Array) -> pa.ListArray:
        texts = [
            raw.decode(errors="replace")
            for raw in chunks.to_numpy(zero_copy_only=False)
        ]
        ids = list(map(self._ids_of_text, texts))
        offsets = sizes_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32)
        )

    def _ids_of_text(self, text: str) -> list[int]:
        if self._spelling and _PLAIN_WORD_PATTERN.fullmatch(text):
            return [
                token.id
                for token in self._model.tokenize(text.translate(self._spelling))
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _letter_spellings(self) -> dict[int, str] | None:
        """Map each plain letter and a leading space to its normalized, pre-tokenized form.

        This lets plain words be passed directly to the model, which takes a quarter of the time.
        """
        tokenizer = self._tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        if any(_PLAIN_WORD_PATTERN.fullmatch(token.content) for token in added_tokens):
            return None

        def preprocess(text: str) -> str:
            text = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

        letters = filter(_PLAIN_WORD_PATTERN.fullmatch, map(chr, range(256)))
        return str.maketrans(
            {" ": preprocess(" a")[:-1]}
            | {letter: preprocess(letter) for letter in letters}
        )

    def _forget_rare(self) -> None:
        retained_idx = np.argsort(self._uses, kind="stable")[len(self._uses) // 3 + 1 :]
        self._stretches, self._ids = self._stretches.take(retained_idx), self._ids.take(
            retained_idx
        )
        self._uses = self._uses[retained_idx] * 0.9


def _find_word_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed word boundaries.

    Boundaries fall between a visible character and a space or line feed, between a lowercase letter
    and a comma or period, and after a single line feed between visible characters.
    """
    two_byte_start = (content >= 0xC3) & (
        content <= 0xDF
    )  # U+00C0 to U+07FF has no whitespace.
    is_visible = (content > 0x20) & (content < 0x7F) | two_byte_start
    is_visible[1:] |= two_byte_start[:-1]
    is_line_feed = content == ord("\n")
    is_letter = (content >= ord("a")) & (content <= ord("z"))
    is_punctuation = (content == ord(".")) | (content == ord(","))

    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = (
        is_visible[:-1] & (is_line_feed | (content == ord(" ")))[1:]
        | is_letter[:-1] & is_punctuation[1:]
    )
    is_boundary[2:-1] |= is_visible[:-2] & is_line_feed[1:-1] & is_visible[2:]
    return is_boundary


def _supports_word_splitting(config: dict) -> bool:
    """Check if ``_find_word_boundaries`` is safe for a tokenizer. If not, texts are not split."""

    def get_steps(stage: dict | None, key: str) -> list[dict]:
        return stage.get(key, [stage]) if stage else []

    normalizers = get_steps(config["normalizer"], "normalizers")
    match get_steps(config["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            is_supported = not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            is_supported = pattern in _WORD_PATTERNS and all(
                n in _LOCAL_NORMALIZERS for n in normalizers
            )
        case _:
            is_supported = False
    return is_supported and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or _find_word_boundaries(
            np.frombuffer(f"a{token['content']}a".lower().encode(), np.uint8)
        ).any()
        for token in config["added_tokens"]
    )
