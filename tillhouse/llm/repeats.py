"""Exact substring deduplication using suffix arrays over shards of the corpus.

A byte is repeated if it lies in a ``length``-byte window that also occurs at another position.
Texts are segmented so that identical windows share an anchor (see ``anchors``), and segments are
partitioned into shards by anchor. Identical windows are then adjacent in a shard's suffix array.

Four optimisations keep shards small and balanced without missing any matches:

- Segments with a unique anchor cannot repeat and are filtered out.
- Identical segments are deduplicated by 128-bit hash. The remaining copy is suffix-sorted only if
  it shares its anchor with a segment that has no duplicates.
- Segments with a skewed anchor are re-segmented with longer n-grams, up to the window length.
- The anchor, which every window in a segment contains, is replaced by its 128-bit hash for sorting.

Word windows are sharded the same way, then compared within each shard by 128-bit hash.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.anchors import (
    Segments,
    cut_segments,
    cut_word_segments,
    find_word_bounds,
)
from tillhouse.llm.batches import (
    Batches,
    flatten_to_bytes,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_size,
)
from tillhouse.llm.cluster import (
    map_batches,
    create_mounted_scratch_dir,
    checkpoint_to_shared_dir,
    run_and_checkpoint,
)
from tillhouse.llm.corpus import (
    DOC_KEY,
    join_null_safe,
    select_keyed_texts,
    replace_text,
    join_results,
)
from tillhouse.llm.external_memory import Workspace
from tillhouse.llm.induced_sorting import MAX_RUN_LENGTH, build_suffix_array
from tillhouse.operators.hot_keys import SALT_COUNT_COLUMN, HotKeys
from tillhouse.operators.joins import Lookup, look_up

_SPANS_SCHEMA = "doc_id long, text_hash long, start long, size long"
_SPAN_COLUMNS = (*DOC_KEY, "start", "size")
_CONTENT_KEY = ("anchor", "digest_high", "digest_low")
_SEGMENTS_SCHEMA = ", ".join(
    f"{name} long"
    for name in (*_SPAN_COLUMNS, "extent", "base", "anchor_at", *_CONTENT_KEY)
)
_SEPARATOR = 1
_FIRST_BYTE = 2
_FIRST_DIGEST = 258
_ALPHABET = 514
_DIGEST_BYTES = 16
_ANCHORS_PER_SHARD = 2

_Segmenter = Callable[[np.ndarray, np.ndarray, int, int], Iterator[Segments]]


def find_repeated_spans(
    docs: DataFrame,
    length: int = 400,
    shard_bytes: int = 4 * 2**20,
    memory_budget: int = 2**20,
    spill_dir: str | None = None,
) -> DataFrame:
    """Return the key and the maximal spans (``starts``, ``ends``) of each document with repeats.

    Offsets are zero-based UTF-8 byte positions. All occurrences count, including overlapping ones
    and those within one document, but matches never cross document boundaries. Regardless of
    ``shard_bytes``, each task holds arrays and queues of up to ``memory_budget`` elements in memory
    and spills the rest to the shared directory. If that is not a mounted file system, pass a
    mounted ``spill_dir`` or keep shards small enough to fit in memory, as they are by default.

    Null, empty and short texts have no repeats. Duplicate rows match each other and are reported
    once. A null ``doc_id`` is treated as a regular id, and other columns are ignored.
    """
    if not 0 < 2 * length < MAX_RUN_LENGTH:
        raise ValueError(f"length must be from 1 to {MAX_RUN_LENGTH // 2}")
    duplicate_spans, shards = _shard_segments(docs, length, shard_bytes, cut_segments)
    workspace = Workspace(
        memory_budget,
        spill_dir or create_mounted_scratch_dir(docs.sparkSession, "sort"),
    )
    batch_fn = partial(
        _find_repeats_in_shard,
        length=length,
        gram=_candidate_ngram_sizes(length)[0],
        workspace=workspace,
    )
    shard_spans = map_batches(
        shards.select(*_SPAN_COLUMNS, "anchor_at", "content"), batch_fn, _SPANS_SCHEMA
    )
    return checkpoint_to_shared_dir(
        _merge_overlapping_spans(reduce(DataFrame.union, duplicate_spans, shard_spans))
    )


def find_repeated_word_spans(
    docs: DataFrame, words: int = 51, shard_bytes: int = 4 * 2**20
) -> DataFrame:
    """Like ``find_repeated_spans``, but match windows of ``words`` words of any byte length.

    Words are delimited by ASCII whitespace. Windows must match byte for byte, apart from leading
    and trailing punctuation, which is included in the span only if it also matches.
    """
    if words < 2:
        raise ValueError("words must be at least 2")

    def find_spans() -> DataFrame:
        duplicate_spans, shards = _shard_segments(
            docs, words, shard_bytes, cut_word_segments
        )
        batch_fn = partial(_find_word_repeats_in_shard, words=words)
        shard_spans = map_batches(
            shards.select(*_SPAN_COLUMNS, "content"), batch_fn, _SPANS_SCHEMA
        )
        return _merge_overlapping_spans(
            reduce(DataFrame.union, duplicate_spans, shard_spans)
        )

    return run_and_checkpoint(docs.sparkSession, find_spans)


def union_spans(*spans: DataFrame) -> DataFrame:
    """Merge the given spans into maximal contiguous byte ranges per document."""
    exploded = reduce(DataFrame.union, spans).select(
        *DOC_KEY, F.inline(F.arrays_zip("starts", "ends"))
    )
    return checkpoint_to_shared_dir(
        _merge_overlapping_spans(
            exploded.selectExpr(*DOC_KEY, "starts AS start", "ends - starts AS size")
        )
    )


def remaining_bytes(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``n_spans`` and raw bytes ``kept`` outside spans."""
    return _select_remaining_bytes(join_results(docs, spans))


def measure_repeats(
    docs: DataFrame, spans: DataFrame, word_spans: DataFrame
) -> DataFrame:
    """Return the ``remaining_bytes`` columns plus ``n_word_span_bytes`` and ``n_word_spans``.

    ``word_spans`` are measured in full, even where they overlap ``spans``, and are not removed.
    """
    word_span_totals = word_spans.selectExpr(
        *DOC_KEY,
        "aggregate(arrays_zip(starts, ends), 0L, (n, run) -> n + run.ends - run.starts) AS size",
        "bigint(array_size(starts)) AS runs",
    )
    return _select_remaining_bytes(
        join_null_safe(
            join_results(docs, spans), word_span_totals.hint("merge"), DOC_KEY, "left"
        ),
        F.zeroifnull("size").alias("n_word_span_bytes"),
        F.zeroifnull("runs").alias("n_word_spans"),
    )


def remove_repeated_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove characters fully or partly covered by ``spans``, keeping every row of ``docs``."""

    def align_to_char_boundary(direction: int, offset: Column) -> Column:
        boundary = offset + 3 * direction
        for step in (2, 1, 0):
            byte = F.substring(
                "content", (offset + step * direction + 1).cast("int"), 1
            )
            is_continuation = byte.between(b"\x80", b"\xbf")
            boundary = F.when(is_continuation, boundary).otherwise(
                offset + step * direction
            )
        return boundary

    joined = join_results(docs, spans).withColumn("content", _text_as_binary())
    aligned_spans = {
        "starts": F.transform(
            "starts", lambda offset: align_to_char_boundary(-1, offset)
        ),
        "ends": F.transform("ends", lambda offset: align_to_char_boundary(1, offset)),
    }
    return replace_text(joined.withColumns(aligned_spans), _text_outside_spans())


def _candidate_ngram_sizes(length: int) -> list[int]:
    return sorted({length - length // 3, length - length // 25, length})


def _shard_segments(
    docs: DataFrame, length: int, shard_bytes: int, cutter: _Segmenter
) -> tuple[list[DataFrame], DataFrame]:
    """Return the spans of duplicate segments, and the unresolved segments partitioned by anchor."""
    texts = select_keyed_texts(docs).selectExpr(
        *DOC_KEY, "0L AS base", "CAST(text AS BINARY) AS content"
    )
    duplicate_spans = []
    unresolved = []
    total_bytes = 0
    for gram in _candidate_ngram_sizes(length):
        max_anchor_bytes = (
            shard_bytes // _ANCHORS_PER_SHARD if gram < length else float("inf")
        )
        duplicates, segments = _triage(texts, length, gram, cutter)
        is_skewed = F.col("anchor_bytes") > max_anchor_bytes
        bytes_by_skew = dict(segments.groupBy(is_skewed).agg(F.sum("size")).collect())
        duplicate_spans.append(duplicates)
        unresolved.append(segments.filter(~is_skewed))
        total_bytes += bytes_by_skew.get(False, 0)
        if True not in bytes_by_skew:
            break
        texts = segments.filter(is_skewed).selectExpr(
            *DOC_KEY, "start AS base", "content"
        )

    min_partitions = min(
        docs.sparkSession.sparkContext.defaultParallelism,
        32 * total_bytes // shard_bytes,
    )
    shards = reduce(DataFrame.union, unresolved).repartition(
        max(total_bytes // shard_bytes + 1, min_partitions), "anchor"
    )
    return duplicate_spans, shards


def _triage(
    texts: DataFrame, length: int, gram: int, cutter: _Segmenter
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate segments, and the distinct segments that still need sorting.

    Each row of ``texts`` is a document substring starting at offset ``base``.
    """
    batch_fn = partial(_segment_batches, length=length, gram=gram, cutter=cutter)
    segments = checkpoint_to_shared_dir(map_batches(texts, batch_fn, _SEGMENTS_SCHEMA))
    # Hot anchors are known to be shared, so skip shuffling their segments to count them.
    marked = HotKeys(segments, ["anchor"]).mark(segments)
    occurrences = F.sum(F.expr("IF(extent > size, 2, 1)"))
    anchor_occurrences = occurrences.over(Window.partitionBy("anchor"))
    counted = marked.filter(F.col(SALT_COUNT_COLUMN) == 1).withColumn(
        "uses", anchor_occurrences
    )
    with_shared_anchor = (
        counted.filter("uses > 1")
        .drop("uses")
        .union(marked.filter(F.col(SALT_COUNT_COLUMN) > 1))
    )
    candidates = checkpoint_to_shared_dir(with_shared_anchor.drop(SALT_COUNT_COLUMN))

    span_hash = F.xxhash64(*_SPAN_COLUMNS)
    representative_cols = (
        F.first(name).alias(name) for name in (*_SPAN_COLUMNS, "base", "anchor_at")
    )
    distinct = checkpoint_to_shared_dir(
        candidates.groupBy(*_CONTENT_KEY).agg(
            occurrences.alias("copies"), *representative_cols
        )
    )
    duplicate_keys = Lookup(
        distinct.filter("copies > 1").select(*_CONTENT_KEY), _CONTENT_KEY
    )
    duplicates = look_up(
        candidates, duplicate_keys, spread_by=span_hash, how="left_semi"
    )

    anchor_stats = distinct.groupBy("anchor").agg(
        F.sum("size").alias("anchor_bytes"), F.min("copies").alias("fewest")
    )
    unresolved_anchors = Lookup(
        anchor_stats.filter("fewest = 1").drop("fewest"), ["anchor"]
    )
    segment_metadata = F.struct("start", "size", "anchor", "anchor_at", "anchor_bytes")
    unresolved = (
        look_up(distinct, unresolved_anchors, spread_by=span_hash, how="inner")
        .groupBy(*DOC_KEY, "base")
        .agg(F.collect_list(segment_metadata).alias("wanted"))
    )
    with_content = (
        join_null_safe(texts, unresolved.hint("merge"), (*DOC_KEY, "base"), "inner")
        .select(*DOC_KEY, "base", "content", F.inline("wanted"))
        .withColumn(
            "content", F.expr("substring(content, int(start - base) + 1, int(size))")
        )
    )
    return duplicates.selectExpr(
        *DOC_KEY, "start", "extent AS size"
    ), checkpoint_to_shared_dir(with_content.distinct())


def _segment_batches(
    batches: Batches, length: int, gram: int, cutter: _Segmenter
) -> Batches:
    for batch in rebatch_by_size(batches, "content"):
        content, offsets = flatten_to_bytes(batch["content"])
        raw = content.tobytes()
        for segments in cutter(content, offsets, length, gram):
            ends = segments.start + segments.size
            digests = _compute_digests(raw, segments.start, ends).view(np.int64)
            # Collapse each run of identical segments (periodic text) into one row with a larger extent.
            is_run_start = np.diff(segments.text, prepend=-1) != 0
            is_run_start[1:] |= np.diff(digests, axis=0).any(axis=1)
            text_idx, start, size, anchor, anchor_offset = (
                column[is_run_start] for column in segments
            )
            base = batch["base"].to_numpy()[text_idx]
            yield pa.record_batch(
                {
                    **{name: batch[name].take(text_idx) for name in DOC_KEY},
                    "start": base + start - offsets[text_idx],
                    "size": size,
                    "extent": ends[np.roll(is_run_start, -1)] - start,
                    "base": base,
                    "anchor_at": anchor_offset,
                    **dict(
                        zip(
                            _CONTENT_KEY,
                            (
                                anchor,
                                digests[is_run_start, 0],
                                digests[is_run_start, 1],
                            ),
                        )
                    ),
                }
            )


def _compute_digests(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = b"".join(
        xxh3_128_digest(raw[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return np.frombuffer(digests, np.uint8).reshape(-1, _DIGEST_BYTES)


def _find_repeats_in_shard(
    batches: Batches, length: int, gram: int, workspace: Workspace
) -> Batches:
    """Build a suffix array over a shard's segments and yield the spans of duplicate windows."""
    span_batches = []
    bytes_saved = gram - _DIGEST_BYTES
    encoded_length = length - bytes_saved

    def encode_batches() -> Iterator[np.ndarray]:
        for batch in rebatch_by_size(batches, "content"):
            span_batches.append(batch.select(_SPAN_COLUMNS))
            yield _encode_segments(batch, gram)
        yield np.zeros(1, np.uint16)

    symbols = workspace.concatenate(encode_batches(), np.uint16)
    is_duplicate = workspace.zeros(len(symbols), bool)
    previous_position = [0]
    for positions, lcp in build_suffix_array(
        symbols, _ALPHABET, encoded_length, workspace
    ):
        is_duplicate[positions[lcp == encoded_length]] = True
        is_duplicate[
            np.concatenate((previous_position, positions[:-1]))[lcp == encoded_length]
        ] = True
        previous_position = positions[-1:]

    for segments in span_batches:
        offsets = sizes_to_offsets(segments["size"].to_numpy() - bytes_saved + 1)
        batch_mask = is_duplicate[: offsets[-1]]
        is_duplicate = is_duplicate[offsets[-1] :]
        batch_mask[offsets[1:, None] - np.arange(1, encoded_length + 1)] = (
            False  # Exclude windows that cross a segment boundary.
        )
        run_starts, run_ends = (
            np.flatnonzero(np.diff(batch_mask, prepend=False)).reshape(-1, 2).T
        )
        segment_idx = np.searchsorted(offsets, run_starts, "right") - 1
        yield pa.record_batch(
            {
                **{name: segments[name].take(segment_idx) for name in DOC_KEY},
                "start": segments["start"].to_numpy()[segment_idx]
                + run_starts
                - offsets[segment_idx],
                "size": run_ends - run_starts + length - 1,
            }
        )


def _find_word_repeats_in_shard(batches: Batches, words: int) -> Batches:
    """Yield the spans of duplicate word windows in a shard.

    All windows in a segment contain its anchor, so they overlap and form a single span.
    """
    window_batches, digests = [], []
    for batch in rebatch_by_size(batches, "content"):
        content, offsets = flatten_to_bytes(batch["content"])
        starts, ends = _find_word_windows(content, offsets, words)
        segment_idx = np.searchsorted(offsets, starts, "right") - 1
        digests.append(
            _compute_digests(content.tobytes(), starts, ends)
            .view(f"V{_DIGEST_BYTES}")
            .ravel()
        )
        shift = (batch["start"].to_numpy() - offsets[:-1])[segment_idx]
        window_batches.append(
            (
                batch.select(DOC_KEY),
                np.stack((segment_idx, starts + shift, ends + shift)),
            )
        )
    if not window_batches:
        return
    _, digest_idx, counts = np.unique(
        np.concatenate(digests), return_inverse=True, return_counts=True
    )
    is_duplicate = counts[digest_idx] > 1

    for keys, windows in window_batches:
        batch_mask, is_duplicate = np.split(is_duplicate, [windows.shape[1]])
        segment_idx, starts, ends = windows[:, batch_mask]
        first_idx = np.flatnonzero(np.diff(segment_idx, prepend=-1))
        yield pa.record_batch(
            {
                **{name: keys[name].take(segment_idx[first_idx]) for name in DOC_KEY},
                "start": starts[first_idx],
                "size": np.maximum.reduceat(ends, first_idx) - starts[first_idx],
            }
        )


def _find_word_windows(
    content: np.ndarray, offsets: np.ndarray, words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all window starts and ends, sorted by start, with and without outer punctuation."""
    full_bounds, stripped_bounds = find_word_bounds(content, offsets)
    word_offsets = np.searchsorted(full_bounds[:, 0], offsets)
    first_word = concat_ranges(word_offsets[:-1], np.diff(word_offsets) - words + 1)
    last_word = first_word + words - 1
    variants = [
        left[first_word, 0] << 32 | right[last_word, 1]
        for left, right in product((full_bounds, stripped_bounds), repeat=2)
    ]
    windows = np.sort(np.concatenate(variants))
    windows = windows[np.diff(windows, prepend=-1) > 0]
    return windows >> 32, windows & 0xFFFFFFFF


def _encode_segments(segments: pa.RecordBatch, gram: int) -> np.ndarray:
    """Encode segments as delimited symbols, replacing ``gram`` bytes of each anchor with a hash."""
    content, offsets = flatten_to_bytes(segments["content"])
    anchor_starts = offsets[:-1] + segments["anchor_at"].to_numpy()
    keep_mask = np.ones(len(content), bool)
    keep_mask[anchor_starts[:, None] + np.arange(gram)] = False
    digest_symbols = (
        _compute_digests(content.tobytes(), anchor_starts, anchor_starts + gram).astype(
            np.uint16
        )
        + _FIRST_DIGEST
    )
    bytes_removed = gram * np.arange(len(anchor_starts))
    insert_positions = [anchor_starts - bytes_removed] * _DIGEST_BYTES + [
        offsets[1:] - bytes_removed - gram
    ]
    return np.insert(
        content[keep_mask].astype(np.uint16) + _FIRST_BYTE,
        np.column_stack(insert_positions).ravel(),
        np.pad(digest_symbols, ((0, 0), (0, 1)), constant_values=_SEPARATOR).ravel(),
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document.

    Starts and ends are sorted independently. A gap occurs where a start exceeds the previous end.
    """
    return (
        spans.groupBy(*DOC_KEY)
        .agg(F.expr("collect_set(struct(start, start + size AS end)) AS spans"))
        .selectExpr(
            *DOC_KEY,
            "sort_array(spans.start) AS lefts",
            "sort_array(spans.end) AS rights",
        )
        .selectExpr(
            *DOC_KEY,
            "filter(lefts, (start, i) -> i = 0 OR start > get(rights, i - 1)) AS starts",
            "filter(rights, (end, i) -> coalesce(end < get(lefts, i + 1), true)) AS ends",
        )
    )


def _select_remaining_bytes(joined: DataFrame, *extra_cols: Column) -> DataFrame:
    return joined.withColumn("content", _text_as_binary()).select(
        "doc_id",
        F.length("content").cast("bigint").alias("n_bytes"),
        F.zeroifnull(F.array_size("starts")).cast("bigint").alias("n_spans"),
        F.coalesce(_text_outside_spans().cast("binary"), "content").alias("kept"),
        *extra_cols,
    )


def _text_as_binary() -> Column:
    return F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))


def _text_outside_spans() -> Column:
    """Return the bytes of ``content`` outside its spans as a string, or null if it has no spans."""
    gaps = F.zip_with(
        F.array_prepend("ends", F.lit(0).cast("bigint")),
        F.array_append("starts", F.length("content").cast("bigint")),
        lambda start, end: F.substring(
            "content", (start + 1).cast("int"), (end - start).cast("int")
        ),
    )
    return F.array_join(gaps.cast("array<string>"), "")
