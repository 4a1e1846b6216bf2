"""Best-fit packing of documents into training sequences, with hierarchical merging of residuals.

Each partition tokenizes its documents and packs them by best-fit decreasing. Nearly full bins are
final. The remaining bins are repacked as items in a tree reduction over progressively fewer groups.
Only their bin ids and fill levels are shuffled; token ids stay in their original partitions.
"""

import math
from collections import defaultdict
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.execution import materialize
from tillhouse.llm.batches import (
    Batches,
    to_binary_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    rebatch_by_size,
)
from tillhouse.llm.cluster import map_batches, checkpoint_to_shared_dir
from tillhouse.llm.corpus import select_keyed_texts
from tillhouse.llm.tokenization import broadcast_tokenizer, encoder_for
from tillhouse.operators.joins import Lookup, look_up

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BINS_SCHEMA = "origin long, bin long, shift long, fill long"

# Per-task limits: bytes of token ids packed at a time, and approximate maximum bins merged.
_BUFFER_BYTES = 32 * 2**20
_BINS_PER_GROUP = 500_000


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    fill_threshold: float = 0.99,
    fan_in: int = 64,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token ids followed by ``end_id``. Only documents that exceed
    the capacity are split: the first piece holds the remainder and the rest are full. Returns one
    row per piece: ``doc_id``, ``piece``, its ``start`` in the document, ``length``, ``ids``
    (little-endian 32-bit), ``sequence_id`` and ``offset``. Pieces are packed within their partition
    first, so a corpus sorted by length packs better after a shuffle.

    Null or empty text is encoded as just ``end_id``. Rows with a null or duplicate ``doc_id`` are
    packed normally, ties in length keep their input order, and other columns are ignored. An empty
    corpus returns no rows.
    """
    if capacity < 1 or fan_in < 2:
        raise ValueError("capacity must be at least 1 and fan_in at least 2")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    batch_fn = partial(
        _pack_partition, tokenizer=tokenizer, end_id=end_id, capacity=capacity
    )
    schema = f"{_PIECES_SCHEMA}, origin long, offset long, fill long"
    pieces = checkpoint_to_shared_dir(
        map_batches(select_keyed_texts(docs).select("doc_id", "text"), batch_fn, schema)
    )

    bins = pieces.filter("offset = 0").selectExpr(
        "origin", "origin AS bin", "0L AS shift", "fill"
    )
    bin_mapping = _merge_residuals(
        bins, capacity, math.ceil(fill_threshold * capacity), fan_in
    )
    return look_up(pieces, Lookup(bin_mapping, ["origin"]), spread_by="doc_id").select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        F.coalesce("bin", "origin").alias("sequence_id"),
        (F.col("offset") + F.zeroifnull("shift")).alias("offset"),
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign each item, largest first, to the fullest bin with enough free space.

    Returns each item's bin, its offset within that bin, and each bin's fill level.
    """
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    bins_by_free_space = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r units of free space.
    )
    n_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if candidate_mask := free_space_mask >> size:
            free_space = size + (candidate_mask & -candidate_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets, np.bincount(bins, sizes).astype(np.int64)


def _pack_partition(
    batches: Batches, tokenizer: Broadcast, end_id: int, capacity: int
) -> Batches:
    def generate_pieces() -> Batches:
        for batch in rebatch_by_size(batches, "text"):
            ids, offsets = encoder_for(tokenizer.value).encode(batch["text"], end_id)
            yield _split_documents(batch["doc_id"], ids, np.diff(offsets), capacity)

    next_bin_id = TaskContext.get().partitionId() << 33
    for batch in rebatch_by_size(generate_pieces(), "ids", _BUFFER_BYTES):
        bins, offsets, fills = best_fit_decreasing(batch["length"].to_numpy(), capacity)
        assignments = {
            "origin": next_bin_id + bins,
            "offset": offsets,
            "fill": fills[bins],
        }
        yield pa.record_batch(
            dict(zip(batch.column_names, batch.columns)) | assignments
        )
        next_bin_id += len(fills)


def _split_documents(
    doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // capacity)
    doc_idx = sizes_to_segment_ids(n_pieces)
    piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    end = (sizes[doc_idx] - 1) % capacity + 1 + piece_idx * capacity
    length = np.minimum(end, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": to_binary_array(ids, sizes_to_offsets(length)),
        }
    )


def _merge_residuals(
    bins: DataFrame, capacity: int, target_fill: int, fan_in: int
) -> DataFrame:
    """Merge underfilled bins and map each relocated ``origin`` to its final ``bin`` and ``shift``."""
    finalized = [bins.limit(0)]
    n_groups, previous_state = math.inf, None
    while True:
        finalized.append(bins.filter(F.col("fill") >= target_fill))
        bins = bins.filter(F.col("fill") < target_fill)
        n_bins, min_fill, n_partitions = (
            bins.filter("shift = 0")
            .selectExpr("count(*)", "min(fill)", "shiftright(max(origin), 33) + 1")
            .first()
        )
        next_n_groups = max(
            -(-min(n_groups, n_partitions or 1) // fan_in),
            -(-n_bins // _BINS_PER_GROUP),
        )
        if (
            n_bins < 2
            or 2 * min_fill > capacity
            or n_groups == 1
            or (next_n_groups, n_bins) == previous_state
        ):
            relocated = reduce(DataFrame.union, finalized, bins).filter("shift > 0")
            return relocated.select("origin", "bin", "shift")
        n_groups = next_n_groups
        previous_state = (next_n_groups, n_bins)
        grouped = bins.groupBy(
            F.pmod(F.xxhash64("bin", F.lit(len(finalized))), F.lit(n_groups))
        )
        bins = materialize(
            grouped.applyInArrow(
                lambda group: _merge_group(group, capacity), _BINS_SCHEMA
            )
        )


def _merge_group(group: pa.Table, capacity: int) -> pa.Table:
    """Repack bins as items. Each merged bin inherits the id of the bin at offset 0."""
    bin_ids, first_idx, item_idx = np.unique(
        group["bin"].to_numpy(), return_index=True, return_inverse=True
    )
    bins, offsets, fills = best_fit_decreasing(
        group["fill"].to_numpy()[first_idx], capacity
    )
    merged_ids = np.empty(len(fills), np.int64)
    merged_ids[bins[offsets == 0]] = bin_ids[offsets == 0]
    return pa.table(
        {
            "origin": group["origin"],
            "bin": merged_ids[bins[item_idx]],
            "shift": group["shift"].to_numpy() + offsets[item_idx],
            "fill": fills[bins[item_idx]],
        }
    )
