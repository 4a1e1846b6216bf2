"""Link 64-bit fingerprints within a Hamming radius, with no false negatives.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each bit gets a
non-zero label of ``radius + 1`` bits, and mask ``v`` keeps the bits whose label has odd parity with
``v``. For any ``radius`` bits, some non-zero ``v`` is orthogonal to all of their labels, so two
fingerprints that differ only in those bits are equal under that mask.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Batches
from tillhouse.llm.cluster import map_batches
from tillhouse.operators.joins import Lookup, look_up

_BUCKET_KEY = ("mask", "masked")
_TILE_KEY = (*_BUCKET_KEY, "tile")


def build_covering_masks(radius: int) -> list[int]:
    """Return the ``2 ** (radius + 1) - 1`` covering masks as signed 64-bit integers."""
    if not 0 <= radius <= 10:
        raise ValueError("radius must be from 0 to 10")
    vectors = np.arange(1, 2 ** (radius + 1))
    # An odd stride distributes the labels evenly, so every mask keeps about half of the bits.
    labels = np.resize(vectors * 0x9E3779B1 % (len(vectors) + 1), 64)
    mask_bits = np.bitwise_count(vectors[:, None] & labels) % 2
    return (
        np.packbits(mask_bits, axis=1, bitorder="little").view("<i8").ravel().tolist()
    )


def find_spanning_edges(
    fingerprints_df: DataFrame, radius: int, part_size: int = 512
) -> DataFrame:
    """Return edges (``one``, ``other``) that span each cluster of similar fingerprints.

    The edges form the same connected components as the set of all pairs within ``radius``.

    ``fingerprints_df`` must be a materialized table of distinct ``fingerprint`` values. To handle
    skew, buckets larger than ``part_size`` are split into parts of about that size, and each pair
    of parts forms a tile that can be processed independently. Each task computes the Hamming
    distances within its tiles and returns only a spanning forest.
    """
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in build_covering_masks(radius))
    )
    masked_df = fingerprints_df.select(
        "fingerprint", F.posexplode(masks).alias("mask", "bits")
    )
    masked_df = masked_df.selectExpr(
        "fingerprint", "mask", "fingerprint & bits AS masked"
    )
    num_parts = F.ceil(F.count("*") / part_size).cast("int")
    skewed_buckets_df = (
        masked_df.groupBy(*_BUCKET_KEY)
        .agg(num_parts.alias("parts"))
        .filter("parts > 1")
    )
    tiles_df = (
        look_up(
            masked_df, Lookup(skewed_buckets_df, _BUCKET_KEY), spread_by="fingerprint"
        )
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", F.pmod(F.xxhash64("fingerprint"), "parts"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .filter("partner <> own OR parts = 1")
        .withColumn(
            "tile", F.expr("least(own, partner) * parts + greatest(own, partner)")
        )
        .select(*_TILE_KEY, "fingerprint")
    )
    sorted_df = tiles_df.repartition(*_TILE_KEY).sortWithinPartitions(
        "masked", "mask", "tile"
    )
    return map_batches(
        sorted_df, partial(_link_tiles, radius=radius), "one long, other long"
    )


def _link_tiles(batches: Batches, radius: int) -> Batches:
    """Yield spanning edges for rows sorted by tile.

    A tile can cross a batch boundary, so each batch's last tile is carried over to the next batch.
    """
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        key_changed = np.any(
            [np.diff(rows[name].to_numpy()) for name in _TILE_KEY], axis=0
        )
        boundaries = np.concatenate(([0], np.flatnonzero(key_changed) + 1, [len(rows)]))
        tile_ends = np.repeat(boundaries[1:], np.diff(boundaries))
        yield _build_spanning_forest(rows["fingerprint"].to_numpy(), tile_ends, radius)
        carryover = [rows[boundaries[-2] :]]


def _build_spanning_forest(
    fingerprints: np.ndarray, tile_ends: np.ndarray, radius: int
) -> pa.RecordBatch:
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = fingerprints.view(np.uint64)
    rows, offset = np.arange(len(bits)), 1
    while len(rows := rows[rows + offset < tile_ends[rows]]):
        matches = rows[np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= radius]
        _union_sets(roots, node_ids[matches], node_ids[matches + offset])
        offset += 1
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"one": nodes[has_parent], "other": nodes[roots[has_parent]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of paired nodes in place, compressing paths to each set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
