"""Near-duplicate detection by SimHash fingerprints and covering locality-sensitive hashing."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import Batches, rebatch_by_size
from tillhouse.llm.cluster import map_batches, checkpoint_to_shared_dir
from tillhouse.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    join_results,
    exclude_by_key,
)
from tillhouse.llm.covering import find_spanning_edges
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import Lookup, look_up

_SEED = 42
_SHINGLES_PER_CHUNK = 2**16 - 1


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Groups are the connected components formed by linking fingerprints with a Hamming distance of at
    most ``radius``. A group's id is its smallest ``doc_id``. Fingerprints are deduplicated before
    the search, so a set of exact duplicates costs the same as one document.

    A null or blank text has fingerprint 0 and is linked normally. Duplicate rows are preserved. A
    null ``doc_id`` is ignored when choosing the group id, so a group with only null ids has a null
    id. Other columns are ignored, and an empty corpus returns no rows.
    """
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    schema = "doc_id long, text_hash long, fingerprint long"
    fingerprints = checkpoint_to_shared_dir(
        map_batches(select_keyed_texts(docs), fingerprint_fn, schema)
    )
    aggregations = (F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    distinct_fingerprints = checkpoint_to_shared_dir(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )
    roots = connected_components(
        find_spanning_edges(distinct_fingerprints, radius), "one", "other"
    )
    members = roots.selectExpr(
        "explode(array(node, root)) AS fingerprint", "root"
    ).distinct()
    grouped = checkpoint_to_shared_dir(
        distinct_fingerprints.join(members, "fingerprint", "left")
        .filter("root IS NOT NULL OR copies > 1")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    component_lookup = Lookup(
        grouped.groupBy("root").agg(F.min("first").alias("component_id")), ["root"]
    )
    component_ids = look_up(grouped, component_lookup, spread_by="fingerprint").select(
        "fingerprint", "component_id"
    )
    return look_up(
        fingerprints, Lookup(component_ids, ["fingerprint"]), spread_by="doc_id"
    ).select(
        *DOC_KEY,
        "fingerprint",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``group_near_duplicates`` group.

    When rows tie because their ids are duplicated or all null, one row is kept per distinct text.
    """
    groups = group_near_duplicates(docs, shingle_words, radius)
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    duplicate_keys = checkpoint_to_shared_dir(
        groups.groupBy(*DOC_KEY)
        .agg(F.every(is_canonical).alias("leads"), F.count("*").alias("repeats"))
        .filter("NOT leads OR repeats > 1")
    )
    unique_docs = exclude_by_key(docs, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.filter("leads").select(*DOC_KEY)
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    deduplicated = join_results(
        docs, repeated_canonical_keys, "left_semi"
    ).dropDuplicates(list(DOC_KEY))
    return unique_docs.union(deduplicated.select("row.*"))


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a text: the bits set in more than half of its XXH64 shingle hashes.

    A to Z are lower-cased and words are split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def _fingerprint_batches(batches: Batches, shingle_words: int) -> Batches:
    for batch in rebatch_by_size(batches, "text"):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = np.array(
            [compute_simhash(text, shingle_words) for text in texts], np.uint64
        )
        yield batch.select(DOC_KEY).append_column(
            "fingerprint", pa.array(fingerprints.view(np.int64))
        )
