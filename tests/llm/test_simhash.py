import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    prose,
    read_rows,
    with_conflicting_columns,
)
from tests.support import values
from tillhouse.llm.covering import build_covering_masks, find_spanning_edges
from tillhouse.llm.queries import simhash_groups
from tillhouse.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    group_near_duplicates,
)
from tillhouse.session import overridden


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("radius", [0, 1, 3, 4])
def test_masks_cover_all_bit_flips_within_radius(radius):
    flips = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], radius)), np.uint64
    )
    masks = np.array(build_covering_masks(radius)).view(np.uint64)
    assert np.logical_or.reduce([flips & mask == 0 for mask in masks]).all()
    assert np.bitwise_count(masks).min() >= 32


def test_simhash_matches_reference_implementation():
    for text in [
        *EDGE_CASE_TEXTS,
        "a b c d",
        "a b c d e",
        "x " * 70_000 + prose(1, 70_000),
    ]:
        assert compute_simhash((text or "").encode(), 4) == reference_fingerprint(text)


def test_tiling_skewed_buckets_preserves_connected_components(spark, as_if_large):
    rng = random.Random(0)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(24), rng.randrange(3, 9)))
        for centre in (rng.getrandbits(64) - 2**63 for _ in range(3))
        for _ in range(150)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        edges = values(find_spanning_edges(fingerprints_df, radius=4, part_size=2))
    near_pairs = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 4
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)
    assert (
        3
        < len(set(reference_connected_components(fingerprints, near_pairs).values()))
        < len(fingerprints) / 2
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    text = prose(1, 3000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (9, text),
        (8, f"{text} more"),
        (3, "One"),
        (None, text.upper()),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, [*rows, (None, "alone")]))
    assert values(group_near_duplicates(docs_df), "doc_id", "component_id") == [
        *[(None, None), (None, 8), (0, 0), (1, 0), (2, 0)],
        *[(3, 3), (3, 3), (4, 4), (5, 5), (8, 8), (9, 8)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id") == [(None,), (0,), (3,), (4,), (5,), (8,)]


def test_deduplicating_empty_corpus_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).count() == 0


def test_simhash_groups_matches_all_pairs_comparison(spark, medium_data):
    rows = read_rows(medium_data, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    assert values(simhash_groups(spark, medium_data)) == sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_connected_components(
            fingerprints, near_pairs
        ).items()
    )
