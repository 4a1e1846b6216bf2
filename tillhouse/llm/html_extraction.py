"""Extract the main text of web pages using a graphical model over each page's DOM tree.

A node's label indicates whether it contains any main text. Message passing computes the probability
of that label for every text block, given the markup, sizes and links of the whole page.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Batches,
    sizes_to_offsets,
    sizes_to_segment_ids,
    rebatch_by_size,
)
from tillhouse.llm.cluster import map_batches
from tillhouse.llm.dom import Node, parse_page
from tillhouse.llm.tree_model import Forest, fit_weights, pair_marginals

_TREE_SCHEMA = "parents array<long>, sizes array<long>, features array<array<string>>, labels array<long>"
_TREE_ARROW_SCHEMA = pa.schema(
    {
        "parents": pa.list_(pa.int64()),
        "sizes": pa.list_(pa.int64()),
        "features": pa.list_(pa.list_(pa.string())),
        "labels": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class Extractor:
    """A trained extraction model: a mapping from feature name to index, and the feature weights."""

    features: Mapping[str, int]
    weights: np.ndarray

    def main_texts(self, pages: Sequence[str | None]) -> list[str]:
        parsed = [parse_page(html or "") for html in pages]
        forest = _build_forest(
            [_build_tree_record(*page) for page in parsed], self.features
        )
        content_probs = pair_marginals(forest, self.weights)[:, :, 1].sum(axis=1)
        content_masks = np.split(
            content_probs >= 0.5, np.cumsum([len(nodes) for nodes, _ in parsed])
        )
        return [
            "\n".join(node.text for node in compress(nodes, mask) if node.text)
            for (nodes, _), mask in zip(parsed, content_masks)
        ]


def train_extractor(labelled_df: DataFrame, max_pages: int = 2000) -> Extractor:
    """Train an extractor on a sample of up to ``max_pages`` rows of ``html`` and ``main_text``.

    A block is labelled as main text if it matches a line of ``main_text``. Rows with a null in
    either column are skipped. With no training pages, the extractor keeps every block.
    """
    sample_df = (
        labelled_df.select("html", "main_text").dropna().orderBy(F.xxhash64("html"))
    )
    trees = (
        map_batches(sample_df.limit(max_pages), _label_batches, _TREE_SCHEMA)
        .toArrow()
        .to_pylist()
    )
    feature_names = sorted(
        {name for tree in trees for names in tree["features"] for name in names}
    )
    vocabulary = {name: index for index, name in enumerate(feature_names)}
    labels = np.fromiter(
        chain.from_iterable(tree["labels"] for tree in trees), np.int64
    )
    return Extractor(
        vocabulary,
        fit_weights(_build_forest(trees, vocabulary), labels, len(vocabulary)),
    )


def extract_main_text(pages_df: DataFrame, extractor: Extractor) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its full-page ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by newlines in document order. Null, empty or textless HTML produces an empty
    string. Null and duplicate ids and URLs pass through, other columns are ignored, and an empty
    input produces no rows.
    """
    input_df = pages_df.select(
        F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html"
    )
    extract_fn = partial(_extract_batches, extractor=extractor)
    return map_batches(input_df, extract_fn, "page_id long, url string, text string")


def _build_tree_record(nodes: list[Node], parents: list[int]) -> dict[str, list]:
    return {
        "parents": parents,
        "sizes": [len(node.text) for node in nodes],
        "features": [node.features for node in nodes],
    }


def _build_forest(
    trees: list[dict[str, list]], vocabulary: Mapping[str, int]
) -> Forest:
    def flatten_field(name: str) -> list:
        return list(chain.from_iterable(tree[name] for tree in trees))

    node_counts = np.array([len(tree["parents"]) for tree in trees], np.int64)
    tree_ids = sizes_to_segment_ids(node_counts)
    node_features = flatten_field("features")
    parents = np.array(flatten_field("parents"), np.int64)
    sizes = np.array(flatten_field("sizes"), float)
    node_ids = sizes_to_segment_ids(np.fromiter(map(len, node_features), np.int64))
    feature_ids = np.array(
        [vocabulary.get(name, -1) for names in node_features for name in names],
        np.int64,
    )
    return Forest(
        np.where(parents < 0, -1, parents + sizes_to_offsets(node_counts)[tree_ids]),
        sizes / np.bincount(tree_ids, sizes)[tree_ids],
        node_ids[feature_ids >= 0],
        feature_ids[feature_ids >= 0],
    )


def _label_batches(batches: Batches) -> Batches:
    for batch in rebatch_by_size(batches, "html"):
        trees = []
        for page in batch.to_pylist():
            nodes, parents = parse_page(page["html"])
            main_lines = {
                " ".join(line.split()) for line in page["main_text"].split("\n")
            } - {""}
            labels = [int(node.text in main_lines) for node in nodes] + [1]
            for child in reversed(range(len(nodes))):
                labels[parents[child]] |= labels[child]
            trees.append(_build_tree_record(nodes, parents) | {"labels": labels[:-1]})
        yield pa.RecordBatch.from_pylist(trees, _TREE_ARROW_SCHEMA)


def _extract_batches(batches: Batches, extractor: Extractor) -> Batches:
    for batch in rebatch_by_size(batches, "html"):
        texts = pa.array(extractor.main_texts(batch["html"].to_pylist()), pa.string())
        yield batch.select(["page_id", "url"]).append_column("text", texts)
