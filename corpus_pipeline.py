"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage and is checkpointed as Parquet to the shared
directory before the next one starts. Every stage except the last preserves its input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.cluster import run_and_checkpoint
from tillhouse.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, in_fold
from tillhouse.llm.decontamination import drop_contaminated, find_contamination
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.repeats import (
    remove_repeated_spans,
    find_repeated_spans,
    find_repeated_word_spans,
    union_spans,
)
from tillhouse.llm.simhash import drop_near_duplicates
from tillhouse.llm.tokenization import get_tokenizer_path
from tillhouse.llm.toxicity import drop_toxic, train_from_labels


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. One of five label folds is held out for evaluation."""
    return drop_toxic(
        docs, train_from_labels(docs, LABELS.read(spark, sf_dir).filter(~in_fold(0)))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated 51-word or 400-byte spans. May leave a text empty."""
    spans = union_spans(
        find_repeated_word_spans(docs, words=51), find_repeated_spans(docs, length=400)
    )
    return remove_repeated_spans(docs, spans)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words matching the benchmark in ``sf_dir``."""
    return drop_contaminated(
        docs, find_contamination(docs, BENCHMARK.read(spark, sf_dir))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning pieces with token IDs and checksums."""
    pieces = pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=2048
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES:
        docs = run_and_checkpoint(spark, partial(stage, spark, docs, sf_dir))
    return docs
