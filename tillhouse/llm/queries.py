"""Named queries that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.execution import scratch_folder
from tillhouse.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES, in_fold
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.language_model import (
    PieceModel,
    adapt_scores,
    count_words,
    score_documents,
)
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.repeats import (
    measure_repeats,
    find_repeated_spans,
    find_repeated_word_spans,
)
from tillhouse.llm.search import build_index, search
from tillhouse.llm.simhash import group_near_duplicates
from tillhouse.llm.token_files import read_token_files, write_token_files
from tillhouse.llm.tokenization import get_tokenizer_path
from tillhouse.llm.toxicity import THRESHOLD, score_toxicity, train_from_labels
from tillhouse.llm.url_filter import classify_urls

_URL_RULES_SQL = """
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
        ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/') AS rules(verdict, host, path)
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus-wide top 10 BM25 matches for each document whose id is divisible by 100."""
    docs = DOCUMENTS.read(spark, data_dir)
    queries = docs.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text")
    return search(build_index(docs), queries, k=10)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    docs = DOCUMENTS.read(spark, data_dir)
    pieces = pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=2048
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarise the matched items."""
    contamination = find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 4.
    """
    groups = group_near_duplicates(
        DOCUMENTS.read(spark, data_dir), shingle_words=4, radius=4
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, then read back each document's offset, length and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    docs = DOCUMENTS.read(spark, data_dir)
    write_token_files(
        docs, output_dir, get_tokenizer_path("word_bpe_49k.json"), end_id=2
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = in_fold(0)
    model = train_from_labels(docs, LABELS.read(spark, data_dir).filter(~is_held_out))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on URL rules or its host's links."""
    return classify_urls(PAGES.read(spark, data_dir), spark.sql(_URL_RULES_SQL))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document under subword and word models trained with one of five folds held out."""
    docs = DOCUMENTS.read(spark, data_dir)
    is_held_out = in_fold(1)
    counts = count_words(docs.filter(~is_held_out))
    model = PieceModel.from_sentencepiece(get_tokenizer_path("piece_bpe_32k.model"))
    scores = score_documents(docs, adapt_scores(model, counts), counts)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's coverage by repeated 400-byte substrings and hash the remainder.

    Repeated passages of more than 50 words are often shorter than 400 bytes, and so are not
    removed. The last two columns measure all such passages, regardless of byte length.
    """
    docs = DOCUMENTS.read(spark, data_dir)
    word_spans = find_repeated_word_spans(docs, words=51)
    return measure_repeats(
        docs, find_repeated_spans(docs, length=400), word_spans
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "n_word_span_bytes",
        "n_word_spans",
    )
