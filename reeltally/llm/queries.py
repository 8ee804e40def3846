"""Queries that run each corpus operator on a data directory with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, sha2

from reeltally.llm.bpe import ByteTokenizer, encode_documents
from reeltally.llm.corpus import in_fold, read_corpus_table, word_count
from reeltally.llm.cross_polytope import build_index, search_index
from reeltally.llm.licenses import scan_licenses
from reeltally.llm.line_dedup import remove_aligned_lines
from reeltally.llm.mixing import (
    cycle_weights,
    mix_sources,
    allocate_targets,
    compute_source_sizes,
)
from reeltally.llm.near_dedup import find_near_duplicates
from reeltally.llm.perplexity import score_documents
from reeltally.llm.pitman_yor import train_language_model
from reeltally.llm.substring_dedup import remove_repeated_spans
from reeltally.llm.top_k import INTEGER_PRODUCT, exact_top_k, quantise
from reeltally.llm.toxicity import fit_toxicity_on_labels, score_toxicity
from reeltally.llm.workspace import workspace
from reeltally.storage.scratch import materialize

TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (5, 2, 1)
EPOCHS = 1.5
MAX_COPIES = 2
TOKENIZER_FILE = "byte_bpe_50k.json"


def load_production_tokenizer(tokenizer_dir: str | None = None) -> ByteTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return ByteTokenizer.from_file(os.path.join(tokenizer_dir, TOKENIZER_FILE))


def compute_production_targets(source_sizes: DataFrame) -> DataFrame:
    """Compute each source's target word count from the output of ``compute_source_sizes``."""
    return allocate_targets(
        cycle_weights(source_sizes, SOURCE_WEIGHTS), EPOCHS, MAX_COPIES
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding one of five folds out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels")
    model = fit_toxicity_on_labels(
        docs.filter(~is_held_out), labels.filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of every 100th embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors, k=10), vectors.filter(col("vec_id") % 100 == 0)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 20-word span that occurred earlier, and hash the remaining text."""
    deduplicated = remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents"), k=20
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that align with an earlier document, and report their sources."""
    deduplicated = remove_aligned_lines(read_corpus_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed_lines", "removed_blocks", "text"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many copies of each document are needed to meet the target source weights."""
    docs = read_corpus_table(spark, data_dir, "documents")
    size = col("size")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(
        doc_sizes,
        compute_production_targets(compute_source_sizes(doc_sizes, size)),
        size,
        MAX_COPIES,
    )
    sampled_words = (size * col("copies")).alias("taken")
    return mixed.select(
        "doc_id",
        size,
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose 5-word shingle sets have a Jaccard similarity of at least 0.85."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and hash the token ids and the decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(docs, load_production_tokenizer(), round_trip=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(2, 7)
    with workspace(spark, "language-model") as scratch:
        model = train_language_model(docs.filter(~is_held_out), scratch.path("model"))
        scores = score_documents(docs, model)
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 vectors by quantised inner product for every 50th embedding."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"), 256)
    return exact_top_k(
        vectors.filter(col("vec_id") % 50 == 0), vectors, 5, INTEGER_PRODUCT
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known licences and licence notices that match all or part of each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))
