"""From raw documents to token ids: drop toxic text, deduplicate, mix the sources and encode.

Each stage takes the Spark session, the previous stage's output, and the data directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from reeltally.llm.bpe import encode_documents
from reeltally.llm.corpus import (
    WORD,
    read_corpus_table,
    unique_column_name,
    row_struct,
    word_count,
)
from reeltally.llm.line_dedup import remove_aligned_lines
from reeltally.llm.mixing import mix_sources, repeat_copies, compute_source_sizes
from reeltally.llm.near_dedup import drop_near_duplicates
from reeltally.llm.queries import (
    MAX_COPIES,
    TOXICITY_THRESHOLD,
    compute_production_targets,
    load_production_tokenizer,
)
from reeltally.llm.toxicity import fit_toxicity_on_labels, score_toxicity
from reeltally.llm.workspace import workspace
from reeltally.session import build_session
from reeltally.storage.scratch import resolve_output_path, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table."""
    model = fit_toxicity_on_labels(docs, read_corpus_table(spark, sf_dir, "labels"))
    score_col = unique_column_name(docs, "score")
    return (
        score_toxicity(docs, model, score_col)
        .filter(col(score_col) < TOXICITY_THRESHOLD)
        .drop(score_col)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents, and update ``n_chars``.

    Documents left with no words are dropped. Unchanged documents are kept, even if they have none.
    """
    deduped_df = remove_aligned_lines(docs.select("doc_id", "text", row_struct(docs)))
    is_changed = col("n_removed_lines") > 0
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(is_changed, length("text")).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    filtered_df = deduped_df.filter(~is_changed | col("text").rlike(WORD))
    return filtered_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Copies share the same ``doc_id``."""
    doc_size = word_count("text")
    targets = compute_production_targets(compute_source_sizes(docs, doc_size))
    sized_df = docs.select("doc_id", "source", doc_size.alias("size"), row_struct(docs))
    return repeat_copies(
        mix_sources(sized_df, targets, col("size"), MAX_COPIES)
    ).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``; ``lossless`` is true if they decode to the original."""
    encoded_df = encode_documents(docs, load_production_tokenizer(), round_trip=True)
    validation_cols = {
        "n_tokens": size("token_ids").cast("long"),
        "lossless": col("decoded") == coalesce("text", lit("")),
    }
    return encoded_df.withColumns(validation_cols).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("source_mix", mix_to_weights),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and write the result to a new ``output`` directory.

    Each stage's result is checkpointed as Parquet in the shared directory and read back, so losing
    an executor only requires recomputing part of one stage.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with workspace(spark, "corpus") as corpus_workspace:
        for _, stage in filter_stages:
            docs = corpus_workspace.save("documents", stage(spark, docs, sf_dir))
        return write_table(
            final_stage(spark, docs, sf_dir),
            resolve_output_path(spark, output, "tokens"),
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
