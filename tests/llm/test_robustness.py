"""Tests that the text operators tolerate executor loss and invalid UTF-8."""

from pyspark.sql.functions import col

from reeltally.llm.bpe import encode_documents
from reeltally.llm.licenses import scan_licenses
from reeltally.llm.line_dedup import remove_aligned_lines
from reeltally.llm.near_dedup import find_near_duplicates
from reeltally.llm.queries import load_production_tokenizer
from reeltally.llm.substring_dedup import remove_repeated_spans
from reeltally.llm.toxicity import fit_toxicity, score_toxicity
from reeltally.llm.workspace import Workspace
from tests.llm.support import (
    DOCS_SCHEMA,
    apply_random_edits,
    make_random_text,
    collect_sorted_rows,
)
from tests.test_executor_loss import simulate_executor_loss


def test_near_dedup_tolerates_executor_loss_after_every_pass(spark, frame, monkeypatch):
    original_save = Workspace.save

    def save_with_executor_loss(*args):
        saved_df = original_save(*args)
        simulate_executor_loss(spark)
        return saved_df

    monkeypatch.setattr(Workspace, "save", save_with_executor_loss)
    texts = [
        make_random_text(0, 200),
        make_random_text(1, 200),
        apply_random_edits(make_random_text(0, 200), 0, 1),
    ]
    components = find_near_duplicates(
        frame(list(enumerate(texts)), DOCS_SCHEMA).repartition(2)
    )
    simulate_executor_loss(spark)
    assert collect_sorted_rows(components.select("doc_id", "component_id")) == [
        (0, 0),
        (1, 1),
        (2, 0),
    ]


def test_invalid_utf8_bytes_decode_to_replacement_characters(frame):
    # The input deliberately contains an invalid UTF-8 byte.
    invalid_utf8 = b"a line with a \xff byte in it"
    expected_text = "a line with a � byte in it"
    docs = frame([(1, invalid_utf8), (2, invalid_utf8)], "doc_id long, text binary")
    docs = docs.withColumn("text", col("text").cast("string"))
    for deduped_df in (remove_aligned_lines(docs), remove_repeated_spans(docs, k=3)):
        assert collect_sorted_rows(deduped_df.select("doc_id", "text")) == [
            (1, expected_text),
            (2, ""),
        ]
    assert (
        encode_documents(docs, load_production_tokenizer(), True).first().decoded
        == expected_text
    )
    assert len(score_toxicity(docs, fit_toxicity(docs, docs, 0.5)).collect()) == 2
    assert len(scan_licenses(docs).collect()) == 2
