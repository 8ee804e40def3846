from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from reeltally.llm.queries import load_production_tokenizer
from tests.llm.conftest import CONFLICTING_COLUMN_NAMES
from tests.llm.support import apply_random_edits, make_random_text, words_of

COLUMNS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
        **dict.fromkeys(
            [*CONFLICTING_COLUMN_NAMES, "score", "size", "copies", "n_lines"],
            pa.string(),
        ),
    }
)
FOOTER = "A made-up footer that many of the pages carry."


def write_folder(data_dir, texts: list, toxic: set) -> str:
    rows = [
        {name: name for name in COLUMNS.names}
        | {
            "doc_id": n,
            "text": text,
            "source": ["a", "b", None][n % 3],
            "n_chars": len(text or ""),
        }
        for n, text in enumerate(texts)
    ]
    labels = [{"doc_id": n, "toxic": int(n in toxic)} for n in range(0, len(texts), 2)]
    labels_schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(pa.Table.from_pylist(rows, COLUMNS), data_dir / "documents.parquet")
    pq.write_table(
        pa.Table.from_pylist(labels, labels_schema), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    # "snarg" is a made-up insult.
    clean_texts = [make_random_text(n, 120) for n in range(150)]
    texts = [
        f"{text}\n{FOOTER}" if n % 4 == 1 else text
        for n, text in enumerate(clean_texts)
    ]
    texts += [f"{make_random_text(n, 50)} snarg" for n in range(150, 180)]
    texts += [
        clean_texts[0],
        apply_random_edits(clean_texts[2], 0, 1),
        apply_random_edits(clean_texts[3], 0, 20),
        None,
        "",
    ]
    data_dir = write_folder(tmp_path, texts, toxic=set(range(150, 180)))

    docs = input_docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == input_docs.schema
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        outputs[name] = docs.collect()

    ids = {name: sorted(row.doc_id for row in rows) for name, rows in outputs.items()}
    assert ids["toxicity"] == [*range(150), *range(180, 185)]
    assert ids["line_dedup"] == [*range(150), *range(181, 185)]
    assert [
        row.doc_id for row in outputs["line_dedup"] if FOOTER in (row.text or "")
    ] == [1]
    assert all(row.n_chars == len(row.text or "") for row in outputs["line_dedup"])
    assert ids["near_dedup"] == [*range(150), *range(182, 185)]
    words_before_mix, words_after_mix = (
        sum(len(words_of(row.text)) for row in outputs[name])
        for name in ("near_dedup", "source_mix")
    )
    assert words_after_mix == pytest.approx(1.5 * words_before_mix, rel=0.01)
    assert (
        max(Counter(ids["source_mix"]).values()) == 2
        and ids["bpe"] == ids["source_mix"]
    )
    text_by_id = {row.doc_id: row.text or "" for row in outputs["source_mix"]}
    decoded = load_production_tokenizer().decode(
        pa.array([row.token_ids for row in outputs["bpe"]])
    )
    assert decoded.to_pylist() == [text_by_id[row.doc_id] for row in outputs["bpe"]]
    assert all(
        row.lossless and row.score == "score" and row.size == "size"
        for row in outputs["bpe"]
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    tokens = corpus_pipeline.run(
        spark, write_folder(tmp_path, [], set()), str(tmp_path / "out")
    )
    assert tokens.collect() == [] and "token_ids" in tokens.columns
