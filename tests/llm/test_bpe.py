import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reeltally.llm import bpe
from reeltally.llm.queries import (
    TOKENIZER_FILE,
    load_production_tokenizer,
    token_round_trip,
)
from tests.llm.support import DOCS_SCHEMA, collect_by_id, make_random_text

FRAGMENTS = st.sampled_from(
    [
        *"  \t\n\r\x1c\x85\xa0 '''stmdSaé1²!.😀字\x00",
        "re",
        "ve",
        "ll",
        "<|endoftext|>",
        "<|end",
    ]
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_production_tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@settings(deadline=None, max_examples=400)
@given(
    texts=st.lists(st.lists(FRAGMENTS).map("".join) | st.text(), min_size=1, max_size=5)
)
def test_encoding_matches_tokenizers_library_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(texts))
    assert ids.to_pylist() == [
        library.encode(t, add_special_tokens=False).ids for t in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_tokens_do_not_span_document_boundaries(tokenizer, library):
    texts = ["<|endof", "text|>", "it'", "s ", "a", "b  ", "", "'l", "l"]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode(t).ids for t in texts
    ]


def test_long_pieces_and_full_cache_do_not_affect_encoding(
    tokenizer, library, monkeypatch
):
    monkeypatch.setattr(bpe, "CACHE_PIECES", 10)
    texts = ["a" * 50_000, "ab" * 9_000 + " " * 5_000 + "x", make_random_text(0, 2_000)]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode(t).ids for t in texts
    ]


def test_rejects_non_byte_level_models():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.ByteTokenizer.from_file(
            str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        )


def test_handles_edge_case_rows(frame, tokenizer, library, with_clashing_columns):
    rows = [
        (1, None),
        (2, ""),
        (None, "Hello"),
        (3, "twice"),
        (3, "twice"),
        (4, make_random_text(1, 400_000)),
    ]
    encoded = with_clashing_columns(
        lambda docs: bpe.encode_documents(docs, tokenizer, round_trip=True),
        frame(rows, DOCS_SCHEMA),
    )
    assert [row.decoded for row in encoded] == [text or "" for _, text in rows]
    assert [row.token_ids for row in encoded[:3]] == [
        [],
        [],
        library.encode("Hello").ids,
    ]
    assert bpe.encode_documents(frame([], DOCS_SCHEMA), tokenizer).collect() == []


def test_decode_handles_null_empty_and_invalid_token_ids(frame, tokenizer, library):
    partial_char_ids = library.encode("😀").ids[:1]
    id_lists = [None, [], [15496, None, -1, 10**6], partial_char_ids]
    decoded = bpe.decode_documents(
        frame([(ids,) for ids in id_lists], "token_ids array<int>"), tokenizer
    )
    assert [row.decoded for row in decoded.collect()] == ["", "", "Hello", "�"]


def test_query_digests_match_tokenizers_library(spark, sample_dir, library):
    actual = collect_by_id(token_round_trip(spark, sample_dir))
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    assert len(actual) == len(docs)
    for doc, encoding in zip(
        docs, library.encode_batch([doc["text"] or "" for doc in docs])
    ):
        texts = ",".join(map(str, encoding.ids)), library.decode(encoding.ids, False)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert actual[doc["doc_id"]][1:] == (len(encoding.ids), *digests)
