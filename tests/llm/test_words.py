import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm.batches import pack, split_text_slices, unpack, rebatch_by_key
from reeltally.llm.corpus import deduplicate_by_id
from reeltally.llm.words import hash_windows, split_words
from reeltally.llm.workspace import workspace
from reeltally.storage.folders import Folder
from tests.llm.support import DOCS_SCHEMA, collect_sorted_rows, words_of

TEXTS = st.lists(
    st.none() | st.text(" \t\n\v\f\r\x00\x1c\xa0aAbÉ", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.booleans())
def test_split_words_matches_regex_and_hashes_match_iff_words_are_equal(texts, lower):
    expected = [words_of(text, lower) for text in texts]
    words = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower)
    joined = words.joined(np.arange(len(words.starts)), words.counts)
    assert [text.decode() for text in joined.to_pylist()] == [
        " ".join(w) for w in expected
    ]
    flat_words = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


@pytest.mark.parametrize("width", [1, 2, 5, 7, 20])
def test_hashes_match_iff_windows_are_equal(width):
    thue_morse = ["ab"[n.bit_count() % 2] for n in range(3000)]
    hashes = hash_windows(
        split_words(pa.array([" ".join(thue_morse)])).hashes(), width
    ).tolist()
    windows = [tuple(thue_morse[n : n + width]) for n in range(3001 - width)]
    assert (
        len(set(windows))
        == len(set(hashes))
        == len(set(zip(windows, hashes, strict=True)))
    )


def test_pack_unpack_round_trip():
    values, lengths = unpack(pack(np.arange(6), [0, 2, 2, 6])[1:], np.int64)
    assert (values.tolist(), lengths.tolist()) == ([2, 3, 4, 5], [0, 4])


def test_slices_cover_each_text_exactly_once():
    texts = pa.array(["x" * 30, None, "", "y" * 4, "z" * 4, "w" * 9])
    chunks = [texts[row_slice].to_pylist() for row_slice in split_text_slices(texts, 8)]
    assert len(chunks) > 2 and sum(chunks, []) == texts.to_pylist()


def test_rebatch_by_key_does_not_split_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3], [3, 4, 4])
    ]
    batch_keys = [table["key"].to_pylist() for table in rebatch_by_key(batches, "key")]
    assert batch_keys == [[1, 1, 1], [2, 2], [3, 3], [4, 4]]


def test_deduplicates_by_id_and_preserves_null_ids(frame):
    docs = frame(
        [(1, "a"), (1, "b"), (2, None), (2, None), (None, "c"), (None, "c")],
        DOCS_SCHEMA,
    )
    assert collect_sorted_rows(deduplicate_by_id(docs)) == [
        (1, "b"),
        (2, None),
        (None, "c"),
        (None, "c"),
    ]


def test_workspace_deletes_files_and_restores_config_on_error(spark):
    conf_key = "spark.sql.parquet.compression.codec"
    original_codec = spark.conf.get(conf_key)
    with pytest.raises(InterruptedError), workspace(spark, "trial") as ws:
        workspace_dir = Folder(spark, ws.path("."))
        doubled = ws.save("n", ws.save("n", spark.range(3)).selectExpr("2 * id AS id"))
        assert (
            collect_sorted_rows(doubled) == [(0,), (2,), (4,)]
            and len(workspace_dir.names()) == 1
        )
        raise InterruptedError
    assert not workspace_dir.exists() and spark.conf.get(conf_key) == original_codec
