import numpy as np
import pytest

from reeltally.llm import substring_dedup
from reeltally.llm.queries import repeated_passages
from reeltally.llm.sql import WORDS_AFTER_SUBSTRING_DEDUP
from reeltally.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from reeltally.llm.words import WordSpans
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    apply_random_edits,
    make_random_text,
    collect_sorted_rows,
    sql_rows,
    words_of,
)


def brute_force_substring_dedup(rows, k):
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = words_of(text), set()
        for start in range(len(words) - k + 1):
            window = tuple(words[start : start + k])
            removed_positions.update(range(start, start + k) if window in seen else ())
            seen.add(window)
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        results[doc_id] = (doc_id, deduped_text, len(words), len(removed_positions))
    return results


@pytest.mark.parametrize("k", [1, 6, 20])
def test_overlapping_repeats_match_brute_force(
    frame, scattered, set_conf, monkeypatch, k
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    monkeypatch.setattr(substring_dedup, "CHUNK_EDGES", 50)
    monkeypatch.setattr(substring_dedup, "CROWDED_EDGES", 15)
    monkeypatch.setattr(substring_dedup, "EDGES_PER_GAUGE", 2)
    base = make_random_text(0, 150)
    phrase = make_random_text(1, 12)
    texts = [make_random_text(n, 200, vocabulary=2) for n in range(15)]
    texts += [apply_random_edits(base, n, n % 4) for n in range(25)]
    texts += [
        f"{make_random_text(n, 15)}\n{phrase}\t{make_random_text(-n - 99, 15)}"
        for n in range(10, 40)
    ]
    texts += [
        "la " * 300,
        "a b c " * 40,
        base.upper(),
        make_random_text(2, k - 1),
        make_random_text(2, k - 1),
    ]
    rows = [((n * 37) % 101 - 50, text) for n, text in enumerate(texts)]
    assert collect_by_id(
        remove_repeated_spans(frame(rows, DOCS_SCHEMA).repartition(3), k)
    ) == brute_force_substring_dedup(rows, k)


def test_duplicate_passage_is_reported_as_single_span_with_source(frame, scattered):
    passage = make_random_text(0, 500)
    rows = [
        (1, f"one two {passage} end"),
        (2**40, f"{make_random_text(1, 30)} {passage}"),
        (3, make_random_text(2, 99)),
    ]
    assert collect_sorted_rows(find_repeated_spans(frame(rows, DOCS_SCHEMA))) == [
        (2**40, 30, 500, 1, 2)
    ]


def test_source_verification_rejects_fingerprint_collisions(frame, monkeypatch):
    original_hashes = WordSpans.hashes
    monkeypatch.setattr(
        WordSpans,
        "hashes",
        lambda words, seed: original_hashes(words, seed) * np.uint64(seed),
    )
    rows = [
        (1, make_random_text(1, 30)),
        (2, make_random_text(2, 30)),
        (3, make_random_text(1, 30)),
    ]
    assert collect_by_id(
        remove_repeated_spans(frame(rows, DOCS_SCHEMA))
    ) == brute_force_substring_dedup(rows, 20)


def test_handles_edge_case_rows(frame, with_clashing_columns):
    text = make_random_text(0, 25)
    long_text = make_random_text(1, 200_000)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, None),
        (3, " \n"),
        (4, f"{long_text} {long_text}"),
    ]
    deduped_rows = with_clashing_columns(
        remove_repeated_spans, frame(rows, DOCS_SCHEMA)
    )
    assert len(deduped_rows) == 5
    assert {row.doc_id: (row.text, row.n_removed) for row in deduped_rows} == {
        None: (text, 0),
        1: (text, 0),
        2: ("", 0),
        3: ("", 0),
        4: (long_text, 200_000),
    }
    assert remove_repeated_spans(frame([], DOCS_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, WORDS_AFTER_SUBSTRING_DEDUP)
    assert collect_sorted_rows(repeated_passages(spark, sample_dir)) == expected
