import random

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from reeltally.llm import line_dedup
from reeltally.llm.line_dedup import (
    find_common_blocks,
    patience_matches,
    remove_aligned_lines,
)
from reeltally.llm.queries import repeated_lines
from reeltally.storage.scratch import materialize
from tests.llm.support import DOCS_SCHEMA, collect_by_id, make_random_text

A, B, C, D, E, FOOTER = (make_random_text(seed, 8) for seed in range(6))


def lines(*parts: str) -> str:
    return "\n".join(parts)


@given(st.lists(st.integers(0, 6)), st.lists(st.integers(0, 6)))
def test_matches_are_a_common_subsequence(a, b):
    matches = patience_matches(a, b)
    assert all(a[i] == b[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in zip(matches, matches[1:]))


@given(st.permutations(range(9)))
def test_unique_lines_yield_longest_common_subsequence(shuffled):
    lengths = []
    for i, value in enumerate(shuffled):
        lengths.append(
            1 + max((lengths[j] for j in range(i) if shuffled[j] < value), default=0)
        )
    assert len(patience_matches(range(9), shuffled)) == max(lengths)


def test_alignment_anchors_on_unique_lines_not_frequent_ones():
    assert list(find_common_blocks("x}}}f}y", "zf}}}}w")) == [(4, 2)]


def test_removes_aligned_blocks_from_later_document(frame, scattered):
    rows = [
        (1, lines(A, "Yes.", "", B, C)),
        (2, lines("New start", f"  {A}\r", "Yes.", "", B, "New end")),
        (3, lines(D, "Yes.", E, D)),
        (4, lines(E, "between", C)),
        (5, lines(A, "Yes.", "", B, C)),
        (6, lines(C, "moved", A, "Yes.", "and again", A, "Yes.")),
    ]
    actual = collect_by_id(remove_aligned_lines(frame(rows, DOCS_SCHEMA)))
    assert {n: (row.text, row.removed_blocks) for n, row in actual.items()} == {
        1: (rows[0][1], []),
        2: (lines("New start", "New end"), [(1, 4, 1)]),
        3: (rows[2][1], []),
        4: ("between", [(0, 1, 3), (2, 1, 1)]),
        5: ("", [(0, 5, 1)]),
        6: (lines("moved", "and again"), [(0, 1, 1), (2, 2, 1), (5, 2, 1)]),
    }


def test_removes_duplicate_block_of_short_lines_regardless_of_first_occurrence(frame):
    menu = ["Home", "About us", "Products", "Pricing", "Contact", "Sign in"]
    rows = [(n, lines(make_random_text(n + 9, 9), item)) for n, item in enumerate(menu)]
    rows += [(10, lines(*menu)), (11, lines(*menu))]
    rows += [(12, A), (13, lines("Hi", A, "Bye")), (14, lines(B, "Hi", A, "Bye", C))]
    actual = collect_by_id(remove_aligned_lines(frame(rows, DOCS_SCHEMA)))
    changed = {
        n: (row.text, row.removed_blocks)
        for n, row in actual.items()
        if row.removed_blocks
    }
    assert changed == {
        11: ("", [(0, 6, 10)]),
        13: (lines("Hi", "Bye"), [(1, 1, 12)]),
        14: (lines(B, C), [(1, 3, 13)]),
    }


def test_removes_exactly_the_duplicate_runs_meeting_min_length(frame, scattered):
    rng = random.Random(0)
    texts = {}
    seen = set()
    expected = {}
    for n in range(300):
        choices = ["", *(f"{n // 6}{'x' * size}" for size in (1, 4, 7, 20))]
        texts[n] = text = rng.choices(choices, k=rng.choice([2, 5, 60]))
        spans = [range(a, b) for b in range(len(text) + 1) for a in range(b)]
        runs = {span: tuple(text[i] for i in span) for span in spans}
        expected[n] = {i for span, run in runs.items() if run in seen for i in span}
        seen.update(run for run in runs.values() if sum(map(len, run)) >= 20)
    actual = collect_by_id(
        remove_aligned_lines(
            frame([(n, lines(*t)) for n, t in texts.items()], DOCS_SCHEMA)
        )
    )
    assert_only_duplicates_removed(texts, actual)
    assert expected == {
        n: {start + i for start, size, _ in row.removed_blocks for i in range(size)}
        for n, row in actual.items()
    }


def test_removes_short_lines_with_high_document_frequency(frame):
    rows = [
        (
            n,
            lines(
                "Share",
                make_random_text(n + 9, 9),
                "",
                make_random_text(n + 99, 9),
                "Yes.",
            ),
        )
        for n in range(9)
    ]
    rows += [
        (9, lines(A, "Share", B, "Share")),
        (10, lines(*["No."] * 30)),
        (11, lines(C, "No.")),
    ]
    actual = collect_by_id(remove_aligned_lines(frame(rows, DOCS_SCHEMA)))
    assert {
        n: row.removed_blocks for n, row in actual.items() if row.removed_blocks
    } == {
        **dict.fromkeys(range(1, 9), [(0, 1, 0)]),
        9: [(1, 1, 0), (3, 1, 0)],
    }


def test_keeps_only_first_occurrence_of_frequent_line_or_document(frame, scattered):
    rows = [(n, lines(make_random_text(n + 9, 9), FOOTER)) for n in range(600)]
    rows += [(n, lines(A, "Hi", B)) for n in range(600, 900)]
    actual = collect_by_id(remove_aligned_lines(frame(rows, DOCS_SCHEMA)))
    assert [n for n, row in actual.items() if FOOTER in row.text] == [0]
    assert all(actual[n].text == make_random_text(n + 9, 9) for n in range(1, 600))
    assert [n for n in range(600, 900) if actual[n].text] == [600]


def test_short_documents_receive_only_excerpts_of_long_source(frame, monkeypatch):
    def materialize_spy(partners):
        excerpt_sizes.extend(
            sum(len(part.hashes) for part in row[1]) for row in partners.collect()
        )
        return materialize(partners)

    excerpt_sizes = []
    monkeypatch.setattr(line_dedup, "materialize", materialize_spy)
    rows = [
        (0, lines(A, *(f"line {n} of a very long text" for n in range(5000)), FOOTER))
    ]
    rows += [(n, lines(A, make_random_text(n + 9, 9), FOOTER)) for n in range(1, 50)]
    actual = collect_by_id(remove_aligned_lines(frame(rows, DOCS_SCHEMA)))
    assert all(actual[n].text == make_random_text(n + 9, 9) for n in range(1, 50))
    assert excerpt_sizes == [6] * 49


def test_handles_edge_case_rows(frame, with_clashing_columns):
    long_text = lines(*(f"line {n} of a very long text" for n in range(30_000)))
    rows = [
        (None, A),
        (1, A),
        (1, A),
        (2, None),
        (3, ""),
        (4, long_text),
        (5, lines("Top", long_text)),
    ]
    actual = with_clashing_columns(remove_aligned_lines, frame(rows, DOCS_SCHEMA))
    assert len(actual) == 6
    assert {
        row.doc_id: (row.text, row.n_lines, row.n_removed_lines) for row in actual
    } == {
        None: (A, 1, 0),
        1: (A, 1, 0),
        2: (None, 0, 0),
        3: ("", 0, 0),
        4: (long_text, 30_000, 0),
        5: ("Top", 30_001, 30_000),
    }
    assert remove_aligned_lines(frame([], DOCS_SCHEMA)).collect() == []


def test_query_removes_only_duplicates_and_leaves_no_long_ones(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    texts = {doc["doc_id"]: doc["text"].split("\n") for doc in docs}
    assert_only_duplicates_removed(
        texts, collect_by_id(repeated_lines(spark, sample_dir))
    )


def test_removes_only_copied_blocks_from_documents_with_multiple_sources(
    frame, scattered
):
    rng, texts = random.Random(0), {}
    for n in range(200):
        texts[n] = [
            make_random_text(rng.random(), rng.choice([0, 1, 8]))
            for _ in range(3 if n else 2000)
        ]
        for source in rng.choices([0, n // 2, n - 1], k=4 if n else 0):
            start = rng.randrange(len(texts[source]))
            insert_at = rng.randrange(len(texts[n]))
            texts[n][insert_at:insert_at] = texts[source][
                start : start + rng.randint(1, 9)
            ]
    docs = frame([(n, lines(*text)) for n, text in texts.items()], DOCS_SCHEMA)
    assert_only_duplicates_removed(texts, collect_by_id(remove_aligned_lines(docs)))


def assert_only_duplicates_removed(texts: dict[int, list[str]], actual: dict) -> None:
    """Assert each removed block occurs intact in its source and no long duplicate line remains."""
    seen = set()
    duplicates_before = 0
    duplicates_after = 0
    for doc_id, original_lines in texts.items():
        removed_indices = set()
        for start, size, source_id in actual[doc_id].removed_blocks:
            block = lines(*map(str.strip, original_lines[start : start + size]))
            assert source_id < doc_id and block in lines(
                *map(str.strip, texts[source_id])
            )
            removed_indices.update(range(start, start + size))
        retained_lines = [
            line for i, line in enumerate(original_lines) if i not in removed_indices
        ]
        assert actual[doc_id].text == lines(*retained_lines)
        duplicates_before += sum(line in seen for line in original_lines)
        duplicates_after += sum(line in seen for line in retained_lines)
        seen.update(line for line in original_lines if len(line) >= 20)
    assert duplicates_before > 500 and duplicates_after == 0
