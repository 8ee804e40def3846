from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import near_dedup
from reeltally.llm.near_dedup import (
    LinkageCriteria,
    drop_near_duplicates,
    find_near_duplicates,
)
from reeltally.llm.queries import near_duplicates
from reeltally.llm.set_sketch import (
    BASE,
    RATE,
    estimate_similarity,
    build_shingle_sets,
    sketch_sets,
)
from reeltally.llm.sql import NEAR_DUPLICATE_COMPONENTS
from reeltally.llm.words import mix
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    apply_random_edits,
    make_random_text,
    collect_sorted_rows,
    sql_rows,
    words_of,
)


def build_sketches(*sets):
    element_hashes = mix(np.concatenate([np.array(s, np.uint64) for s in sets]))
    return sketch_sets(element_hashes, np.array([len(s) for s in sets]))


def brute_force_near_dedup(rows, threshold_pct):
    shingles = {}
    for doc_id, text in rows:
        words = words_of(text, lower=True)
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }
    root = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= threshold_pct * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted([root[a], root[b]])
            root = {n: low if r == high else r for n, r in root.items()}
    return {n: (n, len(shingles[n]), root[n], n == root[n]) for n in shingles}


def test_sketches_are_mergeable_and_batch_independent():
    a, b, union, empty = build_sketches(range(3), range(2, 900), range(900), [])
    assert (np.maximum(a, b) == union).all() and not empty.any()
    assert (build_sketches(range(3))[0] == a).all()


@pytest.mark.parametrize("size", [1, 50, 20_000])
def test_registers_encode_exponential_minima(size):
    minima = BASE ** (0.5 - build_sketches(range(size))[0].astype(float))
    assert 1 / (RATE * minima.mean()) == pytest.approx(size, rel=0.2)


@pytest.mark.parametrize(
    "start, end", [(0, 1000), (100, 1100), (0, 500), (700, 2000), (999, 1900)]
)
def test_likelihood_estimate_approximates_jaccard_similarity(start, end):
    set_a = set(range(1000))
    set_b = set(range(start, end))
    a, b = build_sketches(list(set_a), list(set_b))
    estimate = estimate_similarity(
        a[None], b[None], np.array([1000]), np.array([end - start])
    )
    assert estimate[0] == pytest.approx(
        len(set_a & set_b) / len(set_a | set_b), abs=0.07
    )


def test_short_texts_produce_single_shingle():
    texts = pa.array([None, " ", "a B", "A  b", "a b c", "a b c d e a b c d e"])
    shingles, sizes = build_shingle_sets(texts, 5)
    assert (
        sizes.tolist() == [0, 0, 1, 1, 1, 5]
        and shingles[0] == shingles[1] != shingles[2]
    )


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError):
        LinkageCriteria(0, 5, 0)


def test_dense_clusters_and_chains_near_threshold_match_brute_force(
    frame, scattered, monkeypatch
):
    monkeypatch.setattr(near_dedup, "BLOCK_WEIGHT", 15_000)
    base = make_random_text(0, 200)
    template = make_random_text(1, 150)
    chain_words = make_random_text(2, 900).split()
    texts = [
        apply_random_edits(apply_random_edits(base, n % 9, 3), 100 + n, n % 4)
        for n in range(90)
    ]
    texts += [f"{template} {make_random_text(n, 8 + n % 30)}" for n in range(10, 70)]
    texts += [" ".join(chain_words[start : start + 150]) for start in range(0, 600, 10)]
    texts += [base.upper()] * 40 + [make_random_text(n, 60) for n in range(200, 220)]
    rows = [((n * 89) % 311 - 99, text) for n, text in enumerate(texts)]
    expected = brute_force_near_dedup(rows, 85)
    assert 30 < sum(is_kept for *_, is_kept in expected.values()) < 150
    assert (
        collect_by_id(
            find_near_duplicates(frame(rows, DOCS_SCHEMA).repartition(3), 0.85)
        )
        == expected
    )


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(
    frame, with_clashing_columns
):
    words = make_random_text(0, 104).split()
    long_text = make_random_text(1, 150_000)
    other_words = make_random_text(2, 104).split()
    rows = [(1, " ".join(words)), (2, " ".join(words[:84])), (2, " ".join(words[:84]))]
    rows += [
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:83])),
        (None, " ".join(other_words)),
    ]
    rows += [
        (5, None),
        (6, None),
        (7, ""),
        (8, long_text),
        (9, apply_random_edits(long_text, 0, 50)),
        (1, rows[0][1]),
    ]
    deduped_rows = with_clashing_columns(drop_near_duplicates, frame(rows, DOCS_SCHEMA))
    assert sorted((row.doc_id for row in deduped_rows), key=str) == [
        1,
        3,
        4,
        5,
        6,
        7,
        8,
        None,
    ]


def test_empty_input_returns_no_rows(frame):
    assert find_near_duplicates(frame([], DOCS_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, NEAR_DUPLICATE_COMPONENTS)
    assert collect_sorted_rows(near_duplicates(spark, sample_dir)) == expected
