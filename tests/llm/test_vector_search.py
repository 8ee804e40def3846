import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc, lit

from reeltally.llm import top_k
from reeltally.llm.cross_polytope import (
    CrossPolytopeHasher,
    build_index,
    hadamard,
    measure_recall,
    search_index,
)
from reeltally.llm.queries import highest_products, nearest_neighbours
from reeltally.llm.sql import HIGHEST_INTEGER_PRODUCTS
from tests.llm.support import VECTORS_SCHEMA, collect_sorted_rows, sql_rows

INVALID_VECTORS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [math.inf, 0.0]),
    (94, []),
]
INVALID_VECTORS += [(None, [1.0, 1.0])]


def distance(a, b):
    return math.sqrt(np.cumsum([(x - y) * (x - y) for x, y in zip(a, b)])[-1])


def product(a, b):
    return sum(int(x) * int(y) for x, y in zip(a, b))


def brute_force_top_k(queries, rows, k, score_fn, sign):
    hits = []
    for query_id, query in queries:
        neighbours = sorted(
            (sign * score_fn(query, v), n) for n, v in rows if n != query_id
        )[:k]
        hits += [
            (query_id, rank, n, sign * cost)
            for rank, (cost, n) in enumerate(neighbours, 1)
        ]
    return sorted(hits, key=repr)


@pytest.mark.parametrize(
    "measure, score, offset",
    [(top_k.INTEGER_PRODUCT, product, 0), (top_k.INTEGER_PRODUCT, product, 10**9)]
    + [(top_k.EUCLIDEAN, distance, 10**9)],
    ids=["products", "products beyond doubles", "distances far from the origin"],
)
def test_tiles_and_merge_tree_match_brute_force_with_ties(
    frame, monkeypatch, scattered, measure, score, offset
):
    overrides = {"PART_BYTES": 1000, "TILE_QUERIES": 4, "TILE_VECTORS": 9, "FAN_IN": 3}
    for name, value in overrides.items():
        monkeypatch.setattr(top_k, name, value)
    values = np.random.default_rng(0).integers(-2, 3, (200, 4)) + float(offset)
    rows = list(enumerate(values.tolist(), -50))
    hits = top_k.exact_top_k(
        frame(rows[::5], VECTORS_SCHEMA), frame(rows, VECTORS_SCHEMA), 6, measure
    )
    assert collect_sorted_rows(hits) == brute_force_top_k(
        rows[::5], rows, 6, score, measure.sign
    )


def test_duplicate_vectors_rank_by_id_and_are_pruned_before_scoring(frame):
    def costs_with_size_check(a, b):
        assert len(a) <= 30 * 12
        return top_k.EUCLIDEAN.costs(a, b)

    values = np.random.default_rng(0).normal(size=(3000, 4))
    values[::3] = values[0]
    rows = list(enumerate(values.tolist()))
    measure = replace(top_k.EUCLIDEAN, costs=costs_with_size_check)
    single_bucket_cols = {name: lit(1) for name in ("bucket", "blocks", "shards")}
    queries, vectors = (
        frame(part, VECTORS_SCHEMA).withColumns(single_bucket_cols)
        for part in (rows[:30], rows)
    )
    hits = top_k.search_buckets(queries, vectors.orderBy(desc("vec_id")), 5, measure, 1)
    assert collect_sorted_rows(hits) == brute_force_top_k(
        rows[:30], rows, 5, distance, 1
    )


def test_exact_search_handles_edge_case_rows(frame):
    rows = [
        (1, [0.5, -0.001]),
        (1, [0.5, -0.001]),
        (2, [0.0, 0.0]),
        (3, [1e30, 0.0]),
        (4, [1.0]),
    ]
    df = frame(rows + INVALID_VECTORS, VECTORS_SCHEMA).withColumns(
        {"bucket": lit(0), "score": lit("x")}
    )
    vectors = top_k.quantise(df, 256)
    empty_df = frame([], VECTORS_SCHEMA)
    hits = top_k.exact_top_k(
        vectors.filter("vec_id != 3"), vectors, 5, top_k.INTEGER_PRODUCT
    )
    assert vectors.first().embedding == [128, -1]
    assert collect_sorted_rows(hits) == [
        (1, 1, 3, 2**63 - 1),
        (1, 2, 2, 0),
        (2, 1, 1, 0),
        (2, 2, 3, 0),
    ]
    assert top_k.exact_top_k(vectors, empty_df, 5, top_k.INNER_PRODUCT).collect() == []
    assert top_k.exact_top_k(empty_df, vectors, 5, top_k.INNER_PRODUCT).collect() == []


def test_fast_transform_matches_hadamard_matrix():
    matrix = [[(-1) ** (i & j).bit_count() / 4 for j in range(16)] for i in range(16)]
    assert hadamard(np.eye(16)).tolist() == matrix


def test_probes_start_at_query_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHasher(np.zeros(5), tables=2, bits=6, seed=0)
    vectors = np.random.default_rng(0).normal(size=(20, 5))
    probed_buckets = hasher.probe(vectors, 100)
    assert (hasher.probe(7 * vectors, 1) == probed_buckets[:, :, :1]).all()
    assert (hasher.probe(vectors, 9) == probed_buckets[:, :, :9]).all()
    assert (np.sort(probed_buckets.reshape(20, -1)) == np.arange(128)).all()


def test_clustered_vectors_have_high_recall_with_few_probes_despite_bucket_skew(
    frame, monkeypatch
):
    monkeypatch.setattr(top_k, "PART_BYTES", 60_000)
    rng = np.random.default_rng(0)
    values = (
        5 + rng.normal(size=(100, 24)).repeat(30, 0) + rng.normal(0, 0.3, (3000, 24))
    )
    values[::3] = values[0]
    vectors = frame(list(enumerate(values.tolist())), VECTORS_SCHEMA)
    index = build_index(vectors)
    assert index.entries.count() == 3000 and index.probes <= 4
    assert measure_recall(index, vectors.filter("vec_id % 20 = 0")) >= 0.95


def test_query_with_fewer_than_k_hits_probes_more_buckets(frame):
    values = np.random.default_rng(0).normal(size=(40, 4))
    vectors = frame(list(enumerate(values.tolist())), VECTORS_SCHEMA)
    index = replace(build_index(vectors, k=3, tables=1, bucket_size=4), probes=1)
    hits = search_index(index, vectors).select("query_id", "rank")
    assert sorted(collect_sorted_rows(hits)) == [
        (n, rank) for n in range(40) for rank in (1, 2, 3)
    ]


def test_approximate_search_handles_edge_case_rows(frame):
    rows = [(1, [1.0, 0.0]), (2, [4.0, 4.0]), (3, [4.0, 4.0]), (4, [-1.0, 0.0])]
    df = frame(
        [*rows, rows[0], (5, [0.0, 0.0]), (6, [1.0]), *INVALID_VECTORS], VECTORS_SCHEMA
    )
    df = df.withColumns({"buckets": lit(0), "query_id": lit("x")})
    hits = search_index(build_index(df), df)
    assert collect_sorted_rows(hits) == brute_force_top_k(rows, rows, 9, distance, 1)
    assert search_index(build_index(frame([], VECTORS_SCHEMA)), df).collect() == []


def test_queries_match_only_vectors_of_same_dimension(frame):
    rng = np.random.default_rng(0)
    groups = [
        list(enumerate(rng.normal(size=(count, dim)).tolist(), 100 * dim))
        for count, dim in [(30, 4), (12, 3), (2, 7)]
    ]
    df = frame([*sum(groups, []), (1, [0.0, 0.0, 0.0])], VECTORS_SCHEMA)
    index = build_index(df, k=3)
    expected = [
        hit for rows in groups for hit in brute_force_top_k(rows, rows, 3, distance, 1)
    ]
    assert collect_sorted_rows(search_index(index, df)) == sorted(expected, key=repr)
    assert measure_recall(index, df) == 1


def test_approximate_query_has_exact_distances_and_high_recall(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    queries = [(n, vector) for n, vector in vectors.items() if n % 100 == 0]
    ground_truth = brute_force_top_k(queries, vectors.items(), 10, math.dist, 1)
    hits = sorted(
        collect_sorted_rows(nearest_neighbours(spark, str(data_root / "sf0.1")))
    )
    assert len(hits) == len(ground_truth) and hits == sorted(
        hits, key=lambda hit: (hit[0], hit[3])
    )
    assert all(
        score == distance(vectors[query_id], vectors[n])
        for query_id, _, n, score in hits
    )
    assert len(
        {hit[::2] for hit in hits} & {hit[::2] for hit in ground_truth}
    ) >= 0.9 * len(ground_truth)


def test_exact_query_matches_reference_sql(spark, sample_dir):
    expected = sql_rows(sample_dir, HIGHEST_INTEGER_PRODUCTS)
    assert collect_sorted_rows(highest_products(spark, sample_dir)) == expected
