import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from reeltally import schemas
from reeltally.operators import joins
from reeltally.operators.aggregate import aggregate_by_movie
from reeltally.operators.components import connected_components
from reeltally.operators.intervals import top_n_per_step
from reeltally.operators.merge import merge_totals, merge_totals_legacy, retract_totals
from reeltally.operators.nearest_text import nearest_within_two_edits
from reeltally.operators.ordered import (
    CHUNK_COLUMN,
    with_range_chunks,
    with_global_row_number,
    top_per_group,
    with_preceding_aggregate,
)
from reeltally.operators.ranking import deduplicate_ranks, rerank, surplus_rank_rows
from reeltally.operators.reports import diff_top_lists
from tests.support import assert_rows, edit_distance, movie, physical_plan


@pytest.fixture
def totals_of(frame):
    def build_totals(*ratings: tuple[int, float]):
        return aggregate_by_movie(
            frame([(m, "T", r, None) for m, r in ratings], schemas.RATINGS_SCHEMA)
        )

    return build_totals


def test_merge_weights_average_by_count(frame, totals_of):
    stored = frame([movie(1)], schemas.AVERAGES_SCHEMA)
    batch = totals_of((1, 4.0), (1, 5.0))
    assert_rows(
        merge_totals(stored, batch).select("avg_rating", "cnt"), [(Decimal("3.67"), 12)]
    )
    legacy = merge_totals_legacy(stored, batch).select("avg_rating", "new_count", "cnt")
    assert_rows(legacy, [(Decimal("3.67"), 12, 10)])


def test_merge_handles_incomplete_stored_rows(frame, totals_of):
    stored = [
        movie(1, avg=None),
        movie(2, avg=None, cnt=0),
        movie(3, cnt=-1),
        movie(4, cnt=None),
    ]
    merged = merge_totals(
        frame(stored, schemas.AVERAGES_SCHEMA), totals_of((1, 1.0), (2, 1.0), (3, 1.0))
    )
    assert_rows(
        merged.select("movie_id", "avg_rating", "cnt"),
        [
            (1, None, 11),
            (2, Decimal(1), 1),
            (3, Decimal(1), 1),
            (4, Decimal("3.50"), None),
        ],
    )


def test_small_batches_accumulate_without_rounding_loss(frame, totals_of):
    averages = frame([movie(1, cnt=500)], schemas.AVERAGES_SCHEMA)
    avg_history = []
    for _ in range(3):
        averages = merge_totals(averages, totals_of((1, 5.0)))
        avg_history.append(str(averages.first().avg_rating))
    assert avg_history == ["3.50", "3.51", "3.51"]


def test_incremental_merges_produce_exact_mean(frame):
    rng = random.Random(8)
    counts = [1, 2, 7, 5000, 2**40, 2**63 - 10**7]
    stored = [(rng.randint(-999, 999), rng.choice(counts)) for _ in range(300)]
    rows = [
        movie(n, avg=str(cents / 100), cnt=cnt) for n, (cents, cnt) in enumerate(stored)
    ]
    averages = frame(rows, schemas.AVERAGES_SCHEMA)
    exact_totals = [[c * cnt, cnt] for c, cnt in stored]
    for _ in range(3):
        sizes = [rng.choice([1, 3, 10**6]) for _ in stored]
        batch = [
            (n, "T", size, rng.randint(0, 500 * size)) for n, size in enumerate(sizes)
        ]
        totals = frame(
            batch, "movie_id long, title string, rating_count long, cents_sum long"
        )
        averages = merge_totals(averages, totals)
        for n, _, size, cents in batch:
            exact_totals[n] = [exact_totals[n][0] + cents, exact_totals[n][1] + size]
    expected = [
        (n, (Decimal(total) / cnt / 100).quantize(Decimal("0.01"), ROUND_HALF_UP), cnt)
        for n, (total, cnt) in enumerate(exact_totals)
    ]
    assert_rows(averages.select("movie_id", "avg_rating", "cnt"), expected)


def test_retraction_reverses_merge_exactly(frame, totals_of):
    batch = totals_of(*[(1, 1.33)] * 999)
    merged = merge_totals(frame([movie(1, cnt=1)], schemas.AVERAGES_SCHEMA), batch)
    retracted = retract_totals(merged, batch).select("avg_rating", "cnt", "refused")
    assert_rows(retracted, [(Decimal("3.50"), 1, False)])


def test_ranking_rules(frame):
    averages = [
        movie(1, avg="4.00", cnt=5001),
        movie(2, avg="4.00", cnt=5001),
        movie(3, avg="5.00", cnt=5000),
        movie(4, avg=None, cnt=9000),
        movie(5, avg="4.50", cnt=9000),
    ]
    ranks = [(1, 0, 7), (2, 9, 7), (3, 4, 7), (4, None, 7)]
    result = rerank(
        frame(ranks, schemas.RANKS_SCHEMA), frame(averages, schemas.AVERAGES_SCHEMA)
    )
    assert_rows(
        result.drop("outcome"), [(1, 1, -1), (2, 2, 7), (3, 4, 7), (4, 3, None)]
    )


def test_deduplicated_and_surplus_ranks_cover_all_input_rows(frame):
    rows = [
        (1, 2, None),
        (1, 2, 5),
        (1, 2, 5),
        (1, None, 0),
        (None, 1, 1),
        (2, None, None),
    ]
    ranks = frame(rows, schemas.RANKS_SCHEMA)
    assert_rows(deduplicate_ranks(ranks), [(1, 2, 5), (2, None, None)])
    assert_rows(
        surplus_rank_rows(ranks),
        [
            (1, 2, None, 1, "repeated_id"),
            (1, 2, 5, 1, "repeated_id"),
            (1, None, 0, 1, "repeated_id"),
            (None, 1, 1, 1, "null_id"),
        ],
    )


def test_diff_top_lists_reports_rank_changes(frame):
    def make_top_list(*movie_ids):
        rows = [
            (movie_id, "T", rank) for rank, movie_id in enumerate(movie_ids, start=1)
        ]
        return frame(rows, "movie_id long, title string, place int")

    assert_rows(
        diff_top_lists(make_top_list(1, 2, 3, 4), make_top_list(1, 3, 2, 5)).drop(
            "title"
        ),
        [
            (2, "fell", 2, 3),
            (3, "climbed", 3, 2),
            (4, "left", 4, None),
            (5, "entered", None, 4),
        ],
    )


def test_global_row_number_matches_sort_order_across_partitions(frame, as_if_large):
    rng = random.Random(2)
    rows = [
        (rng.choice([7, rng.randrange(50)]), rng.getrandbits(63)) for _ in range(3000)
    ]
    numbered = with_global_row_number(
        frame(rows, "score int, id long"), [desc("score"), "id"], "number"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_rows(numbered, [(*row, number) for number, row in enumerate(sorted_rows)])


def test_skewed_key_is_chunked_and_running_sum_spans_chunks(frame, as_if_large):
    rows = [(0 if n % 2 else n % 40, n, n % 7) for n in range(4000)]
    chunks = with_range_chunks(frame(rows, "key int, at int, value int"), ["key", "at"])
    assert (
        max(size for _, size in chunks.groupBy(CHUNK_COLUMN).count().collect())
        < len(rows) / 4
    )

    result = with_preceding_aggregate(
        chunks, ["key"], ["at"], col(CHUNK_COLUMN), F.sum, before=col("value")
    )
    expected = []
    for key in {row[0] for row in rows}:
        group = [row for row in rows if row[0] == key]
        preceding_sums = [None, *accumulate(row[2] for row in group)]
        expected += [(*row, total) for row, total in zip(group, preceding_sums)]
    assert_rows(result, expected)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", col("id") % 3)
    assert ", Partial" in physical_plan(top_per_group(df, ["key"], ["id"], 10))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, as_if_large, how):
    keys = [1] * 200 + [None] * 100 + [99] * 50 + list(range(20))
    df = frame([(key, n % 30) for n, key in enumerate(keys)], "key long, value int")
    lookup = frame([(key, f"v{key}") for key in range(10)], "key long, text string")
    assert_rows(
        joins.lookup_join(df, lookup, ["key"], how), df.join(lookup, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, frame, as_if_large
):
    duplicates = spark.range(0, 4000, 1, 64).select(lit(1).alias("key"))
    joined = joins.lookup_join(
        duplicates, frame([(1, "a")], "key int, text string"), ["key"]
    )
    partition_sizes = Counter(
        row[0] for row in joined.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 4000 / 3


def test_lookup_join_broadcasts_only_below_size_threshold(
    spark, frame, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)

    def get_join_plan(text: str) -> str:
        lookup = frame([(1, text)], "id long, text string")
        return physical_plan(joins.lookup_join(spark.range(5), lookup, ["id"]))

    assert "SortMergeJoin" not in get_join_plan("short")
    assert "SortMergeJoin" in get_join_plan("long" * 1000)


def test_connected_components_handles_long_chain_star_and_pairs(frame):
    rng = random.Random(3)
    chain = rng.sample(range(-(10**12), 0), 600)
    expected = [chain, list(range(300)), *([n, n + 1] for n in range(1000, 1100, 2))]
    edges = [
        *zip(chain, chain[1:]),
        *((0, n) for n in range(300)),
        *map(tuple, expected[2:]),
    ]
    nodes_by_component = {}
    for node, component in connected_components(
        frame(edges, "a long, b long")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


def test_top_n_per_step_matches_brute_force(frame):
    rng = random.Random(4)
    rows = [
        (n, rng.randrange(9), *sorted(rng.choices(range(70), k=2))) for n in range(400)
    ]
    versions = frame(rows, "id int, score int, from_step long, to_step long")
    expected = []
    for step in range(70):
        active = sorted(
            (score, n) for n, score, start, end in rows if start <= step < end
        )
        expected += [
            (n, score, step, rank)
            for rank, (score, n) in enumerate(active[:3], start=1)
        ]
    assert_rows(top_n_per_step(versions, ["score", "id"], 3), expected)


def assert_nearest_by_brute_force(frame, queries, targets):
    expected = set()
    for query in queries:
        distance, choice = min(
            (edit_distance(query, text), choice) for text, choice in targets
        )
        if distance <= 2:
            expected.add((query, distance, choice))
    result = nearest_within_two_edits(
        frame([(query,) for query in queries], "text string"),
        frame(targets, "text string, choice int"),
    )
    assert_rows(result, expected)


@pytest.mark.parametrize(
    ("target_count", "crowded_targets"),
    [(6, 0), (6, 1000), (150, 0), (150, 2), (150, 1000)],
)
def test_nearest_text_matches_brute_force_on_near_duplicates(
    frame, monkeypatch, target_count, crowded_targets
):
    monkeypatch.setattr(
        "reeltally.operators.nearest_text.CROWDED_TARGETS", crowded_targets
    )
    rng = random.Random(5)
    texts = [
        "".join(letters)
        for size in range(8)
        for letters in product("ab🎬", repeat=size)
    ]
    targets = [
        (text, rng.randrange(20)) for text in rng.sample(texts, target_count) + [""]
    ]
    assert_nearest_by_brute_force(frame, rng.sample(texts, 200) + texts[:13], targets)


def test_nearest_text_matches_all_two_edit_variants(frame):
    def generate_single_edits(text):
        splits = [(text[:n], text[n:]) for n in range(len(text) + 1)]
        edit_ops = [("#", 0), ("#", 1), ("", 1)]
        return {
            head + added + tail[removed:]
            for head, tail in splits
            for added, removed in edit_ops
        }

    targets = [("the quiet harbour", 1), ("ålm🎬", 2)]
    single_edits = {edit for text, _ in targets for edit in generate_single_edits(text)}
    double_edits = {
        edit for text in single_edits for edit in generate_single_edits(text)
    }
    assert_nearest_by_brute_force(
        frame, sorted(double_edits | {"th# qu#et h#rbour"}), targets
    )
