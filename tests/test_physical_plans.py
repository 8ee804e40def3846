"""Check the Spark physical plan properties that the core steps rely on at scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from reeltally.analytics.sampling import sample_ratings_per_movie
from reeltally.operators.ranking import rank_movies
from reeltally.operators.reports import build_reports
from reeltally.plans import batches, dump_files, messages
from reeltally.sources.tables import read_tables
from reeltally.streaming import bursts, topic_monitors
from tests.support import at, physical_plan


@pytest.fixture(autouse=True)
def whole_plans(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "10000")


def test_merge_prunes_columns_and_pushes_down_rating_filter(spark, awkward_dir):
    plan = physical_plan(batches.merge_rating_events(spark, awkward_dir))
    assert "ReadSchema: struct<movie_id:bigint,title:string,rating:double>" in plan
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(rating,5.0\)", plan)


def test_merge_preaggregates_and_shuffles_each_side_once(
    spark, awkward_dir, as_if_large
):
    plan = physical_plan(batches.merge_rating_events(spark, awkward_dir))
    assert re.search(r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_sum", plan)
    assert plan.count("Exchange") == 2


def test_reports_use_top_k_without_shuffling_titles(spark, awkward_dir, as_if_large):
    tables = read_tables(spark, awkward_dir, "avg_ratings", "movie_ranks")
    plan = physical_plan(build_reports(*tables))
    assert plan.count("TakeOrderedAndProject(limit=10,") == 3
    assert not re.search(r"Exchange (hash|range)partitioning.*\n.*\n?.*title", plan)


def test_ranking_avoids_partition_skew_when_all_averages_tie(spark, as_if_large):
    tied = spark.range(8000).selectExpr(
        "id AS movie_id", "4.00 AS avg_rating", "9000 AS cnt"
    )
    partition_sizes = rank_movies(tied).groupBy(spark_partition_id()).count().collect()
    assert len(partition_sizes) == 8 and max(size for _, size in partition_sizes) < 2000


def test_filtering_on_parsed_values_parses_each_row_only_once(spark, awkward_dir):
    lines = dump_files.scan_dump_files(spark, awkward_dir).filter(
        "rating > 1 AND title <> ''"
    )
    assert physical_plan(lines).count("RLIKE") == 1
    accepted = messages.decode_review_messages(spark, awkward_dir)
    assert physical_plan(accepted).count("from_json") == 1


def test_sampling_scans_events_only_once(spark, awkward_dir, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    assert (
        physical_plan(sample_ratings_per_movie(spark, awkward_dir)).count("FileScan")
        == 1
    )


def test_read_nearby_sessions_pushes_down_time_range(store, frame):
    transaction = store.begin()
    sessions = frame([(1, at(0), at(1), 2, 8.0)], bursts.SESSIONS_SCHEMA)
    transaction.upsert(bursts.SESSIONS, sessions, key=["first_sent", "movie_id"])
    plan = physical_plan(
        bursts.read_nearby_sessions(transaction, sessions, bursts.SESSION_GAP)
    )
    assert re.search(
        r"PushedFilters.*GreaterThanOrEqual\(last_sent.*LessThanOrEqual\(first", plan
    )


def test_read_delivered_bitmap_pushes_down_offset_ranges(store, frame):
    transaction = store.begin()
    bitmap = frame([(0, 5, 1), (1, 900, 1)], topic_monitors.DELIVERED_SCHEMA)
    transaction.upsert(
        topic_monitors.DELIVERED, bitmap, key=["topic_partition", "word"]
    )
    plan = physical_plan(
        topic_monitors.read_delivered_bitmap(transaction, bitmap.drop("bits"))
    )
    for word in (5, 900):
        assert (
            f"And(GreaterThanOrEqual(word,{word}),LessThanOrEqual(word,{word}))" in plan
        )
