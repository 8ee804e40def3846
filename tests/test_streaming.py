"""Tests for streaming jobs across micro-batch boundaries, failures and restarts."""

import json
import re
import time
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, greatest, lit

from reeltally import schemas
from reeltally.plans import state
from reeltally.rules import RankingPolicy
from reeltally.sources.dump_folder import DumpFolder
from reeltally.sources.spool import Spool
from reeltally.storage.folders import Folder
from reeltally.storage.snapshots import Draft, SnapshotStore
from reeltally.streaming import (
    aggregates,
    announcer,
    bounded_ingest,
    bursts,
    dump_watcher,
    ingest,
    replay,
    runner,
    service,
    streaks,
    topic_monitors,
    trending,
)
from tests.support import assert_rows, at, event, file_lines, movie


class MicroBatchSource:
    """Test source that appends one micro-batch at a time and restarts the job for each."""

    def __init__(self, frame, store, path, schema):
        self.frame = frame
        self.store = store
        self.path = str(path)
        self.schema = schema

    def start(self, start_job, rows=None):
        spark = self.store.spark
        if rows is not None:
            self.frame(rows, self.schema).coalesce(1).write.parquet(
                self.path, mode="append"
            )
        stream_df = spark.readStream.schema(self.schema).parquet(self.path)
        return start_job(stream_df, SnapshotStore(spark, self.store.root.path))

    def run(self, start_job, rows=None):
        self.start(start_job, rows).awaitTermination()
        return self.store.latest()

    def run_until_stopped(self, start_job, rows):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            self.run(start_job, rows)


@pytest.fixture
def events(frame, store, tmp_path):
    return MicroBatchSource(
        frame, store, tmp_path / "events", schemas.RATING_EVENTS_SCHEMA
    )


@pytest.fixture
def topic(frame, store, tmp_path):
    return MicroBatchSource(
        frame, store, tmp_path / "topic", schemas.TOPIC_RECORDS_SCHEMA
    )


@pytest.fixture
def two_movies(store, make_data):
    data_dir = make_data(
        avg_ratings=[movie(1), movie(2, avg="3.60")], movie_ranks=[(1, 1, 0), (2, 0, 0)]
    )
    state.register_external_tables(
        store, data_dir, state.AVERAGES_TABLE, state.RANKS_TABLE
    )


def message(offset, rating=5.0, minutes=0, partition=0):
    payload = json.dumps(
        {"rating": rating, "old_rating": 3.5, "movie_id": 1, "title": "T"}
    )
    return (partition, offset, at(minutes), payload)


@pytest.mark.parametrize("after_commit", [False, True])
def test_collector_writes_records_exactly_once(
    spark, topic, tmp_path, fail_once, after_commit
):
    dumps = DumpFolder(spark, str(tmp_path / "dumps"), lossless=True)

    def start_job(records, store):
        return ingest.start_collector(records, store, dumps.folder, records_per_file=2)

    fail_once(Draft, "commit", after=after_commit)
    topic.run_until_stopped(
        start_job, [message(0), message(0), message(1), (0, 2, at(), "ping")]
    )
    assert dumps.files().count() == 0

    snapshot = topic.run(start_job)
    assert_rows(dumps.read().groupBy("file_name").count().select("count"), [(1,), (2,)])
    assert all(
        re.match(r"ratings_dump_\d{14}-", row.file_name)
        for row in dumps.files().collect()
    )
    assert_rows(
        snapshot.read(ingest.REJECTED_MESSAGES), [(0, 2, at(), "ping", "not_json")]
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_aggregation_state_recovers_after_failure(
    events, frame, fail_once, after_commit
):
    def start_job(ratings_df, store):
        averages_df = frame([movie(1), movie(2)], schemas.AVERAGES_SCHEMA)
        return aggregates.start_running_averages(ratings_df, store, averages_df)

    fail_once(Draft, "commit", after=after_commit)
    events.run_until_stopped(
        start_job, [event(1, rating=4.0), event(2, movie_id=2, rating=3.5)]
    )
    events.run(start_job)
    snapshot = events.run(start_job, [event(3, rating=5.0)])
    assert_rows(
        snapshot.read(aggregates.RUNNING_AVERAGES),
        [(1, Decimal("3.67"), 12, 2), (2, Decimal("3.50"), 11, 1)],
    )


def test_unmatched_ratings_do_not_create_state(events, frame):
    def start_job(ratings_df, store):
        return aggregates.start_running_averages(ratings_df, store, averages_df)

    averages_df = frame([movie(1)], schemas.AVERAGES_SCHEMA)
    query = events.start(
        start_job, [event(1), event(2, movie_id=9), event(3, title="t")]
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsUpdated == 1


def test_aggregation_uses_rocksdb_without_changing_session_conf(spark, events):
    query = events.start(aggregates.start_window_stats, [event(1)])
    query.awaitTermination()
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_replayed_batch_preserves_rank_changes(
    spark, topic, two_movies, tmp_path, fail_once
):
    def start_job(records, store):
        reports = Folder(spark, str(tmp_path / "reports"))
        return service.start_service(
            records, store, reports, policy=RankingPolicy(threshold=5)
        )

    fail_once(state, "publish")
    mismatched_message = (0, 2, at(), message(2)[3].replace('"T"', '"t"'))
    topic.run_until_stopped(
        start_job, [message(0, 4.0), message(1, 5.0), mismatched_message]
    )
    snapshot = topic.run(start_job)
    assert_rows(
        state.read_standings(snapshot),
        [(1, Decimal("3.67"), 12, 0, 1), (2, Decimal("3.60"), 10, 1, -1)],
    )
    unmatched_df = snapshot.read(service.UNMATCHED_RATINGS).select(
        "msg_offset", "reason"
    )
    assert_rows(unmatched_df, [(2, "title_mismatch")])
    assert (tmp_path / "reports" / "top_10_movies.csv").read_text().splitlines()[
        1
    ] == "T,3.67,2000"


def top_one_announcer(records, store):
    return announcer.start_rank_publisher(
        records, store, policy=RankingPolicy(5, report_size=1)
    )


def test_publishes_rank_changes_for_each_half_hour_in_batch(topic, store, two_movies):
    high_ratings = [message(2**33 + n, minutes=n, partition=1) for n in range(2)]
    low_ratings = [message(0, 0.0, minutes=95), message(1, 0.0, minutes=-500)]
    runner.stop_after_one_batch(
        topic.start(top_one_announcer, high_ratings + low_ratings)
    )
    assert_rows(
        store.latest()
        .read(announcer.RANK_MOVES)
        .select("cycle_start", "movie_id", "move"),
        [
            (at(0), 1, "entered"),
            (at(0), 2, "left"),
            (at(90), 1, "left"),
            (at(90), 2, "entered"),
        ],
    )


@pytest.mark.parametrize("after_commit", [False, True])
def test_backlog_is_ingested_in_bounded_commits(
    spark, topic, tmp_path, fail_once, after_commit
):
    dumps = DumpFolder(spark, str(tmp_path / "dumps"), lossless=True)

    def start_job(records, store):
        return bounded_ingest.start_bounded_collector(
            records, store, dumps.folder, max_messages=2
        )

    backlog = [
        message(7),
        message(0),
        message(0),
        (0, 3, None, None),
        message(5, partition=1),
    ]
    fail_once(Draft, "commit", after=after_commit)
    topic.run_until_stopped(start_job, backlog)
    topic.run(start_job)
    snapshot = topic.run(start_job, [message(7), message(8)])
    assert_rows(
        snapshot.read(bounded_ingest.CONSUMED_MESSAGES),
        [
            (0, 0, True, 1),
            (0, 3, False, 1),
            (1, 5, True, 2),
            (0, 7, True, 2),
            (0, 8, True, 3),
        ],
    )
    assert_rows(snapshot.read(bounded_ingest.COMMITTED_OFFSETS), [(0, 8), (1, 5)])
    assert_rows(
        snapshot.read(ingest.REJECTED_MESSAGES), [(0, 3, None, None, "not_json")]
    )
    assert dumps.read().count() == 4


def test_rank_publisher_stays_active_between_triggers(topic, store, two_movies):
    query = topic.start(top_one_announcer, [message(0), message(1)])
    deadline = time.time() + 120
    try:
        while not query.lastProgress and time.time() < deadline:
            query.awaitTermination(1)
        assert query.isActive
    finally:
        query.stop()
    moves_df = (
        store.latest().read(announcer.RANK_MOVES).select("version", "movie_id", "move")
    )
    assert_rows(moves_df, [(2, 1, "entered"), (2, 2, "left")])


def test_store_rejects_restart_with_different_checkpoint(topic, store):
    topic.run(topic_monitors.start_deduplicator, [message(0)])
    store.root.rename("checkpoint", "mislaid-checkpoint")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        topic.run(topic_monitors.start_deduplicator)


def test_deduplicates_redelivered_messages_across_batches(topic):
    batches = [[0, 63, 63, -1], [64, 1, 0], [63, 1, -1, 2]]
    for offsets in batches:
        snapshot = topic.run(
            topic_monitors.start_deduplicator, [message(n) for n in offsets]
        )
    assert_rows(
        snapshot.read(topic_monitors.MESSAGES),
        [message(n) for n in (-1, 0, 1, 2, 63, 64)],
    )


def test_lateness_is_measured_against_previous_batches(topic):
    late_message = message(2, minutes=29.5)
    topic.run(topic_monitors.start_late_diverter, [message(0, minutes=60)])
    topic.run(
        topic_monitors.start_late_diverter, [message(1, minutes=30), late_message]
    )
    snapshot = topic.run(
        topic_monitors.start_late_diverter, [late_message, message(0, partition=1)]
    )
    assert_rows(
        snapshot.read(topic_monitors.LATE_MESSAGES), [(0, 2, at(29.5), at(60), 1830)]
    )


def test_late_ratings_merge_and_extend_bursts(events):
    def run_batch(*minutes):
        rows = [event(0, sent=at(minute)) for minute in minutes]
        bursts_df = bursts.read_bursts(
            events.run(bursts.start_burst_detector, rows), min_ratings=2
        )
        return bursts_df.select("first_sent", "last_sent", "rating_count")

    assert_rows(
        run_batch(10, 11, 21, 22, 27.001), [(at(10), at(11), 2), (at(21), at(22), 2)]
    )
    assert_rows(run_batch(16), [(at(10), at(22), 5)])
    assert_rows(run_batch(5, 21), [(at(5), at(22), 7)])


def test_streak_state_persists_across_batches(events):
    def run_batch(minute, rating_digits):
        ratings = enumerate(map(float, rating_digits), start=minute)
        rows = [
            event(event_id, rating=rating, dumped=at(minute))
            for event_id, rating in ratings
        ]
        alerts_df = events.run(streaks.start_streak_alerts, rows).read(streaks.ALERTS)
        return alerts_df.select(
            "streak_no", "first_event_id", "ended_at", "rating_count"
        )

    assert_rows(run_batch(0, "5000"), [])
    assert_rows(run_batch(100, "191"), [(1, 1, at(100), 5)])
    assert_rows(run_batch(200, "02111112"), [(1, 1, at(200), 6), (2, 202, at(200), 5)])
    assert (
        run_batch(300, "00000").filter("streak_no = 3 AND first_event_id = 300").count()
        == 1
    )


def test_trending_includes_ratings_received_while_outside_top_n(events, frame):
    def start_job(ratings_df, store):
        movies_df = frame([movie(1), movie(2)], schemas.AVERAGES_SCHEMA)
        return trending.start_trending(ratings_df, store, movies_df, size=1)

    events.run(start_job, [event(0, movie_id) for movie_id in (1, 1, 2, 9, 9, 9)])
    trending_df = events.run(start_job, [event(0, 2, 1.0)] * 2).read(trending.TRENDING)
    assert_rows(trending_df, [(at(-30 * i), 1, 2, "T", 3, 2.0) for i in range(4)])


def test_late_rating_updates_only_trending_windows_containing_it(events, frame):
    def start_job(ratings_df, store):
        movies_df = frame([movie(1), movie(2)], schemas.AVERAGES_SCHEMA)
        return trending.start_trending(ratings_df, store, movies_df, size=1)

    events.run(
        start_job, [event(0, 2, sent=at(minute)) for minute in (-120, -90, 90, 120)]
    )
    trending_df = events.run(start_job, [event(0, 2, sent=at(0))]).read(
        trending.TRENDING
    )
    counts = dict(zip(range(-210, 150, 30), [1, 2, 2, 2, 2, 1, 1, 2, 2, 2, 2, 1]))
    expected = [(at(minute), count) for minute, count in counts.items()]
    assert_rows(trending_df.select("window_start", "rating_count"), expected)


def test_dump_watcher_deletes_files_only_after_commit(spark, store, frame, fail_once):
    spool = Spool(spark)
    spool.restore(
        frame(file_lines("a.csv", '1,"T",4,1', "cut off"), schemas.FILE_LINES_SCHEMA)
    )
    failure_points = [(Draft, "commit", False, ["a.csv"]), (Spool, "drain", True, [])]
    for target, method_name, fail_after, expected_files in failure_points:
        fail_once(target, method_name, fail_after)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            dump_watcher.start_dump_watcher(spool, store).awaitTermination()
        assert spool.folder.names() == expected_files

    spool.restore(frame(file_lines("b.csv", '1,"T",5,1'), schemas.FILE_LINES_SCHEMA))
    for _ in range(2):
        dump_watcher.start_dump_watcher(spool, store).awaitTermination()
    assert_rows(dump_watcher.read_dump_stats(store.latest()), [(1, "T", 2, 4.5, 0.71)])
    uncounted_df = store.latest().read(dump_watcher.UNCOUNTED_RECORDS)
    assert_rows(uncounted_df.select("file_name", "line_text"), [("a.csv", "cut off")])
    assert spool.folder.names() == []


def test_replay_batches_deliver_each_row_once_in_order(spark, monkeypatch):
    monkeypatch.setattr(replay, "SLICE_ROWS", 200)
    source_df = spark.range(1000).withColumn("arrival", greatest("id", lit(300)))
    batches = []

    def start_job(stream_df, store):
        return runner.start_batches(
            stream_df, store, lambda _, df: batches.append(df.collect())
        )

    replay.replay(source_df, col("arrival"), start_job)
    assert len(batches) >= 4
    assert [row.id for batch in batches for row in sorted(batch)] == list(range(1000))
