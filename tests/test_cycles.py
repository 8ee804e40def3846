"""Tests for batch job outputs, failure recovery and idempotency."""

from decimal import Decimal
from types import SimpleNamespace

import pytest

from reeltally import schemas
from reeltally.plans import backlog, batches, bootstrap, cycle, dump_files, state
from reeltally.plans.archive import RatingArchive, compact_rating_archive
from reeltally.plans.export import DumpExport
from reeltally.plans.sql import STANDINGS_AFTER_ALL_CYCLES
from reeltally.rules import RankingPolicy
from reeltally.sources.database import Database, embedded_database
from reeltally.sources.dump_folder import DumpFolder
from reeltally.sources.growing_dumps import GrowingDumpFolder
from reeltally.sources.spool import Spool
from reeltally.sources.tables import read_table
from reeltally.storage.folders import Folder
from reeltally.storage.lease import RunInProgress, single_run
from reeltally.storage.snapshots import Draft, SnapshotStore
from tests.support import assert_matches_sql, assert_rows, at, event, file_lines, movie

LABEL = "20240301003000"
POLICY = RankingPolicy(threshold=5, report_size=2)

BEFORE = [(1, Decimal("3.50"), 10, 1, 0), (2, Decimal("3.60"), 10, 0, 0)]
AFTER = [(1, Decimal("3.67"), 12, 0, 1), (2, Decimal("3.60"), 10, 1, -1)]


@pytest.fixture
def small_dir(make_data):
    # The invalid dump lines are synthetic test data.
    invalid_lines = ['1,"a",1.0,3.5', '9,"Z",1.0,1', '9,"Z",1.0,2', '1,"A",7,1', "cut"]
    pending_lines = ['1,"A",4.0,3.5', '1,"A",5.0,3.5', *invalid_lines]
    return make_data(
        avg_ratings=[movie(1, "A"), movie(2, 'B, "b"', avg="3.60", year=None)],
        movie_ranks=[(1, 1, 0), (1, 4, 0), (2, 0, 0)],
        dump_lines=file_lines("waiting.csv", *pending_lines)
        + file_lines("old.csv", '1,"A",0.0,3.5'),
        applied_files=[("old.csv", None, at())],
    )


@pytest.fixture
def seeded(store, small_dir):
    return state.register_external_tables(
        store, small_dir, state.AVERAGES_TABLE, state.RANKS_TABLE, state.MANIFEST_TABLE
    )


@pytest.fixture
def new_run(spark, seeded, small_dir, tmp_path):
    """Return an UpdateCycle factory that reopens the same storage to simulate a process restart."""
    dumps = cycle.restore_dumps(spark, small_dir)
    output = Folder(spark, str(tmp_path / "out"))
    return lambda: cycle.UpdateCycle(
        SnapshotStore(spark, seeded.root.path), dumps, output, POLICY
    )


def test_cycle_writes_state_quarantine_and_reports(new_run, seeded):
    job = new_run()
    job.output.write_text("top_10_movies.csv", "outdated")
    job.run(LABEL)
    snapshot = seeded.latest()
    assert_rows(state.read_standings(snapshot), AFTER)
    assert_rows(
        state.read_manifest(snapshot).select("file_name"),
        [("old.csv",), ("waiting.csv",)],
    )
    assert_rows(
        snapshot.read(state.DUPLICATE_RANKS_TABLE), [(1, 4, 0, 1, "repeated_id")]
    )
    assert_rows(
        snapshot.read(cycle.REJECTED_RECORDS_TABLE).select(
            "reason", "movie_id", "line_text", "copies"
        ),
        [
            ("title_mismatch", 1, None, 1),
            ("unknown_movie", 9, None, 2),
            ("out_of_range", 1, None, 1),
            ("malformed", None, "cut", 1),
        ],
    )
    assert job.dumps.folder.names() == []
    assert job.output.read_text("top_10_movies.csv") == (
        'title,avg_rating,release_year\nA,3.67,2000\n"B, ""b""",3.60,\n'
    )
    assert job.output.read_text("bot_10_trending.csv") == (
        'title,avg_rating,release_year,rank_diff\n"B, ""b""",3.60,,-1\nA,3.67,2000,1\n'
    )


@pytest.mark.parametrize(
    ("owner", "step", "committed"),
    [(Draft, "park", False), (Draft, "commit", False), (Spool, "drain", True)],
)
def test_interrupted_cycle_recovers_on_retry(
    new_run, seeded, fail_once, owner, step, committed
):
    fail_once(owner, step)
    with pytest.raises(InterruptedError):
        new_run().run(LABEL)
    assert_rows(state.read_standings(seeded.latest()), AFTER if committed else BEFORE)
    assert new_run().dumps.folder.names() == ["old.csv", "waiting.csv"]

    new_run().run(LABEL)
    assert seeded.latest().version == 2
    assert_rows(state.read_standings(seeded.latest()), AFTER)
    assert new_run().dumps.folder.names() == []


def test_file_arriving_mid_cycle_is_deferred_to_next_cycle(new_run, seeded, frame):
    new_run().write_averages(LABEL)
    new_run().dumps.restore(
        frame(file_lines("late.csv", '1,"A",5,1'), schemas.FILE_LINES_SCHEMA)
    )
    new_run().run(LABEL)
    assert new_run().dumps.folder.names() == ["late.csv"]
    new_run().run("20240301010000")
    assert_rows(state.read_averages(seeded.latest()).select("cnt"), [(10,), (13,)])


def test_cycles_tail_growing_files_and_archive_completed_files(spark, seeded, tmp_path):
    folder = tmp_path / "dumps"
    folder.mkdir()
    dumps = GrowingDumpFolder(spark, str(folder), str(tmp_path / "archive"))
    job = cycle.UpdateCycle(seeded, dumps, Folder(spark, str(tmp_path / "out")), POLICY)
    file_contents = {
        "old.csv": '1,"A",0,1\n',
        "_new.csv": "x\n",
        "a.csv": '1,"A",4,1\n1,"',
    }
    for name, text in file_contents.items():
        (folder / name).write_text(text)
    job.run(LABEL)
    assert dumps.folder.names() == ["_new.csv", "a.csv"]
    with (folder / "a.csv").open("a") as file:
        file.write('A",5,1\n')
    job.run("20240301010000")
    assert (dumps.folder.names(), dumps.archive.names()) == (
        ["_new.csv"],
        ["a.csv", "old.csv"],
    )
    assert_rows(state.read_standings(seeded.latest()), AFTER)


def test_daily_batch_writes_only_changed_rows(spark, seeded, frame):
    rows = [(1, "A", 4.0, None), (1, "A", 5.0, None), (2, "?", 1.0, None)]
    ratings = frame(rows, schemas.RATINGS_SCHEMA)
    for _ in range(2):
        snapshot = batches.commit_day(
            SnapshotStore(spark, seeded.root.path), ratings, at().date()
        )
    (part_name,) = (
        name for name in seeded.data.names() if name.startswith(state.AVERAGES_TABLE)
    )
    assert spark.read.parquet(seeded.data / part_name).count() == 1
    assert_rows(state.read_averages(snapshot).select("cnt"), [(10,), (12,)])


def test_all_writers_require_lease(seeded, frame):
    lines = frame([], schemas.FILE_LINES_SCHEMA)
    ratings = frame([], schemas.RATINGS_SCHEMA)
    writers = [
        lambda: bootstrap.bootstrap(seeded, lines, lines),
        lambda: bootstrap.apply_export(seeded, lines),
        lambda: dump_files.retract_files(seeded, ratings),
        lambda: batches.upsert_batch(seeded, ratings, 0),
        lambda: batches.commit_day(seeded, ratings, at().date()),
    ]
    for write in writers:
        with single_run(seeded.root), pytest.raises(RunInProgress):
            write()


def test_cycle_rejects_concurrent_run(new_run, seeded):
    with single_run(seeded.root), pytest.raises(RunInProgress):
        new_run().run(LABEL)


def test_empty_files_leave_averages_unchanged(spark, seeded, tmp_path):
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "empty.csv").touch()
    draft = seeded.begin()
    cycle.merge_dumps(draft, DumpFolder(spark, str(tmp_path / "dumps")))
    assert_rows(state.read_standings(draft.commit()), BEFORE)


def test_lossless_mode_quarantines_malformed_records(spark, seeded, tmp_path):
    # The malformed records are synthetic test data.
    malformed_lines = ["1,A,0.0", "1,A,0.0,x", "1,A,0.0,3.5,7"]
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "new.csv").write_text(
        "".join(f"{line}\n" for line in malformed_lines)
    )
    draft = seeded.begin()
    cycle.merge_dumps(draft, DumpFolder(spark, str(tmp_path / "dumps"), lossless=True))
    snapshot = draft.commit()
    assert_rows(state.read_standings(snapshot), BEFORE)
    assert_rows(
        snapshot.read(cycle.REJECTED_RECORDS_TABLE).select("reason"),
        [("malformed",)] * 3,
    )


def test_retract_files_is_idempotent(spark, seeded, small_dir):
    records = dump_files.scan_dump_files(spark, small_dir)
    applied_files = read_table(spark, small_dir, "applied_files")
    for _ in range(2):
        snapshot = dump_files.retract_files(
            seeded, dump_files.filter_by_file_names(records, applied_files)
        )
        result = (
            state.read_averages(snapshot)
            .filter("movie_id = 1")
            .select("avg_rating", "cnt")
        )
        assert_rows(result, [(Decimal("3.89"), 9)])


def test_backlog_can_be_processed_incrementally(spark, store, awkward_dir, tmp_path):
    state.register_external_tables(
        store, awkward_dir, state.AVERAGES_TABLE, state.RANKS_TABLE
    )
    events = read_table(spark, awkward_dir, "rating_events")
    output = Folder(spark, str(tmp_path))
    first_snapshot = backlog.catch_up(store, events, output, complete_until=at(45))
    assert first_snapshot.notes[backlog.LAST_CYCLE_KEY] == at().isoformat()
    final_snapshot = backlog.catch_up(store, events, output)
    assert backlog.catch_up(store, events, output).version == final_snapshot.version
    assert_matches_sql(
        state.read_standings(final_snapshot), awkward_dir, STANDINGS_AFTER_ALL_CYCLES
    )
    assert (tmp_path / "top_10_trending.csv").exists()


def test_upsert_batch_is_idempotent(seeded, frame):
    ratings = frame(
        [(7, "New", 4.0, None), (None, "Lost", 4.0, None)], schemas.RATINGS_SCHEMA
    )
    for _ in range(2):
        snapshot = batches.upsert_batch(seeded, ratings, batch_no=0)
    new_movie = state.read_averages(snapshot).filter("movie_id = 7")
    assert_rows(new_movie, [movie(7, "New", "4.00", 1, None, None)])
    assert_rows(
        snapshot.read(batches.UNUSABLE_RATINGS_TABLE).select("reason"),
        [("no_movie_id",)],
    )


def test_bootstrap_does_not_overwrite_existing_state(seeded, frame):
    lines = frame(
        file_lines("a.csv", "header", "1,Other,1,1,1,1"), schemas.FILE_LINES_SCHEMA
    )
    assert bootstrap.bootstrap(seeded, lines, lines).version == 1


def test_reapplying_export_leaves_values_unchanged(seeded, frame):
    lines = frame(
        file_lines("a.csv", "header", "1,Renamed,1,1,1,", "bad"),
        schemas.FILE_LINES_SCHEMA,
    )
    for outcome in ("updated", "unchanged"):
        averages = (
            bootstrap.apply_export(seeded, lines)
            .read(state.AVERAGES_TABLE)
            .drop("spare_cents")
        )
        assert_rows(averages.filter("movie_id = 1"), [(*movie(1, "Renamed"), outcome)])


def test_archive_accepts_late_events_and_deduplicates(spark, frame, tmp_path):
    on_time = event(1)
    late = event(2, dumped=at(days=1))
    events = frame(
        [on_time, late, event(1, sent=None, dumped=at(days=1))],
        schemas.RATING_EVENTS_SCHEMA,
    )
    archive = RatingArchive(spark, str(tmp_path))
    for day in (0, 1, 1, 0):
        archive.load_day(events, at(days=day).date())
    assert_rows(
        spark.read.parquet(str(tmp_path / "sent_day=2024-03-01")), [on_time, late]
    )
    assert archive.read().count() == 2


def test_archive_job_loads_daily_batches_in_date_order(spark, make_data, monkeypatch):
    calls = []
    monkeypatch.setattr(
        RatingArchive, "load_day", lambda _, df, day: calls.append((day, df.count()))
    )
    events = [
        event(event_id, dumped=at(days=day))
        for event_id, day in enumerate([3, 0, 1, 3])
    ]
    compact_rating_archive(spark, make_data(rating_events=events))
    assert calls == [
        (at(days=day).date(), count) for day, count in [(0, 1), (1, 1), (3, 2)]
    ]


def test_backfill_matches_daily_loads(spark, awkward_dir, tmp_path):
    events = read_table(spark, awkward_dir, "rating_events")
    daily, backfilled = (
        RatingArchive(spark, str(tmp_path / name)) for name in ("daily", "at once")
    )
    for day in range(3):
        daily.load_day(events, at(days=day).date())
    backfilled.backfill(events, before=at(days=3).date())
    assert_rows(backfilled.read(), daily.read())


def test_export_overwrites_only_affected_partitions(spark, frame, tmp_path):
    export = DumpExport(spark, str(tmp_path))
    initial_rows = [event(1, title="first"), event(2, title="first", dumped=at(30))] * 3
    export.write(frame(initial_rows, schemas.RATING_EVENTS_SCHEMA), records_per_file=2)
    export.write(
        frame([event(3, title="second", dumped=at(59))], schemas.RATING_EVENTS_SCHEMA)
    )
    assert_rows(
        export.read().select("dump_label", "title"),
        [("20240301000000", "first")] * 3 + [("20240301003000", "second")],
    )
    assert len(Folder(spark, export.label_folders()["20240301000000"]).names()) == 2


def test_embedded_database_is_rejected_on_cluster():
    cluster_session = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(RuntimeError, match="can't reach"), embedded_database(
        cluster_session
    ):
        pass


def test_database_loads_config_and_hides_password(spark, set_conf, monkeypatch):
    with pytest.raises(ValueError, match="url"):
        Database.from_settings(spark)
    # The JDBC URL and credentials are dummy test values.
    set_conf("spark.reeltally.database.url", "jdbc:mysql://db.invalid/ratings")
    set_conf("spark.reeltally.database.user", "someone")
    monkeypatch.setenv("REELTALLY_DATABASE_PASSWORD", "not-a-real-password")
    database = Database.from_settings(spark)
    assert database.credentials == {
        "user": "someone",
        "password": "not-a-real-password",
    }
    assert "not-a-real-password" not in repr(database)
    with pytest.raises(ValueError, match="identifier"):
        database.read("ranks; DROP TABLE ranks", schemas.RANKS_SCHEMA)
