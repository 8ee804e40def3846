"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reeltally import jobs, schemas
from reeltally.plans import (
    backlog,
    bootstrap,
    cycle,
    database_cycle,
    dump_files,
    messages,
    state,
)
from reeltally.rules import RankingPolicy
from reeltally.sources.database import Database
from reeltally.sources.dump_folder import DumpFolder
from reeltally.sources.growing_dumps import GrowingDumpFolder
from reeltally.sources.text_files import read_numbered_lines
from reeltally.sources.topics import Topic, with_default_trigger_limit, open_topic
from reeltally.storage.folders import Folder
from reeltally.storage.snapshots import SnapshotStore
from reeltally.streaming import (
    aggregates,
    announcer,
    bounded_ingest,
    bursts,
    dump_watcher,
    ingest,
    service,
    streaks,
    topic_monitors,
    trending,
)

TOPIC_MONITORS = {
    "first-deliveries": topic_monitors.start_deduplicator,
    "late-messages": topic_monitors.start_late_diverter,
    "health": topic_monitors.start_health_monitor,
}
RATING_MONITORS = {
    "window-stats": aggregates.start_window_stats,
    "bursts": bursts.start_burst_detector,
    "streaks": streaks.start_streak_alerts,
}
# These rating monitors also take the stored averages.
CATALOGUE_MONITORS = {
    "running-averages": aggregates.start_running_averages,
    "trending": trending.start_trending,
}


def set_up(spark: SparkSession, args: Namespace) -> None:
    """Bulk-load average and rank files as the initial snapshot."""
    averages = _read_lines(spark, args.averages)
    ranks = _read_lines(spark, args.ranks)
    snapshot = bootstrap.bootstrap(_open_store(spark, args), averages, ranks)
    print(f"the state is at version {snapshot.version}")


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Add new movies and correct titles and years from a catalogue export."""
    snapshot = bootstrap.apply_export(
        _open_store(spark, args), _read_lines(spark, args.averages)
    )
    snapshot.read(state.AVERAGES_TABLE).groupBy("outcome").count().show()


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish raw scores to the review topic as whole-star rating messages."""
    averages = state.read_averages(_open_store(spark, args).latest())
    messages.publish_scores(_read_events(spark, args), averages, _open_topic(args))


def collect(spark: SparkSession, args: Namespace) -> None:
    """Consume the review topic and write its ratings to lossless dump files."""
    ingest.start_collector(
        _open_topic(args).read_stream(spark),
        _open_store(spark, args),
        Folder(spark, args.dumps),
        args.every,
        args.dump_size,
    ).awaitTermination()


def work_off(spark: SparkSession, args: Namespace) -> None:
    """Ingest each message from the review topic once, in size-limited commits."""
    bounded_ingest.start_bounded_collector(
        _open_topic(args).read_stream(spark),
        _open_store(spark, args),
        Folder(spark, args.dumps),
        args.every,
        args.commit_size,
    ).awaitTermination()


def run_cycle(spark: SparkSession, args: Namespace) -> None:
    """Merge pending dump files, re-rank, and write the reports. Schedule every 30 minutes."""
    dumps = _open_dump_folder(spark, args, args.archive)
    reports = Folder(spark, args.reports)
    if args.growing:
        dumps = GrowingDumpFolder(spark, args.dumps, args.archive)
    update_cycle = cycle.UpdateCycle(
        _open_store(spark, args), dumps, reports, _build_policy(args)
    )
    update_cycle.run(args.label or cycle.current_cycle_label())


def catch_up(spark: SparkSession, args: Namespace) -> None:
    """Backfill all overdue 30-minute cycles from a table of decoded ratings."""
    store = _open_store(spark, args)
    reports = Folder(spark, args.reports)
    until = args.until or datetime.now(UTC)
    snapshot = backlog.catch_up(
        store, _read_events(spark, args), reports, until, _build_policy(args)
    )
    print(f"last finished cycle: {snapshot.notes.get(backlog.LAST_CYCLE_KEY)}")


def serve(spark: SparkSession, args: Namespace) -> None:
    """Run the end-to-end pipeline as one streaming query, from the review topic to the reports."""
    service.start_service(
        _open_topic(args).read_stream(spark),
        _open_store(spark, args),
        Folder(spark, args.reports),
        args.every,
        _build_policy(args),
    ).awaitTermination()


def announce(spark: SparkSession, args: Namespace) -> None:
    """Consume the review topic continuously and record every change to the top-N ranking."""
    records = _open_topic(args).read_stream(spark)
    interval = args.every or announcer.CYCLE_INTERVAL
    query = announcer.start_rank_publisher(
        records, _open_store(spark, args), interval, _build_policy(args)
    )
    query.awaitTermination()


def retract(spark: SparkSession, args: Namespace) -> None:
    """Retract the ratings in a folder of incorrectly applied dumps from the averages."""
    store = _open_store(spark, args)
    records = _open_dump_folder(spark, args).read()
    applied_records = dump_files.filter_by_file_names(
        records, state.read_manifest(store.latest())
    )
    snapshot = dump_files.retract_files(store, applied_records)
    snapshot.read(dump_files.LAST_RETRACTION).groupBy("refused").count().show()


def update_database(spark: SparkSession, args: Namespace) -> None:
    """Merge, re-rank and report in the database that spark.reeltally.database.url names."""
    database = Database.from_settings(spark)
    if args.first_run:
        database_cycle.prepare_database(database)
    ratings = _read_events(spark, args)
    applied = database_cycle.update_database(
        database, ratings, args.batch, args.threshold
    )
    print(
        f"batch {args.batch} " + ("applied" if applied else "had been applied before")
    )
    database_cycle.publish_from_database(
        database, Folder(spark, args.reports), args.report_size
    )


def monitor_dumps(spark: SparkSession, args: Namespace) -> None:
    """Update per-movie rating totals as files arrive in a dump folder."""
    dumps = _open_dump_folder(spark, args, args.archive)
    store = _open_store(spark, args)
    dump_watcher.start_dump_watcher(dumps, store, args.every).awaitTermination()


def monitor_topic(spark: SparkSession, args: Namespace) -> None:
    """Consume the review topic to deduplicate messages, route late messages or monitor health."""
    start_monitor = TOPIC_MONITORS[args.kind]
    records = _open_topic(args).read_stream(spark)
    start_monitor(records, _open_store(spark, args), args.every).awaitTermination()


def monitor_ratings(spark: SparkSession, args: Namespace) -> None:
    """Stream decoded ratings from a folder to update statistics or alerts."""
    reader = spark.readStream.schema(schemas.RATING_EVENTS_SCHEMA).options(
        **with_default_trigger_limit()
    )
    ratings = reader.parquet(args.events)
    if args.kind in RATING_MONITORS:
        query = RATING_MONITORS[args.kind](
            ratings, _open_store(spark, args), args.every
        )
    elif args.catalogue:
        averages = spark.read.parquet(args.catalogue)
        query = CATALOGUE_MONITORS[args.kind](
            ratings, _open_store(spark, args), averages, args.every
        )
    else:
        raise SystemExit(
            f"{args.kind} needs --catalogue; 'show --out' copies one from a state"
        )
    query.awaitTermination()


def show(spark: SparkSession, args: Namespace) -> None:
    """Show or export a table from a snapshot, or list its tables and the store's unused folders."""
    store = _open_store(spark, args)
    snapshot = store.latest() if args.version is None else store.at(args.version)
    if args.table:
        df = snapshot.read(args.table)
        _write_or_show(
            df.filter(df.movie_id.isin(args.movie)) if args.movie else df, args.out
        )
        return
    print(f"version {snapshot.version}")
    for name in sorted(snapshot.tables):
        print(f"table {name}")
    for path in store.unused_folders():
        print(f"unused {path}")


def run_job(spark: SparkSession, args: Namespace) -> None:
    """Run one of the listed jobs on a data folder."""
    job = jobs.find_jobs()[args.job]
    writes_files = "out" in inspect.signature(job).parameters
    if args.files and not writes_files:
        raise SystemExit(
            f"{args.job} writes no files of its own; use --out for its rows"
        )
    _write_or_show(
        job(spark, args.data, **({"out": args.files} if writes_files else {})), args.out
    )


def _open_store(spark: SparkSession, args: Namespace) -> SnapshotStore:
    return SnapshotStore(spark, args.state)


def _open_dump_folder(
    spark: SparkSession, args: Namespace, archive: str | None = None
) -> DumpFolder:
    return DumpFolder(spark, args.dumps, lossless=not args.legacy, archive=archive)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return read_numbered_lines(Folder(spark, path))


def _read_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(schemas.RATING_EVENTS_SCHEMA).parquet(args.events)


def _open_topic(args: Namespace) -> Topic:
    return open_topic(args.topic, dict(args.topic_option))


def _build_policy(args: Namespace) -> RankingPolicy:
    return RankingPolicy(args.threshold, args.report_size, args.insert_missing)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)
