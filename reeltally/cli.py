"""Command-line interface with a subcommand for each manual or scheduled task."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from reeltally import commands, jobs
from reeltally.rules import RECORDS_PER_DUMP, RANKING_THRESHOLD, REPORT_SIZE
from reeltally.session import build_session
from reeltally.storage.lease import RunInProgress

# EX_TEMPFAIL ("try again later"), returned while another run holds the lease on the state.
EXIT_BUSY = 75


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit status, creating a Spark session if needed."""
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in jobs.find_jobs().items():
            print(f"{name:30}{jobs.describe_job(job)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    try:
        args.handler(spark or build_session(args.master, dict(args.conf)), args)
    except RunInProgress as exc:
        print(exc, file=sys.stderr)
        return EXIT_BUSY
    return 0


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_SETTING_KWARGS = {
    "type": _parse_setting,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}

_OPTIONS = {
    "state": {"required": True, "help": "folder of the command's tables and progress"},
    "averages": {"required": True, "help": "CSV file of averages, or a folder of them"},
    "ranks": {"required": True, "help": "CSV file of ranks, or a folder of them"},
    "events": {"required": True, "help": "Parquet table of decoded ratings"},
    "dumps": {"required": True, "help": "folder of dump files"},
    "reports": {"required": True, "help": "folder for the three CSV reports"},
    "topic": {"required": True, "help": "kafka://host:port[/name], or a folder"},
    "topic-option": {
        **_SETTING_KWARGS,
        "help": "for the source, such as maxOffsetsPerTrigger=50000",
    },
    "every": {"help": "keep running on a timer such as '30 minutes'"},
    "dump-size": {
        "type": int,
        "default": RECORDS_PER_DUMP,
        "help": "most ratings in one dump file",
    },
    "legacy": {
        "action": "store_true",
        "help": "the dumps are in the unescaped legacy format",
    },
    "growing": {
        "action": "store_true",
        "help": "the dumps are legacy files that may still grow",
    },
    "archive": {"help": "move committed dumps to this folder; by default they stay"},
    "commit-size": {
        "type": int,
        "default": RECORDS_PER_DUMP,
        "help": "most messages in one commit",
    },
    "label": {
        "help": "the cycle's time as yyyyMMddHHmmss; by default the current half hour"
    },
    "until": {
        "type": _parse_utc_time,
        "help": "ratings are complete up to this time; default: now",
    },
    "threshold": {
        "type": int,
        "default": RANKING_THRESHOLD,
        "help": "rank above this count",
    },
    "report-size": {
        "type": int,
        "default": REPORT_SIZE,
        "help": "movies in each report",
    },
    "insert-missing": {
        "action": "store_true",
        "help": "give newly ranked movies a rank row",
    },
    "batch": {
        "type": int,
        "required": True,
        "help": "the batch's number: 1, 2, 3, ...",
    },
    "first-run": {
        "action": "store_true",
        "help": "first create the table that counts batches",
    },
    "version": {
        "type": int,
        "help": "an earlier version to look at instead of the newest",
    },
    "table": {"help": "the table to read"},
    "movie": {
        "type": int,
        "action": "append",
        "help": "only the rows of this movie id",
    },
    "data": {
        "required": True,
        "help": "folder that holds the input tables as <name>.parquet",
    },
    "files": {"help": "where the job's own files go; by default to scratch space"},
    "out": {
        "help": "write the rows to this new Parquet folder instead of showing the first few"
    },
}

_RANKING_OPTIONS = ("threshold", "report-size")
_POLICY_OPTIONS = (*_RANKING_OPTIONS, "insert-missing")
_TOPIC_OPTIONS = ("topic", "topic-option")
_DUMP_OPTIONS = ("dumps", "legacy")
_DUMP_CLEANUP_OPTIONS = (*_DUMP_OPTIONS, "archive")


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reeltally", description="Movie rating jobs on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument("--conf", help="a Spark setting", **_SETTING_KWARGS)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("bootstrap", commands.set_up, "state", "averages", "ranks")
    add_command("refresh", commands.refresh, "state", "averages")
    add_command("publish", commands.publish, "state", "events", *_TOPIC_OPTIONS)
    add_command(
        "collect",
        commands.collect,
        "state",
        *_TOPIC_OPTIONS,
        "dumps",
        "every",
        "dump-size",
    )
    add_command(
        "work-off",
        commands.work_off,
        "state",
        *_TOPIC_OPTIONS,
        "dumps",
        "every",
        "commit-size",
    )
    add_command(
        "cycle",
        commands.run_cycle,
        "state",
        *_DUMP_CLEANUP_OPTIONS,
        "growing",
        "reports",
        "label",
        *_POLICY_OPTIONS,
    )
    add_command(
        "catch-up",
        commands.catch_up,
        "state",
        "events",
        "reports",
        "until",
        *_POLICY_OPTIONS,
    )
    add_command(
        "serve",
        commands.serve,
        "state",
        *_TOPIC_OPTIONS,
        "reports",
        "every",
        *_POLICY_OPTIONS,
    )
    add_command(
        "announce",
        commands.announce,
        "state",
        *_TOPIC_OPTIONS,
        "every",
        *_POLICY_OPTIONS,
    )
    add_command("retract", commands.retract, "state", *_DUMP_OPTIONS)
    add_command(
        "database",
        commands.update_database,
        "events",
        "batch",
        "first-run",
        "reports",
        *_RANKING_OPTIONS,
    )
    add_command(
        "monitor-dumps",
        commands.monitor_dumps,
        "state",
        *_DUMP_CLEANUP_OPTIONS,
        "every",
    )
    topic_parser = add_command(
        "monitor-topic", commands.monitor_topic, "state", *_TOPIC_OPTIONS, "every"
    )
    topic_parser.add_argument("kind", choices=commands.TOPIC_MONITORS)
    ratings_parser = add_command(
        "monitor-ratings", commands.monitor_ratings, "state", "events", "every"
    )
    ratings_parser.add_argument(
        "kind", choices=[*commands.RATING_MONITORS, *commands.CATALOGUE_MONITORS]
    )
    ratings_parser.add_argument(
        "--catalogue", help="Parquet table of the averages at the stream's start"
    )
    add_command("show", commands.show, "state", "version", "table", "movie", "out")
    run_parser = add_command("run", commands.run_job, "data", "files", "out")
    run_parser.add_argument(
        "job", choices=jobs.find_jobs(), metavar="JOB", help="a name from 'jobs'"
    )
    subparsers.add_parser("jobs", help="List the jobs that run on a data folder.")
    return parser
