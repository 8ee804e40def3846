"""End-to-end CLI tests that chain commands into typical operational workflows."""

from pathlib import Path

import pytest

from reeltally import cli, schemas
from reeltally.jobs import find_jobs
from reeltally.sources.database import embedded_database
from reeltally.sources.tables import table_path
from reeltally.storage.folders import Folder
from reeltally.storage.lease import single_run
from reeltally.storage.snapshots import SnapshotStore
from reeltally.streaming.dump_watcher import read_dump_stats
from tests.support import assert_rows, event, movie

RANKING_ARGS = "--threshold 5 --report-size 2"


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""

    def run_command(command: str) -> int:
        return cli.main(
            [arg.replace("@", str(tmp_path)) for arg in command.split()], spark
        )

    return run_command


@pytest.fixture
def installed(run, tmp_path):
    (tmp_path / "averages.csv").write_text(
        "header\n1,A,3.50,1,10,2000\n2,B,3.60,1,10,2001\n"
    )
    (tmp_path / "ranks.csv").write_text("header\n1,1,0\n2,0,0\n")
    assert (
        run("bootstrap --state @/state --averages @/averages.csv --ranks @/ranks.csv")
        == 0
    )


@pytest.fixture
def scores(make_data) -> str:
    rows = [event(1, rating=3.2, title="A"), event(2, rating=7.0, title="A")]
    return table_path(make_data(rating_events=rows), "rating_events")


def read_top_movies(base_dir: Path) -> list[str]:
    return (base_dir / "reports" / "top_10_movies.csv").read_text().splitlines()[1:]


def test_publish_collect_and_cycle_produce_reports(run, installed, scores, tmp_path):
    run(f"publish --state @/state --events {scores} --topic @/topic")
    run("collect --state @/collector --topic @/topic --dumps @/dumps")
    for label in ("20240301000000", "20240301003000"):
        run(
            f"cycle --state @/state --dumps @/dumps --reports @/reports --label {label} {RANKING_ARGS}"
        )
        assert read_top_movies(tmp_path) == ["A,3.67,2000", "B,3.60,2001"]


def test_drains_backlog_and_archives_dumps(run, installed, scores, tmp_path):
    run(f"publish --state @/state --events {scores} --topic @/topic")
    run("work-off --state @/collector --topic @/topic --dumps @/dumps --commit-size 1")
    run(
        f"cycle --state @/state --dumps @/dumps --archive @/archive --reports @/reports {RANKING_ARGS}"
    )
    assert read_top_movies(tmp_path) == ["A,3.67,2000", "B,3.60,2001"]
    assert not [path for path in tmp_path.glob("dumps/*/*.csv") if path.stat().st_size]
    assert len(list(tmp_path.glob("archive/*/*.csv"))) == 2


def test_streaming_service_matches_batch_reports(run, installed, scores, tmp_path):
    run(f"publish --state @/state --events {scores} --topic @/topic")
    run(f"serve --state @/state --topic @/topic --reports @/reports {RANKING_ARGS}")
    assert read_top_movies(tmp_path) == ["A,3.67,2000", "B,3.60,2001"]


def test_database_cycle_matches_batch_reports(spark, run, frame, set_conf, tmp_path):
    ratings = [event(1, rating=4.0, title="A"), event(2, rating=5.0, title="A")]
    frame(ratings, schemas.RATING_EVENTS_SCHEMA).write.parquet(str(tmp_path / "events"))
    movies = [movie(1, "A"), movie(2, "B", "3.60", year=2001)]
    with embedded_database(spark) as database:
        database.create("avg_ratings", frame(movies, schemas.AVERAGES_SCHEMA))
        database.create(
            "movie_ranks", frame([(1, 1, 0), (2, 0, 0)], schemas.RANKS_SCHEMA)
        )
        set_conf("spark.reeltally.database.url", database.url)
        run(
            f"database --events @/events --batch 1 --first-run --reports @/reports {RANKING_ARGS}"
        )
    assert read_top_movies(tmp_path) == ["A,3.67,2000", "B,3.60,2001"]


@pytest.mark.parametrize(
    ("form", "line"), [("--legacy", '2,"B",0.0,3.6'), ("", "2,B,0.0,3.6")]
)
def test_applies_and_retracts_dump(spark, run, installed, tmp_path, form, line):
    (tmp_path / "dumps").mkdir()
    (tmp_path / "dumps" / "wrong.csv").write_text(f"{line}\n")
    run(
        f"cycle --state @/state --dumps @/dumps --reports @/reports {form} {RANKING_ARGS}"
    )
    assert read_top_movies(tmp_path) == ["A,3.50,2000", "B,3.27,2001"]
    run(f"retract --state @/state --dumps @/dumps {form}")
    run("show --state @/state --table avg_ratings --movie 2 --out @/copy")
    exported_df = spark.read.parquet(str(tmp_path / "copy")).drop("spare_cents")
    assert_rows(exported_df, [movie(2, "B", "3.60", year=2001)])


def test_catch_up_uses_refreshed_catalogue(run, installed, scores, tmp_path, capsys):
    (tmp_path / "export.csv").write_text("header\n2,Renamed,,,,\n")
    run("refresh --state @/state --averages @/export.csv")
    run(
        f"catch-up --state @/state --events {scores} --reports @/reports {RANKING_ARGS}"
    )
    assert read_top_movies(tmp_path) == ["Renamed,3.60,2001", "A,3.47,2000"]
    run("show --state @/state")
    assert "version 3\ntable avg_ratings\n" in capsys.readouterr().out


def test_monitors_topic_and_dumps(spark, run, installed, scores, tmp_path):
    run(f"publish --state @/state --events {scores} --topic @/topic")
    run("monitor-topic first-deliveries --state @/once --topic @/topic")
    assert (
        SnapshotStore(spark, str(tmp_path / "once")).latest().read("messages").count()
        == 2
    )
    run("collect --state @/collector --topic @/topic --dumps @/dumps")
    run("monitor-dumps --state @/watcher --dumps @/dumps")
    watcher_snapshot = SnapshotStore(spark, str(tmp_path / "watcher")).latest()
    assert_rows(read_dump_stats(watcher_snapshot), [(1, "A", 2, 4.5, 0.71)])


def test_rating_monitor_uses_catalogue_exported_from_state(
    spark, run, installed, scores, tmp_path
):
    spark.read.parquet(scores).write.parquet(str(tmp_path / "events"))
    monitor_command = "monitor-ratings trending --state @/trending --events @/events"
    with pytest.raises(SystemExit, match="--catalogue"):
        run(monitor_command)
    run("show --state @/state --version 1 --table avg_ratings --out @/catalogue")
    run(f"{monitor_command} --catalogue @/catalogue")
    trending_df = (
        SnapshotStore(spark, str(tmp_path / "trending"))
        .latest()
        .read("trending_movies")
    )
    assert_rows(trending_df.select("title", "rating_count"), [("A", 1)] * 4)


def test_concurrent_cycle_returns_busy_exit_code(spark, run, tmp_path):
    with single_run(Folder(spark, str(tmp_path / "state"))):
        assert (
            run("cycle --state @/state --dumps @/dumps --reports @/reports")
            == cli.EXIT_BUSY
        )


def test_lists_jobs_and_runs_job_by_name(spark, run, make_data, tmp_path, capsys):
    run("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        find_jobs()
    )
    data_dir = make_data(rating_events=[event(1, rating=2.675)])
    run(f"run batch_rating_stats --data {data_dir} --out @/stats")
    assert_rows(spark.read.parquet(str(tmp_path / "stats")), [(1, "T", 2.68, None, 1)])


def test_readme_documents_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in find_jobs() if f"`{name}`" not in readme] == []
