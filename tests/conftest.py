import os
from functools import partial
from pathlib import Path

import pytest

from reeltally.frames import literal_frame
from reeltally.session import build_session
from reeltally.storage.snapshots import SnapshotStore
from tests.awkward import make_edge_case_tables
from tests.support import plans_of_large_inputs, write_data_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # Test jobs are too short to benefit from the JVM's optimising compiler. Disabling it
            # also shrinks the default code cache, which Spark's generated code would overflow.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            # Use a zone with DST and an unusual offset to catch time zone-dependent results.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample data folders."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample data folders", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path) -> SnapshotStore:
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that writes a new data directory from lists of rows."""
    return lambda **tables: write_data_dir(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(literal_frame, spark)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield override_conf
    for name, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(spark):
    with plans_of_large_inputs(spark):
        yield


@pytest.fixture
def fail_once(monkeypatch):
    """Return a helper that makes a function's next call raise, either before or after it runs."""

    def inject_failure(owner, name: str, after: bool = False) -> None:
        original = getattr(owner, name)

        def failing_call(*args, **kwargs):
            monkeypatch.setattr(owner, name, original)
            if after:
                original(*args, **kwargs)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(owner, name, failing_call)

    return inject_failure
