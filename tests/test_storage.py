import time
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace

import pytest

from reeltally.storage import snapshots
from reeltally.storage.folders import Folder
from reeltally.storage.lease import RunInProgress, in_turn, single_run
from reeltally.storage.scratch import (
    materialize,
    create_scratch_folder,
    get_scratch_root,
)
from reeltally.storage.snapshots import CommitConflict, SnapshotStore
from tests.support import assert_rows

KEY_VALUE_SCHEMA = "key int, value int"


def reopen_store(store: SnapshotStore, **options) -> SnapshotStore:
    return SnapshotStore(store.spark, store.root.path, **options)


def test_write_text_overwrites_only_with_replace(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "with blank"))
    folder.write_text("note", "première")
    with pytest.raises(FileExistsError):
        folder.write_text("note", "second")
    assert folder.read_text("note") == "première"
    folder.write_text("note", "third", replace=True)
    assert (folder.read_text("note"), folder.names()) == ("third", ["note"])


def test_scratch_folder_is_created_under_scratch_root(spark):
    assert create_scratch_folder(spark, "x").path.startswith(
        Folder(spark, get_scratch_root(spark)).path
    )


def test_materialize_uses_configured_checkpoint_dir(spark, set_conf, tmp_path):
    get_scratch_root(spark)
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    set_conf("spark.checkpoint.dir", str(tmp_path))
    assert materialize(spark.range(3)).count() == 3
    assert any(tmp_path.rglob("part-*"))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)


def test_multi_table_commit_is_atomic(store, frame):
    draft = store.begin()
    draft.replace("a", frame([(1, 1)], KEY_VALUE_SCHEMA))
    draft.replace("b", frame([(2, 2)], KEY_VALUE_SCHEMA))
    assert not reopen_store(store).latest().tables
    draft.commit()
    assert set(reopen_store(store).latest().tables) == {"a", "b"}


def test_concurrent_commit_raises_conflict(store, frame):
    first_draft = store.begin()
    second_draft = reopen_store(store).begin()
    first_draft.replace("t", frame([(1, 1)], KEY_VALUE_SCHEMA))
    second_draft.replace("t", frame([(2, 2)], KEY_VALUE_SCHEMA))
    first_draft.commit()
    with pytest.raises(CommitConflict):
        second_draft.commit()
    assert_rows(store.latest().read("t"), [(1, 1)])


def test_latest_returns_highest_committed_version(store):
    for expected_version in range(1, 14):
        store.begin().commit()
        assert reopen_store(store).latest().version == expected_version


def test_compaction_preserves_appends_and_upserts(store, frame, monkeypatch):
    monkeypatch.setattr(snapshots, "MERGE_FAN_IN", 2)
    rows = [(None, 0), (1, 1), (None, 2), (2, 3), (1, None), (3, 5), (2, 6)]
    for row in rows:
        draft = store.begin()
        draft.append("log", frame([row], KEY_VALUE_SCHEMA))
        draft.upsert("current", frame([row], KEY_VALUE_SCHEMA), key=["key"])
        draft.commit()
    snapshot = reopen_store(store).latest()
    assert list(snapshot.tables["log"].parts.values()) == [4, 2, 1]
    assert_rows(snapshot.read("log"), rows)
    assert_rows(snapshot.read("current"), dict(rows).items())


@pytest.mark.parametrize("broadcast_bytes", [-1, 1000])
def test_lookup_returns_latest_row_per_requested_key(
    store, frame, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("reeltally.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    draft = store.begin()
    keys_df = frame([(1,), (2,), (9,)], "key int")
    assert_rows(draft.look_up("t", keys_df, KEY_VALUE_SCHEMA), [])
    draft.upsert("t", frame([(1, 1), (2, 2), (3, 3)], KEY_VALUE_SCHEMA), key=["key"])
    assert_rows(draft.look_up("t", keys_df, KEY_VALUE_SCHEMA), [(1, 1), (2, 2)])
    draft.upsert("t", frame([(2, None), (3, 0)], KEY_VALUE_SCHEMA), key=["key"])
    assert_rows(draft.look_up("t", keys_df, KEY_VALUE_SCHEMA), [(1, 1), (2, None)])


def test_append_rejects_schema_mismatch(store, frame):
    draft = store.begin()
    draft.append("t", frame([(1, 1)], KEY_VALUE_SCHEMA))
    with pytest.raises(ValueError, match="key:int"):
        draft.append("t", frame([("one", 1)], "key string, value int"))


def test_saved_draft_resumes_only_if_base_version_is_unchanged(store, frame):
    draft = store.begin()
    draft.replace("t", frame([(1, 1)], KEY_VALUE_SCHEMA))
    draft.park("monday")
    assert reopen_store(store).resume("tuesday") is None
    assert_rows(reopen_store(store).resume("monday").read("t"), [(1, 1)])
    assert store.unused_folders() == []
    store.begin().commit()
    assert reopen_store(store).resume("monday") is None


def test_prunes_only_folders_written_by_current_run(store, frame, tmp_path):
    frame([(0, 0)], KEY_VALUE_SCHEMA).write.parquet(str(tmp_path / "given"))
    draft = store.begin()
    draft.adopt("adopted", str(tmp_path / "given"), frame([], KEY_VALUE_SCHEMA).schema)
    draft.replace("t", frame([(0, 0)], KEY_VALUE_SCHEMA))
    (previous_run_part,) = draft.commit().tables["t"].parts

    reopened_store = reopen_store(store, keep_versions=2)
    for i in range(4):
        draft = reopened_store.begin()
        draft.tables.pop("adopted", None)
        draft.replace("t", frame([(i, i)], KEY_VALUE_SCHEMA))
        draft.commit()
    assert len(store.data.names()) == 3
    assert [Path(path).name for path in reopened_store.unused_folders()] == [
        previous_run_part
    ]
    assert_rows(store.at(1).read("adopted"), [(0, 0)])
    assert_rows(store.at(4).read("t"), [(2, 2)])


def test_lease_prevents_concurrent_runs(store):
    with single_run(store.root), pytest.raises(RunInProgress), single_run(store.root):
        pass
    with single_run(store.root):
        pass


def test_expired_lease_does_not_block_new_run(store):
    with single_run(store.root, lease_seconds=-1), single_run(store.root):
        pass


def test_stream_waits_to_acquire_lease(store, monkeypatch):
    other_run, sleep_calls = ExitStack(), []
    other_run.enter_context(single_run(store.root))
    clock = SimpleNamespace(
        time=time.time, sleep=lambda _: sleep_calls.append(other_run.close())
    )
    monkeypatch.setattr("reeltally.storage.lease.time", clock)
    with in_turn(store.root), pytest.raises(RunInProgress), single_run(store.root):
        pass
    assert len(sleep_calls) == 1
